"""DataFrame -> DataFrame operators: dimensions, facts, reports, sessions, graphs and sketches."""
