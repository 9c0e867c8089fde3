"""Jobs that read inputs, build the star schema and store it."""
