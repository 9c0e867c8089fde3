"""Readers of the raw and parsed inputs, and the Parquet table sinks."""
