"""Column expressions. All are built from Spark functions and work in batch and streaming."""
