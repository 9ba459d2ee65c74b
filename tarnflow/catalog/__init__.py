"""Schema discovery, table registration and SQL over the lake."""
