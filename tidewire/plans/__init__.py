"""Jobs: each reads the tables under a base folder (``<name>.parquet``) and
runs one report or relay job, returning a DataFrame."""
