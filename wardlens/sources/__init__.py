"""Table schemas, job workspaces, and I/O for Parquet, CSV and JSON Lines."""
