"""Read input tables from Parquet or CSV and write results."""
