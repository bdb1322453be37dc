"""Jobs over a folder of Parquet tables: read inputs, run operators, write results."""
