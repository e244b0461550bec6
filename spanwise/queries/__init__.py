"""The library's jobs applied to a service company's account, device and stock tables.

Each query takes a Spark session and a data directory with one Parquet file or directory per table.
Queries that write output use a new directory under ``spark.checkpoint.dir``. Each ``..._SQL``
constant is the equivalent DuckDB reference query, written for simplicity rather than scalability.
The tests compare the two results.
"""
