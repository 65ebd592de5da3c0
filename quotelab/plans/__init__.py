"""Jobs and queries, grouped by domain.

A job takes paths, writes its results to an output directory and returns them. A query takes a SparkSession and a data
directory, and returns a DataFrame; if it wraps a job, the job writes to the shared scratch directory.
The `.sql` files next to the queries are DuckDB reference implementations and are not designed to scale.
"""
