"""End-to-end jobs that compute results from stored tables.

Every job is a function of `(spark, data_dir)` that returns its result as a DataFrame. Jobs that also write
files, reports or models take an `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `*_sql` module holds DuckDB reference queries that the tests compare against the matching module's results.
"""
