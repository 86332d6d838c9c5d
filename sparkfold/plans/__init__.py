"""End-to-end jobs over the project tables.

Each job is a function ``job(spark, data_dir, ...) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns a lazy result.  Where a job's
result can be stated in SQL, the module holds that statement as a constant
named for what it computes; the tests run it in DuckDB against the same files
and compare.
"""
