"""The named jobs. Each takes ``(spark, root)`` -- ``root`` is the folder
holding the tables as ``<name>.parquet`` -- and returns a DataFrame.

Beside each job whose result can be stated in SQL sits a DuckDB query
constant (``*_SQL``) over the same tables, used by the tests as an
independent statement of what the job returns.
"""
