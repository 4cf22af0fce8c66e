"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of Parquet tables, which the jobs read in place as indexes. Loads write
to a new store in scratch space. If a job's result can be expressed in SQL, a DuckDB reference query
with the same name is stored next to its code.
"""
