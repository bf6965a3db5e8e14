"""Jobs and reports exposed as ``(spark, data_dir)`` functions that run on a dataset directory and return the result.

Jobs write only to new tables under ``spark.checkpoint.dir``, so the dataset is never modified. Where a result can be
expressed in SQL, a ``*_SQL`` constant next to the function provides an independent DuckDB reference query over views
named after the dataset's tables, and the tests compare the two.
"""
