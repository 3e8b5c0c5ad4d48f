"""Named queries over a directory of raw Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
``sql/<name>.sql`` provides an independent reference implementation, and the tests compare the two.
"""
