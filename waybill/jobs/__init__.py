"""Built-in jobs that run on the tables in ``sources.tables``.

Every job takes ``(spark, tables_dir)`` and returns its result. Jobs that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""
