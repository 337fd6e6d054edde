"""Jobs: read the source tables from a folder, run operators, publish results.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that publish
tables write them to a fresh folder below ``spark.checkpoint.dir`` and return
the published table read back.
"""
