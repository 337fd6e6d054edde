"""Publishing tables and staging snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladle.session import ensure_checkpoint_dir


def publish_table(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  table: str | None = None,
                  bucket_by: tuple[str, int] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back with ``df``'s schema.

    ``mode='overwrite'`` replaces the table, ``'append'`` adds to it. With
    ``table='namespace.name'`` the files are also registered in the session
    catalog as an external table (the namespace is created if missing), so
    later SQL can read them by name.

    ``bucket_by=(column, buckets)`` (needs ``table``) hash-buckets and sorts
    the files by that column. Tables bucketed alike on a join or grouping key
    are read already co-partitioned, so later joins and aggregations on the
    key shuffle neither side.
    """
    spark = df.sparkSession
    if bucket_by:
        if not table:
            raise ValueError("bucketed tables are published by name: pass table=")
        column, buckets = bucket_by
        _ensure_namespace(spark, table)
        # Dealt out like the buckets first, so that each bucket is one file.
        (df.repartition(buckets, column).write.mode(mode).format(fmt).option("path", path)
         .bucketBy(buckets, column).sortBy(column).saveAsTable(table))
        return spark.table(table).select(*df.columns)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if table:
        _ensure_namespace(spark, table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source=fmt, schema=df.schema)
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def _ensure_namespace(spark, table: str) -> None:
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")


def stage(df: DataFrame, name: str | None = None, materialize: bool = True) -> DataFrame:
    """Share ``df`` between later questions, optionally as a snapshot.

    With ``materialize=True`` the rows are checkpointed into the shared
    checkpoint folder: later questions read the snapshot instead of
    recomputing the lineage, and neither a lost executor nor later changes to
    the inputs change what they see. With ``False`` only the plan is shared.
    When ``name`` is given the result is also registered as a temporary view.
    """
    staged = df
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        staged = df.checkpoint(eager=True)
    if name:
        staged.createOrReplaceTempView(name)
    return staged
