"""Numbering rows in order without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ladle.llm.common import keep


def numbered(df: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``df`` with ``rank``: 1, 2, 3... by ``order``, within each value of ``group`` if given.

    Rows are dealt out to tasks by ranges of the order, and a row's rank is its place in its
    task plus the rows of all tasks before. ``order`` must tell any two different rows apart, so that a
    part that is computed again gets the same ranks. Rows with a null ``group`` form a group.
    """
    keys = [F.col(group).asc_nulls_first(), *order] if group else order
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The high bits of the id are the task's number, the low ones the place in it.
    placed = keep(df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
                  .withColumn("_place", F.monotonically_increasing_id())
                  .withColumn("_task", F.shiftright("_place", 33)))
    value = F.col(group) if group else F.lit(0)
    parts = placed.groupBy("_task", value.alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(F.col("_task").alias("_part"), "_group",
                          (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first"))
                          .alias("_begin"))
    same = (F.col("_task") == F.col("_part")) & value.eqNullSafe(F.col("_group"))
    # One row for each task and group: a table that is small beside any input.
    return (placed.join(begins, same)
            .select(*df.columns, (F.col("_place") + F.col("_begin")).alias("rank")))
