"""Distinct customers over any range of days, from small summaries kept for every day.

A day's summary is a HyperLogLog sketch of its customers. Sketches can be merged, and merging the same
customer twice changes nothing. New purchases therefore only add summaries of their own dates, and
a range is answered by merging its days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.sources.publish import stage

#: Base-2 logarithm of a sketch's registers: a relative error of about 0.7 %.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "day date, sketch binary"


def summarise_days(purchases: DataFrame, path: str) -> None:
    """Add the customers of ``purchases`` to the day summaries at ``path``.

    Only the dates that occur in ``purchases`` get new rows. Adding the same purchases again, as after a stopped
    run, changes no answer. Undated rows are ignored.
    """
    (purchases.filter(F.col("order_date").isNotNull())
     .groupBy(F.col("order_date").alias("day"))
     .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("sketch"))
     .write.mode("append").parquet(path))


def day_summaries(spark: SparkSession, path: str) -> DataFrame:
    """(day, sketch): one summary for every date added so far."""
    try:
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException:  # nothing was added yet
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return stored.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def active_customers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first_day, last_day and more columns) with ``active_customers``, the estimated distinct customers.

    Days are merged into blocks of 2, 4, 8 and more days first. Every range is then made up of a few blocks, about
    two for each doubling of its length, instead of all its days. Ranges without any purchase have no row.
    """
    levels = 10
    day = F.unix_date("day").cast("long")
    blocks = stage(summaries.select("sketch", day.alias("at"), F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
                   .groupBy("level", F.expr("shiftright(at, level)").alias("block"))
                   .agg(F.hll_union_agg("sketch").alias("sketch")))
    # From level to level, a range gives off a block at either end that the next larger blocks would overrun.
    begin, end = F.unix_date("first_day").cast("long"), F.unix_date("last_day").cast("long") + 1
    # (begin + 2^k - 1) >> k and end >> k are the first whole block of level k inside the range and the one after the last.
    inside = "named_struct('first', shiftright({0} + shiftleft(1L, {2}) - 1, {2}), 'after', shiftright({1}, {2}))"
    parts = (ranges.withColumn("_id", F.monotonically_increasing_id())
             .withColumn("_begin", begin).withColumn("_end", end))
    parts = stage(parts)
    own = inside.format("_begin", "_end", "level")
    larger = inside.format("_begin", "_end", "(level + 1)")
    pieces = (parts.select("_id", "_begin", "_end", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
              .select("_id", "level", F.expr(own).alias("own"), F.expr(larger).alias("larger"))
              .where("own.first < own.after")
              # Whole blocks of this level that no whole block of the next level covers.
              .select("_id", "level", F.explode(F.expr("sequence(own.first, own.after - 1)")).alias("block"), "larger")
              .where((F.col("level") == levels) | ~F.expr(
                  "larger.first < larger.after AND block >= 2 * larger.first AND block < 2 * larger.after")))
    found = (pieces.join(blocks, ["level", "block"]).groupBy("_id")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers")))
    return parts.join(found, "_id").drop("_id", "_begin", "_end")


def rolling_active_customers(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Estimated distinct customers in the last ``lengths`` days, for every day with a purchase."""
    ranges = summaries.select(
        F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    ranges = ranges.withColumn("first_day", F.date_sub("last_day", F.col("days") - 1))
    return active_customers(summaries, ranges).select(F.col("last_day").alias("day"), "days", "active_customers")
