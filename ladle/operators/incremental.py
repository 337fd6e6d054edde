"""Restartable loads: a purchase table kept by day and a merged member table.

Both write new data beside the old and then record it in a small log, which is
what readers go by. A load that is stopped at any point leaves the table as the log
last described it; nothing that was stored is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ladle.operators.loyalty import upsert_members
from ladle.sources.schemas import MEMBERS, PURCHASES

DAY_LOG = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("checksum", T.DecimalType(38, 0)), T.StructField("load", T.StringType()),
    T.StructField("version", T.IntegerType())])
VERSION_LOG = T.StructType([T.StructField("version", T.IntegerType()),
                            T.StructField("folder", T.StringType())])

#: Files that one day's rows are written to, at most.
FILES_PER_DAY = 4


def _logged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing was recorded yet
        return spark.createDataFrame([], schema)


def loaded_days(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest record of every day in the table (a NULL day stands for undated rows)."""
    latest = Window.partitionBy("day").orderBy(F.desc("version"))
    return (_logged(spark, f"{table_path}/_days", DAY_LOG)
            .withColumn("nth", F.row_number().over(latest)).where("nth = 1").drop("nth"))


def append_by_day(purchases: DataFrame, table_path: str, days_per_batch: int = 92,
                  max_batches: int | None = None) -> int:
    """Bring the day table at ``table_path`` up to date with ``purchases``.

    Every day is recorded with its number of rows and a checksum. Days that are new
    or have changed, as when rows arrive late, are loaded in batches, and days
    that are gone from the source are recorded as empty. A stopped load
    resumes with the first batch that was not recorded. ``max_batches`` stops early, as a stopped job
    would. Returns the number of batches written.

    Only one record per day reaches the driver; their number is bounded by the
    calendar, not by the data.
    """
    spark = purchases.sparkSession
    rows = purchases.select(*PURCHASES.fieldNames())
    now = {r["day"]: (r["rows"], r["checksum"]) for r in
           rows.groupBy(F.col("order_date").alias("day")).agg(
               F.count(F.lit(1)).alias("rows"),
               F.sum(F.xxhash64("customer_id", "product_id").cast("decimal(38,0)")).alias("checksum"))
           .collect()}
    recorded = loaded_days(spark, table_path).collect()
    before = {r["day"]: (r["rows"], r["checksum"]) for r in recorded}
    version = max((r["version"] for r in recorded), default=0) + 1

    def record(days: list, load: str) -> None:
        log = [(day, *now.get(day, (0, None)), load, version) for day in days]
        spark.createDataFrame(log, DAY_LOG).coalesce(1).write.mode("append").parquet(f"{table_path}/_days")

    pending = sorted((day for day in now if now[day] != before.get(day)),
                     key=lambda day: (day is None, day))
    written = 0
    for at in range(0, len(pending), days_per_batch):
        if max_batches is not None and written >= max_batches:
            return written
        days, load = pending[at:at + days_per_batch], uuid.uuid4().hex
        wanted = F.col("order_date").isin([day for day in days if day is not None])
        if None in days:
            wanted = wanted | F.col("order_date").isNull()
        # A day's rows are shuffled to a few tasks, so that it gets few files.
        (rows.where(wanted)
         .repartition("order_date", F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(FILES_PER_DAY)))
         .write.partitionBy("order_date").parquet(f"{table_path}/load={load}"))
        record(days, load)
        written += 1
    gone = [day for day, (count, _) in before.items() if count and day not in now]
    if gone:
        record(gone, "")
    return written


def read_day_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the day table as last recorded, in the purchases schema."""
    days = loaded_days(spark, table_path).where("rows > 0").select("day", "load").collect()
    if not days:
        return spark.createDataFrame([], PURCHASES)
    live = spark.createDataFrame([(r["day"], r["load"]) for r in days], "day date, current string")
    schema = T.StructType([*PURCHASES.fields, T.StructField("load", T.StringType())])
    stored = (spark.read.schema(schema).option("basePath", table_path)
              .parquet(*[f"{table_path}/load={load}" for load in sorted({r["load"] for r in days})]))
    return (stored.join(live, (F.col("load") == F.col("current"))
                        & F.col("order_date").eqNullSafe(F.col("day")), "left_semi")
            .select(*PURCHASES.fieldNames()))


def merge_members(incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge enrolment messages into the member table at ``table_path``.

    One row per customer id with the earliest non-NULL join date, the stored rows
    included. The merged table becomes a new version, which readers see once it is complete.
    """
    spark = incoming.sparkSession
    log = f"{table_path}/_versions"
    last = _logged(spark, log, VERSION_LOG).orderBy(F.desc("version")).first()
    merged = upsert_members(incoming, read_members(spark, table_path) if last else None)
    folder = f"members-{uuid.uuid4().hex}"
    merged.write.parquet(f"{table_path}/{folder}")
    spark.createDataFrame([((last["version"] if last else 0) + 1, folder)], VERSION_LOG) \
        .coalesce(1).write.mode("append").parquet(log)
    return read_members(spark, table_path)


def read_members(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest complete version of the member table."""
    last = _logged(spark, f"{table_path}/_versions", VERSION_LOG).orderBy(F.desc("version")).first()
    if last is None:
        return spark.createDataFrame([], MEMBERS)
    return spark.read.schema(MEMBERS).parquet(f"{table_path}/{last['folder']}")
