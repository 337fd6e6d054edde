"""Stream sources and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"
#: Micro-batches after which a changelog is merged.
MERGE_EVERY = 100

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows in state would look up every key once more as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Joins keep both sides in one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of in executor memory.

    Their progress reports no total of the rows in state. A stream resumed from a checkpoint keeps the join
    format that it began with.
    """
    before = {key: spark.conf.get(key, None) for key in _STATE_ON_DISK}
    for key, value in _STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching
    ``file_glob``) in the declared ``schema``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _with_trigger(writer, processing_time: str | None):
    """Run continuously every ``processing_time``, or to the end of the
    available input when it is None."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def append_files(stream: DataFrame, path: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink's log makes it exactly-once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, processing_time).start(path)


def newest_span(spark: SparkSession, path: str) -> int:
    """The batch with which the newest complete span of a changelog begins."""
    try:
        spans = spark.read.schema("id long").parquet(f"{path}/_spans")
    except AnalysisException:  # nothing was merged yet
        return 0
    return spans.agg(F.max("id")).first()[0] or 0


def changelog_writer(path: str, keys: list[str],
                     merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's updated rows to its own folder.

    After ``merge_every`` batches a new span begins with the latest row of every
    key, so readers need only the newest span, however long the stream has
    run. It is recorded once those rows are complete. Older spans are left as they are, since
    readers may still use them. A replayed batch overwrites its folder, so a restart
    never duplicates.
    """
    begin = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal begin
        spark = batch.sparkSession
        if begin is None:
            begin = newest_span(spark, path)
        if batch_id - begin >= merge_every:
            values = [c for c in batch.columns if c not in keys]
            (read_latest(spark, path, keys, values, batch.schema)
             .write.mode("overwrite").parquet(f"{path}/span={batch_id}/{BATCH_COLUMN}={batch_id - 1}"))
            spark.range(batch_id, batch_id + 1, 1, 1).write.mode("append").parquet(f"{path}/_spans")
            begin = batch_id
        batch.write.mode("overwrite").parquet(f"{path}/span={begin}/{BATCH_COLUMN}={batch_id}")
    return write


def append_changelog(aggregate: DataFrame, path: str, checkpoint: str, keys: list[str],
                     processing_time: str | None = None,
                     merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changelog at ``path``."""
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(path, keys, merge_every))
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, processing_time).start()


def read_latest(spark: SparkSession, path: str, keys: list[str], values: list[str],
                schema: T.StructType, dealt_by: list[str] | None = None) -> DataFrame:
    """The latest row per key of a changelog (NULL keys form their own key).

    With ``dealt_by``, some of ``keys``, rows with the same values there meet in one task, and later steps that
    group by them need no shuffle of their own. This suits keys that few batches update, as the log is then
    shuffled as it is.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(full).parquet(f"{path}/span={newest_span(spark, path)}")
    if dealt_by:
        log = log.repartition(*dealt_by)
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run(*queries: StreamingQuery) -> None:
    """Wait for availableNow queries to consume their input, failing on error."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
