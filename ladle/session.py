"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition
# counts from measured shuffle sizes (broadcasting a join side only when its
# measured size is under the threshold, splitting skewed partitions).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ladle",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above plus ``conf``.

    On a cluster, leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their published tables, staged snapshots and streaming
    checkpoints below it, so every executor can read them back after a loss.
    Without that setting, the session's checkpoint folder is used; when
    neither is set, a folder below the warehouse directory
    (``spark.sql.warehouse.dir``, the shared table storage) becomes the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark.sparkContext
        if not context.getCheckpointDir():
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise ValueError("spark.checkpoint.dir is not set; point it at a folder every "
                                 "executor can reach (for example an object-store prefix)")
            context.setCheckpointDir(warehouse.rstrip("/") + "/_ladle_scratch")
        root = context.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the scratch root."""
    return f"{scratch_root(spark)}/ladle/{job}/{uuid.uuid4().hex}"
