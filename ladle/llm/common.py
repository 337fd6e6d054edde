"""Helpers the corpus operators share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ladle.session import ensure_checkpoint_dir, run_folder
from ladle.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Like ``keep``, compressed: for tables about as large as the corpus."""
    path = f"{run_folder(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ``columns`` to all tasks, however small they are: each means much work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def whole_runs(frames: Iterator[pd.DataFrame],
               keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Re-cut a partition sorted by ``keys`` so that no run of equal keys is split.

    Yields frames with the positions at which their runs begin, and the end.
    """
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        if rest and (frame[keys].iloc[-1] == rest[0][keys].iloc[0]).all():
            rest.append(frame)  # still the run that is being gathered
            continue
        frame = pd.concat([*rest, frame], ignore_index=True)
        bounds = run_bounds(frame, keys)
        if len(bounds) > 2:
            yield frame.iloc[:bounds[-2]], bounds[:-1]
        rest = [frame.iloc[bounds[-2]:]]
    if rest:
        frame = pd.concat(rest, ignore_index=True)
        yield frame, run_bounds(frame, keys)


def run_bounds(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(frame), bool)
    new[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(frame))


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI lies in, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
