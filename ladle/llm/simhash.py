"""Near-duplicate documents by SimHash.

A document's fingerprint holds, for each of 64 bits, the majority among the
hashes of its word shingles. Documents whose fingerprints differ in few bits
are linked. Two fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` bands of bits, so only fingerprints that share a band are
compared: tile against tile, exactly, by exclusive-or and bit counts. Tiles
whose fingerprints' bit counts differ by more than the radius are skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.llm.common import keep, read, whole_runs, words_of
from ladle.llm.components import components, stars
from ladle.llm.tiles import PAIR, tile_pairs
from ladle.session import run_folder

SHINGLE_WORDS = 3
RADIUS = 2
TILE_ROWS = 16384
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words, repeats included; of all words if there are fewer."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[s:e], seed) for s, e in
                        zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
                       np.uint64, len(words) - size + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of ``hashes``, as a signed 64-bit number."""
    if not len(hashes):
        return 0
    counts = np.zeros((8, 8), np.int64)
    for shift in range(8):
        # One bit of every byte, summed in byte-wide lanes that hold up to 255.
        lanes = (hashes >> np.uint64(shift)) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[:, shift] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).reshape(64)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text; zero where there is no word."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(shingle_hashes(text.as_py(), shingle_words)) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(fps, pa.int64())],
                                             ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fp long")


def links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints ``fp`` within ``radius`` bits."""
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    bands = F.array(*[
        F.shiftrightunsigned(F.shiftleft("fp", 64 - high), 64 - high + low)
        * F.lit(radius + 1) + F.lit(k) if k else
        F.shiftrightunsigned(F.shiftleft("fp", 64 - high), 64 - high) * F.lit(radius + 1)
        for k, (low, high) in enumerate(zip(edges, edges[1:]))])
    members = prints.select(F.explode(bands).alias("bucket"), F.bit_count("fp").alias("level"),
                            F.col("fp").alias("member"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_runs(frames, PAIR):
            fps, second = frame["member"].to_numpy().view(np.uint64), frame["second"].to_numpy()
            inside = (frame["tile"] == frame["other"]).to_numpy()
            found = []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                if end - begin == 1:
                    continue
                middle = begin if inside[begin] else begin + np.searchsorted(second[begin:end], True)
                left, right = fps[begin:end if inside[begin] else middle], fps[middle:end]
                for at in range(0, len(left), 256):
                    block = left[at:at + 256]
                    x, y = np.nonzero(np.bitwise_count(block[:, None] ^ right) <= radius)
                    found.append((block[x], right[y]))
            if found:
                a, b = stars(*(np.concatenate(side).view(np.int64) for side in zip(*found)))
                yield pd.DataFrame({"a": a, "b": b})

    return tile_pairs(members, tile_rows, radius).mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Null and empty texts have fingerprint zero and are
    linked like any other; equal texts have equal fingerprints. Rows with a
    null doc_id keep a null there and count in no component's number. Columns
    other than doc_id and text are ignored.
    """
    prints = keep(fingerprints(documents, shingle_words))
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(classes.select("fp"), radius))
    joined = (classes.join(roots.withColumnRenamed("id", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written out, so that a fingerprint of very many documents can be split in the join.
    of_print = keep(joined.join(smallest, "root").select("fp", "component_id"))
    return prints.join(of_print, "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and near-duplicate component."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each component stays.

    It is one with the smallest doc_id; a row without doc_id stays only if no other row has one.
    """
    # Written out, so that every later read sees the same row numbers.
    path = f"{run_folder(spark, 'near_duplicates')}/{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("id").isNull(), "id", "_row")
    kept = keep(found.select(F.col("doc_id").alias("_row"), "component_id")
                .join(rows.select("_row", F.col("doc_id").alias("id")), "_row")
                .groupBy("component_id").agg(F.min_by("_row", order).alias("_row")).select("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
