"""Near-duplicate vectors by binary codes and exact cosine similarity.

Iterative quantisation learns a rotation under which the signs of a vector's
coordinates make a balanced binary code: nearby vectors get codes that differ
in few bits. Several tables, each keyed by another choice of code bits, bring together codes.
Only vectors with a code nearby that no earlier table found are fetched for a
table, and decide in double precision. Tables are
added until they retrieve the share asked for of sample pairs that are just similar enough.
Where all vectors fit one tile, all pairs are compared.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.llm.common import keep, read, whole_runs
from ladle.llm.components import components, stars
from ladle.llm.tiles import PAIR, tile_pairs

SIMILARITY = 0.9
#: Vectors that the rotation is learned from, at most.
SAMPLE_ROWS = 20_000
#: Share of the pairs at the lowest similarity that the tables must retrieve.
RECALL = 0.98
TILE_ROWS = 4096
#: Bits of a code, and the sample vectors that pairs are formed of to measure the recall.
BITS = 128
PAIRED_ROWS = 2000

_log = logging.getLogger(__name__)


def vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector_class, vector): the vectors as doubles, and a hash equal vectors share.

    Both are null for vectors that are null, empty or zero, or hold null or
    non-finite components.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch[1]:
                v = (np.zeros(0) if not row.is_valid else
                     row.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0)
                packed.append(v.tobytes() if np.isfinite(v).all() and v.any() else None)
            classes = [None if v is None else
                       xxhash.xxh3_64_intdigest(v) - 2 ** 63 for v in packed]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(classes, pa.int64()), pa.array(packed, pa.binary())],
                ["vec_id", "vector_class", "vector"])

    return embeddings.select(F.col("vec_id").cast("long"),
                             F.col("embedding").cast("array<double>")).mapInArrow(
        of, "vec_id long, vector_class long, vector binary")


def fit_rotation(sample: np.ndarray, bits: int, rounds: int = 50,
                 seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs quantise ``sample`` with the least error found."""
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    axes = axes[:, ::-1][:, :bits]
    low = (sample - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(low @ rotation >= 0, 1.0, -1.0).T @ low)
        rotation = (left @ right).T
    return mean, axes @ rotation


def fit_codes(sample: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) to ``BITS`` signs; short vectors get further, random rotations."""
    mean, projection = fit_rotation(sample, BITS, seed=seed)
    draw, parts = np.random.default_rng(seed + 1), [projection]
    while sum(p.shape[1] for p in parts) < BITS:
        parts.append(np.linalg.qr(draw.normal(size=(len(mean),) * 2))[0])
    return mean, np.concatenate(parts, axis=1)[:, :BITS]


def borderline_pairs(sample: np.ndarray, similarity: float,
                     least: int = 50, most: int = 1000) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of pairs of unit vectors whose cosine is ``similarity`` or little more.

    One group turns each vector of ``sample`` towards another. The other has the sample's own
    least similar links, if there are at least ``least``.
    """
    other = np.roll(sample, 1, axis=0)
    aside = other - (other * sample).sum(axis=1, keepdims=True) * sample
    size = np.linalg.norm(aside, axis=1)
    apart = size > 1e-6
    turned = (similarity * sample[apart]
              + math.sqrt(1 - similarity ** 2) * aside[apart] / size[apart, None])
    groups = [(sample[apart], turned)] if apart.any() else []
    cosines = np.triu(sample @ sample.T, 1)
    x, y = np.nonzero(cosines >= max(similarity, 1e-9))
    if len(x) >= least:
        chosen = np.argsort(cosines[x, y], kind="stable")[:most]
        groups.append((sample[x[chosen]], sample[y[chosen]]))
    return groups


def unit(packed: pd.Series | list) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
    # Scaled first, so that the squares of very large or small components stay finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bit_tables(bits: int, rows: int, similarity: float, recall: float,
               bucket_rows: int = 4096, agreeing: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Code bits that key each table, for ``recall`` of the pairs at ``similarity``.

    ``agreeing`` has groups of such pairs, with the bits (columns) in which each pair's codes agree:
    tables are added until they retrieve enough of every group. When that takes more work than
    comparing all pairs, there is one table without bits, which holds all rows together.
    """
    width = min(bits, max(8, math.ceil(math.log2(max(rows, 1) / bucket_rows))))
    agree = (1 - math.acos(similarity) / math.pi) ** width
    count = max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))
    draw, order, tables = np.random.default_rng(1), np.zeros(0, int), []
    missed = [(group, len(group)) for group in agreeing or []]
    while len(tables) < count or any(len(group) > (1 - recall) * n for group, n in missed):
        if len(tables) >= 1 << width:
            _log.warning("Codes do not tell %d vectors apart: all pairs of codes are compared", rows)
            return [np.zeros(0, int)]
        if len(order) < width:  # every bit is used once before one comes again
            fresh = draw.permutation(bits)
            order = np.concatenate([order, fresh[~np.isin(fresh, order)]])
        tables.append(np.sort(order[:width]))
        order = order[width:]
        missed = [(group[~group[:, tables[-1]].all(axis=1)], n) for group, n in missed]
    return tables


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY,
                    sample_rows: int = SAMPLE_ROWS, recall: float = RECALL,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``embeddings``.

    ``n_links`` counts the other rows whose vector has a cosine of at least
    ``similarity``; ``component_id`` is the smallest vec_id reachable over such
    links, the row's own included. Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing, and vectors of different
    lengths never link. Equal vectors are compared once and counted in full.
    Columns other than vec_id and embedding are ignored.
    """
    rows = keep(vectors(embeddings))
    classes = keep(rows.where("vector_class is not null").groupBy("vector_class")
                   .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                        F.any_value("vector").alias("vector")))
    found = keep(_similar(classes, similarity, sample_rows, recall, tile_rows))
    roots = components(found.select("a", "b")).withColumnRenamed("id", "vector_class")
    linked = found.groupBy(F.col("a").alias("vector_class")).agg(F.sum("n").alias("n"))
    joined = (classes.select("vector_class", "first_id", "copies")
              .join(roots, "vector_class", "left").join(linked, "vector_class", "left")
              .withColumn("root", F.coalesce("root", "vector_class")))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_class = keep(joined.join(smallest, "root").select(
        "vector_class", "component_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.drop("vector").join(of_class, "vector_class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


class _Table(NamedTuple):
    """One table of the vectors of one length."""

    bits: np.ndarray
    #: Most bits in which the codes of candidates differ.
    radius: int
    #: The key bits of each earlier table, as masks of the two halves of a code.
    earlier: list[np.ndarray]


def code_tables(some: np.ndarray, rows: int, projected: tuple[np.ndarray, np.ndarray],
                similarity: float, recall: float, tile_rows: int) -> list[_Table]:
    """The tables for ``rows`` vectors like the unit vectors ``some``.

    The radius holds all borderline pairs of the sample, and by their spread leaves out less than a
    tenth of what the tables may miss.
    """
    mean, projection = projected
    keys, radius = [np.zeros(0, int)], BITS
    if rows > tile_rows:
        agreeing = [((a - mean) @ projection >= 0) == ((b - mean) @ projection >= 0)
                    for a, b in borderline_pairs(some[:PAIRED_ROWS], similarity)]
        keys = bit_tables(BITS, rows, similarity, recall, agreeing=agreeing)
        apart = [(~group).sum(axis=1) for group in agreeing]
        spread = NormalDist().inv_cdf(1 - (1 - recall) / 10)
        radius = max((math.ceil(max(d.max(), d.mean() + spread * d.std())) for d in apart), default=BITS)
    masks = [_halves(np.isin(np.arange(BITS), bits)[None])[0].view(np.uint64) for bits in keys]
    return [_Table(bits, radius, masks[:k]) for k, bits in enumerate(keys)]


def _halves(signs: np.ndarray) -> np.ndarray:
    """Codes of ``BITS`` signs as rows of two integers."""
    return np.packbits(signs, axis=1).view(np.int64)


def _sides(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int, int, int]]]]:
    """Frames with the rows (begin, end) and (begin, end) to compare in each of their tile pairs.

    Both ranges are the same within a tile.
    """
    for frame, bounds in whole_runs(frames, PAIR):
        second = frame["second"].to_numpy()
        inside = (frame["tile"] == frame["other"]).to_numpy()
        found = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            middle = begin + np.searchsorted(second[begin:end], True)
            if inside[begin]:
                found.append((begin, end, begin, end))
            elif begin < middle < end:
                found.append((begin, middle, middle, end))
        yield frame, [f for f in found if f[3] - f[0] > 1]


def _first_met(x: np.ndarray, y: np.ndarray, codes: np.ndarray, table: _Table,
               inside: bool) -> np.ndarray:
    """Which pairs of rows no earlier table has brought together; each once within a tile."""
    new = x < y if inside else np.ones(len(x), bool)
    for mask in table.earlier:
        new &= ((codes[x] ^ codes[y]) & mask).any(axis=1)
    return new


_MEMBER = "bucket long, level int, member long, head long, tail long, number int"


def _similar(classes: DataFrame, similarity: float, sample_rows: int, recall: float,
             tile_rows: int) -> DataFrame:
    """(a, b, n): distinct vectors, one each is connected with, and links found (rows count)."""
    sizes = {r["bytes"]: r["count"] for r in
             classes.groupBy(F.length("vector").alias("bytes")).count().collect()}
    share = sample_rows / max(1, sum(sizes.values()))
    sample = classes.where(F.pmod(F.xxhash64("vector_class"), F.lit(1 << 30)) <= share * (1 << 30))
    drawn: dict[int, list[bytes]] = {}
    for row in sample.select("vector").toLocalIterator():
        drawn.setdefault(len(row["vector"]), []).append(bytes(row["vector"]))
    models, tables = {}, []
    for size, count in sizes.items():
        some = unit(drawn[size]) if size in drawn else np.eye(1, size // 8)
        projected = fit_codes(some)
        own = code_tables(some, count, projected, similarity, recall, tile_rows)
        models[size] = *projected, range(len(tables), len(tables) + len(own))
        tables += own

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                mean, projection, numbers = models[size]
                signs = (unit(part["vector"]) - mean) @ projection >= 0
                head, tail = _halves(signs).T
                for number in numbers:
                    key = np.packbits(signs[:, tables[number].bits], axis=1)
                    yield pd.DataFrame({
                        "bucket": [xxhash.xxh3_64_intdigest(row.tobytes(), number) - 2 ** 63 for row in key],
                        "level": 0, "member": part["vector_class"].to_numpy(),
                        "head": head, "tail": tail, "number": number})

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The members with a code nearby that no earlier table brings together with theirs."""
        for frame, pairs in _sides(frames):
            codes, number = frame[["head", "tail"]].to_numpy().view(np.uint64), frame["number"].to_numpy()
            hit = np.zeros(len(frame), bool)
            for begin, end, first, last in pairs:
                table = tables[number[begin]]
                for at in range(begin, end, 512):
                    left = codes[at:min(at + 512, end)]
                    apart = sum(np.bitwise_count(left[:, None, half] ^ codes[None, first:last, half])
                                for half in (0, 1))
                    x, y = np.nonzero(apart <= table.radius)
                    x, y = x + at, y + first
                    new = _first_met(x, y, codes, table, begin == first)
                    hit[x[new]] = hit[y[new]] = True
            yield frame.loc[hit, ["bucket", "level", "member", "head", "tail", "number"]]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, pairs in _sides(frames):
            codes, number = frame[["head", "tail"]].to_numpy().view(np.uint64), frame["number"].to_numpy()
            member, copies = frame["member"].to_numpy(), frame["copies"].to_numpy()
            links, found = np.zeros(len(frame), np.int64), []
            for begin, end, first, last in pairs:
                right = unit(frame["vector"].iloc[first:last])
                left = right if begin == first else unit(frame["vector"].iloc[begin:end])
                for at in range(begin, end, 512):
                    x, y = np.nonzero(left[at - begin:at - begin + 512] @ right.T >= similarity)
                    x, y = x + at, y + first
                    new = _first_met(x, y, codes, tables[number[begin]], begin == first)
                    x, y = x[new], y[new]
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    found.append((member[x], member[y]))
            if found:
                a, b = stars(*map(np.concatenate, zip(*found)))
                hit = links > 0
                yield pd.DataFrame({"a": np.concatenate([member[hit], a]),
                                    "b": np.concatenate([member[hit], b]),
                                    "n": np.concatenate([links[hit], np.zeros(len(a), int)])})

    coded = classes.select("vector_class", "vector").mapInPandas(code, _MEMBER)
    candidates = keep(tile_pairs(coded, tile_rows, 0).mapInPandas(near, _MEMBER).distinct())
    fetched = candidates.join(classes.select(F.col("vector_class").alias("member"), "copies", "vector"),
                              "member")
    return tile_pairs(fetched, tile_rows, 0).mapInPandas(compare, "a long, b long, n long")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links, component, and whether it is the one its component keeps."""
    return near_duplicates(read(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
