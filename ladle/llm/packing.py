"""Packing documents into as few training sequences as possible.

Only documents longer than a sequence are cut. How the pieces share sequences is planned
on the number of pieces of each length, which is bounded by the sequence
length whatever the corpus. The plan first applies the Martello-Toth reduction: a
set of pieces that fills a sequence at least as well as any alternative
for its longest piece is fixed for good. Best fit, longest pieces first, packs what remains.
Every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ladle.llm.common import read, stored
from ladle.llm.tokens import default_vocabulary, encoder, load_ranks, load_special, slices

SEQUENCE_TOKENS = 2048
#: Token that ends every document.
END = 0
#: Pieces of one length that one task ranks, about.
RANKED_ROWS = 200_000
#: The same for pieces that carry their ids, of which a task holds all at once.
RANKED_TEXTS = 5_000

#: (sequences laid out alike, [(length, pieces of that length in each)])
Layout = tuple[int, list[tuple[int, int]]]


def dominating_sets(left: dict[int, int], capacity: int) -> list[Layout]:
    """Fix the single pieces and pairs that dominate every other choice; takes them from ``left``.

    A longest piece with one partner dominates if no set of other pieces
    beside it holds more than the partner does alone.
    """
    fixed = []
    for longest in sorted(left, reverse=True):
        while left[longest]:
            gap = capacity - longest
            there = np.array(sorted(n for n in left if left[n] - (n == longest) > 0 and n <= gap))
            if not len(there):
                fixed.append((left[longest], [(longest, 1)]))
                left[longest] = 0
                break
            partner = int(there[-1])
            if partner < gap and 2 * there[0] <= gap:
                if 3 * there[0] <= gap:
                    break
                mate = np.searchsorted(there, gap - there, side="right") - 1
                pairs = (there + there[mate])[mate >= 0]
                if pairs.max(initial=0) > partner:
                    break
            if partner == longest:
                times = left[longest] // 2
                fixed.append((times, [(longest, 2)]))
                left[longest] -= 2 * times
            else:
                times = min(left[longest], left[partner])
                fixed.append((times, [(longest, 1), (partner, 1)]))
                left[longest] -= times
                left[partner] -= times
    return fixed


def best_fit(left: dict[int, int], capacity: int) -> list[Layout]:
    """Longest first, every piece into the fullest sequence that has room for it."""
    gaps: list[int] = []
    open_: dict[int, list[Layout]] = {}

    def put(gap: int, times: int, content: list[tuple[int, int]]) -> None:
        if times:
            if gap not in open_:
                insort(gaps, gap)
            open_.setdefault(gap, []).append((times, content))

    for length in sorted((n for n in left if left[n]), reverse=True):
        count = left[length]
        while count:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                times, content = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:
                gap, content = capacity, []
                times = -(-count // (capacity // length))
            each = gap // length
            full = min(times, count // each)
            put(gap - each * length, full, [*content, (length, each)])
            count -= full * each
            if full < times:
                rest = min(count, each - 1) if count < each else 0
                if rest:
                    put(gap - rest * length, 1, [*content, (length, rest)])
                    count -= rest
                put(gap, times - full - bool(rest), content)
    return [layout for group in open_.values() for layout in group if layout[1]]


def plan(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Layouts that together hold ``counts[n]`` pieces of each length ``n``."""
    left = dict(counts)
    return dominating_sets(left, capacity) + best_fit(left, capacity)


def pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
           id_bytes: int = 4) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every whole text; ``ids`` are little-endian numbers of ``id_bytes``.

    Names of special tokens in a text become those tokens, as in the tokenizers library. A null
    text counts as empty: its only token is the end. Of a document that
    must be cut, the first piece is the one that may be shorter.
    """
    shared = documents.sparkSession.sparkContext.broadcast((load_ranks(vocabulary), load_special(vocabulary)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*shared.value)
        for batch in slices(batches, 1000):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(text or ""), np.uint32(END)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(min(first, len(ids)), len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[a:b].astype(f"<u{id_bytes}").tobytes())
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS,
         ranked_rows: int = RANKED_ROWS) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: where each lies, gapless from 0.

    ``items`` has a column ``length`` from 1 to ``capacity`` and any others,
    which stay as they are (their names must differ from the two new ones).
    """
    items = stored(items, "packing")
    counts = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    begins, sequence, offset, each, rank_of = [], [], [], [], dict.fromkeys(counts, 0)
    first = 0
    for times, content in plan(counts, capacity):
        at = 0
        for length, uses in content:
            begins.append((length, rank_of[length]))
            sequence.append(first)
            offset.append(at)
            each.append(uses)
            rank_of[length] += times * uses
            at += length * uses
        first += times
    order = sorted(range(len(begins)), key=begins.__getitem__)
    slots = np.array([(length << 48) + rank for length, rank in begins], np.int64)[order]
    sequence, offset, each = (np.array(v, np.int64)[order] for v in (sequence, offset, each))

    # A frequent length is ranked in many groups, each beginning where the one before ends.
    groups = F.create_map(*[F.lit(x) for n, c in counts.items() if c > ranked_rows
                            for x in (n, c // ranked_rows + 1)]) if counts else F.create_map()
    share = F.coalesce(F.try_element_at(groups.cast("map<bigint,bigint>"), F.col("length").cast("long")),
                       F.lit(1))
    dealt = items.select(F.struct(*items.columns).alias("item"), F.col("length").cast("long"),
                         F.pmod(F.xxhash64(*[c for c, kind in items.dtypes if "map" not in kind]),
                                share).alias("group"))
    sizes = dealt.groupBy("length", "group").count()
    earlier = (Window.partitionBy("length").orderBy("group")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0))
                          .alias("begin"))
    # A full order, so that a part that is computed again gets the same places.
    within = Window.partitionBy("length", "group").orderBy(
        *[F.col(f"item.`{c}`") for c, kind in items.dtypes if "map" not in kind])
    ranked = (dealt.withColumn("rank", F.row_number().over(within)).join(starts, ["length", "group"])
              .select("item", "length", (F.col("begin") + F.col("rank") - 1).alias("rank")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slots, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        nth = (length.to_numpy() << 48) + rank.to_numpy() - slots[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // each[at],
                             "offset": offset[at] + nth % each[at] * length.to_numpy()})

    return ranked.withColumn("place", place("length", "rank")).select("item.*", "place.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, a checksum of its ids, and its place in a sequence of at most 2048 tokens."""
    cut = pieces(read(spark, data_dir, "documents"), default_vocabulary())
    return pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of ``docs`` with their token ids, packed into sequences.

    A sequence is the ids of its pieces one after another, by ``offset``. The vocabulary has fewer than 65,536
    tokens, so ``ids`` hold two bytes for each, which halves what is moved and stored.
    """
    return pack(pieces(docs, default_vocabulary(), id_bytes=2), ranked_rows=RANKED_TEXTS)
