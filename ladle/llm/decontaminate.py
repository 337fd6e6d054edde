"""Benchmark passages in documents, by greedy string tiling.

A document and a benchmark item are matched wherever they share a seed of
several words, found with a Karp-Rabin hash that rolls over the document. The longest
matches are marked first, no word is matched twice, and the share of the item
that ends up marked tells whether the document gives it away. The order of the
passages plays no part, so reordered copies are caught too.

The benchmark is a stated set of queries. It is read in blocks of bounded size, and
every block is compared with all documents where they lie.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladle.llm.common import read

#: Words of the shortest match that counts.
MATCH_WORDS = 5
#: Share of an item's words that matches must cover.
COVERAGE = 0.8
#: Pairs of places in a text and one item that are listed one by one. Repetitive texts have more.
LISTED_PAIRS = 50_000
#: Benchmark words held in memory at a time.
BLOCK_WORDS = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def passage_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; none for null."""
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def seed_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """The polynomial hash of every run of ``size`` numbers."""
    rolled = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + ids[k:k + len(rolled)]
    return rolled


def tiles(starts: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (length, place in the text, place in the item), longest first.

    ``starts`` holds every place in the text and the item from which ``size``
    words agree. Among matches of equal length the earlier in the text wins, then the
    earlier in the item.
    """
    runs, last = [], {}
    for text_at, item_at in sorted(starts):
        run = last.get(text_at - item_at)
        if run and run[1] + run[0] - size + 1 == text_at:
            run[0] += 1  # the same diagonal goes on
        else:
            last[text_at - item_at] = run = [size, text_at, item_at]
            runs.append(run)
    heap = [(-length, t, i) for length, t, i in runs]
    heapq.heapify(heap)
    in_text, in_item, found = set(), set(), []
    whole = max((i + length for length, _, i in runs), default=0)
    while heap and whole - len(in_item) >= size:  # else no match can be left in the item
        length, t, i = heapq.heappop(heap)
        free = [t + k not in in_text and i + k not in in_item for k in range(-length)]
        if all(free):
            in_text.update(range(t, t - length))
            in_item.update(range(i, i - length))
            found.append((-length, t, i))
            continue
        begin = None
        for k, is_free in enumerate([*free, False]):  # what is left of it competes again
            if is_free and begin is None:
                begin = k
            elif not is_free and begin is not None:
                if k - begin >= size:
                    heapq.heappush(heap, (begin - k, t + begin, i + begin))
                begin = None
    return found


def repetitive_tiles(text: np.ndarray, item: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """The same as ``tiles`` from all words of a text and an item, without listing the places where they agree.

    Each tile costs one pass over the text for each word of the item, however often either repeats itself.
    """
    text, item, found = text.astype(np.int64), item.astype(np.int64), []
    while True:
        best, run = (1 - size, 0, 0), np.zeros(len(text) + 1, np.int32)
        for place, word in enumerate(item):
            run[1:] = np.where(text == word, run[:-1] + 1, 0)  # words that agree up to here
            end = int(run.argmax())
            length = int(run[end])
            best = min(best, (-length, end - length, place + 1 - length))
        length, text_at, item_at = -best[0], *best[1:]
        if length < size:
            return found
        found.append((length, text_at, item_at))
        text[text_at:text_at + length], item[item_at:item_at + length] = -1, -2  # never equal again


class _Block:
    """Some benchmark items, indexed by their seeds."""

    def __init__(self, items: list[tuple[int, list[bytes]]], size: int) -> None:
        self.size = size
        self.items = [(item_id, len(words)) for item_id, words in items]
        self.numbers: dict[bytes, int] = {}
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.ids = []
        for at, (_, words) in enumerate(items):
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words],
                           np.uint64)
            self.ids.append(ids)
            for place, seed in enumerate(seed_hashes(ids, size).tolist()):
                self.seeds[seed].append((at, place))
        self.known = np.array(sorted(self.seeds), np.uint64)

    def matches(self, text: str | None) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """(position of an item, its tiles) for every item that shares a seed with ``text``."""
        words = passage_words(text)
        number = self.numbers.get
        ids = np.fromiter((number(w, 0) for w in words), np.uint64, len(words))
        # Only where no word is unknown to the benchmark can a seed begin.
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        places = np.flatnonzero(unknown[self.size:] == unknown[:-self.size])
        if not len(places) or not len(self.known):
            return
        rolled = seed_hashes(ids, self.size)[places]
        at = np.minimum(np.searchsorted(self.known, rolled), len(self.known) - 1)
        hit = self.known[at] == rolled
        pairs: Counter = Counter()
        for seed, uses in zip(*(x.tolist() for x in np.unique(rolled[hit], return_counts=True))):
            for item, _ in self.seeds[seed]:
                pairs[item] += uses
        repetitive = {item for item, n in pairs.items() if n > LISTED_PAIRS}
        for item in repetitive:
            yield item, repetitive_tiles(ids, self.ids[item], self.size)
        shared: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, seed in zip(places[hit].tolist(), rolled[hit].tolist()):
            for item, item_at in self.seeds[seed]:
                if item not in repetitive and (ids[place:place + self.size]
                        == self.ids[item][item_at:item_at + self.size]).all():
                    shared[item].append((place, item_at))
        for item, starts in shared.items():
            yield item, tiles(starts, self.size)

    def found(self, text: str | None, coverage: float) -> Iterator[tuple[int, float, list]]:
        """(item_id, coverage, tiles) of every item of which at least ``coverage`` is in ``text``."""
        for item, marked in self.matches(text):
            item_id, length = self.items[item]
            share = sum(m[0] for m in marked) / length
            if share >= coverage:
                yield item_id, share, marked


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    items, words = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        items.append((row["item_id"], passage_words(row["text"])))
        words += len(items[-1][1])
        if words >= block_words:
            yield items
            items, words = [], 0
    yield items


_TILE = ("words", "text_word", "item_word")
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                    ("longest", pa.int32()),
                    ("tiles", pa.list_(pa.struct([(name, pa.int32()) for name in _TILE])))])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      match_words: int = MATCH_WORDS,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """A row per document and benchmark item of which at least ``coverage`` was found.

    Returns doc_id, item_id, coverage, the longest match in words, and all
    matches with their word positions. Case and ASCII punctuation are ignored. Null and
    empty texts match nothing, nor do items of fewer than ``match_words`` words,
    which cannot be told from chance. Repeated rows on either side each get
    their own rows. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spark, found = documents.sparkSession, None
    for items in _blocks(benchmark, block_words):
        shared = spark.sparkContext.broadcast(items)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = _Block(shared.value, match_words)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch[0], batch[1]):
                    for item_id, share, marked in block.found(text.as_py(), coverage):
                        rows.append({"doc_id": doc_id.as_py(), "item_id": item_id,
                                     "coverage": share, "longest": marked[0][0],
                                     "tiles": [dict(zip(_TILE, m)) for m in marked]})
                yield pa.RecordBatch.from_pylist(rows, _FOUND)

        part = texts.mapInArrow(scan, from_arrow_schema(_FOUND))
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    found = benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "longest", F.size("tiles").alias("n_tiles"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that hold no item of the benchmark, each judged by its own text."""
    for items in _blocks(read(spark, data_dir, "benchmark"), BLOCK_WORDS):
        shared = spark.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = _Block(shared.value, MATCH_WORDS)
            for batch in batches:
                yield batch.filter(pa.array([not any(block.found(text.as_py(), COVERAGE)) for text in batch["text"]],
                                            pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
