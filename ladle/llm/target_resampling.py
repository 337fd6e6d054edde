"""Drawing the documents that look most like a target collection.

Words and runs of words are hashed into buckets. How much more often the target texts fall into a bucket
than the corpus does is the bucket's gain, and a document's weight is the sum of the gains of its
features. Random numbers fixed by the document's id turn the highest weights into a sample without
replacement that follows the target's distribution.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.llm.common import keep, read
from ladle.llm.ranking import numbered

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 3
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Lower-cases A-Z; every other ASCII byte that is neither a letter nor a digit becomes a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or re.match(rb"[0-9a-z]", bytes([b])) else 32
              for b in range(256))


def bucket_counts(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, Counter]:
    """The words of a UTF-8 text and how many of its features fall into each bucket."""
    words = (text or b"").translate(_FOLD).split()
    # The checksum of a run goes on from that of the run without its last word.
    sums, counts = list(map(crc32, words)), Counter()
    later = [b" " + word for word in words]
    for length in range(1, LONGEST + 1):
        counts.update((np.array(sums, np.int64) % buckets).tolist())
        sums = list(map(crc32, later[length:], sums))
    return len(words), counts


def corpus_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``texts`` (column ``text``) in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch[0]:
                total.update(bucket_counts(text.as_py(), buckets)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                          pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in (texts.select(F.col("text").cast("string").cast("binary"))
                      .mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # one row a bucket at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature in each bucket adds to a weight, in thousandths."""
    whole, sought, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (whole + buckets) / ((s + 1) * (sought + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """A Gumbel number in thousandths that depends on the id and the seed alone."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, by likeness to ``target``.

    Returns doc_id, n_features, weight, score and rank of every document; rank is null for those
    not drawn. Ties go to the smaller doc_id, null ids last. A null text has no words, documents with
    a null id share one random number, and repeated rows are documents of their own. Without target
    texts, weights only say how rare a document's features are. Other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(gains(corpus_counts(documents), corpus_counts(target)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                words, counts = bucket_counts(text.as_py(), len(gain))
                uses = np.fromiter(counts.values(), np.int64, len(counts))
                weight = int(gain[np.fromiter(counts, np.int64, len(counts))] @ uses)
                rows.append((doc_id, words, int(uses.sum()), weight, weight + noise(doc_id, seed)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = keep(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
                  .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long"))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered(scored, [(~enough).asc(), F.desc("score"), F.asc_nulls_last("doc_id"),
                               F.asc("n_features"), F.asc("weight"), F.asc("n_words")])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents that is most like the benchmark's texts, ranked."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
