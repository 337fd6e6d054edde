"""The language of every word, and of the whole text.

A linear-chain conditional random field labels words in texts that switch between
languages. A word's features are its affixes, the other character n-grams in it
and the word itself as a lexicon entry; learned transitions say how rarely a
language changes from one word to the next. Forward-backward passes give
every word's probabilities, and their mean the text's.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.llm.common import read

#: Labelled passages the model is fitted on, at most, over all languages, and their words.
PASSAGES = 40_000
PASSAGE_WORDS = 16
#: Passages taken from one document, spread over its whole text.
PASSAGES_PER_DOCUMENT = 8
#: Label of a text in which no language can be told.
UNDETERMINED = "und"

_FEATURES = 1 << 18
#: ASCII characters other than letters separate words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))

#: Letters of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals of all kinds are none."""
    return any(map(str.isalpha, text))


def letter_words(text: str) -> list[bytes]:
    """The words of ``text`` in lower case; in scripts without spaces, each character is one."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class Model:
    """Languages, a score per hashed feature and language, and log transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all ``words`` one after another, and where each word's begin."""
    # A marked word: n-grams with a mark are its affixes, the others its inner n-grams.
    line = np.frombuffer(b"".join(b"\x01%b\x02" % w for w in words), np.uint8).astype(np.uint64)
    begins = np.flatnonzero(line == 1)
    ends = np.append(begins[1:], len(line))
    word = np.repeat(np.arange(len(words)), ends - begins)
    room = ends[word] - np.arange(len(line))
    hashed, owner = [], []
    gram = line.copy()
    for size in (2, 3, 4, 5):
        gram = gram[:-1] * np.uint64(257) + line[size - 1:] if len(gram) > 1 else gram[:0]
        whole = np.flatnonzero(room[:len(gram)] >= size)
        hashed.append(gram[whole] + np.uint64(size << 56))
        owner.append(word[whole])
    hashed.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    owner.append(np.arange(len(words)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    mixed = np.concatenate(hashed)[order] * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(46)).astype(np.int32), np.searchsorted(owner[order],
                                                                      np.arange(len(words)))


def vocabulary_features(words: list[bytes], together: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """``word_features`` of a large vocabulary, a part at a time to save memory."""
    features, begins, before = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    for at in range(0, len(words), together):
        found, starts = word_features(words[at:at + together])
        features.append(found)
        begins.append(starts + before)
        before += len(found)
    return np.concatenate(features), np.concatenate(begins)


def _chances(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def fit(passages: list[tuple[str, list[bytes]]], epochs: int = 6, joined: int = 4,
        batch: int = 256, rate: float = 0.3, seed: int = 0) -> Model:
    """Fit the field to labelled passages of equal length by gradient steps on its likelihood.

    Passages in random languages are joined into texts that switch between them.
    """
    languages = sorted({lang for lang, _ in passages})
    width = len(languages)
    weights, transitions = np.zeros((_FEATURES, width), np.float32), np.zeros((width, width))
    if not passages:
        return Model(languages, weights, transitions)
    index = defaultdict(count().__next__)
    words = np.array([[index[w] for w in ws] for _, ws in passages])
    features, begins = vocabulary_features(list(index))
    ends = np.append(begins[1:], len(features))
    labels = np.array([languages.index(lang) for lang, _ in passages])
    draw = np.random.default_rng(seed)
    steepness, turning = np.full(weights.shape, 1e-6, np.float32), np.full(transitions.shape, 1e-6)
    steps = max(1, epochs * len(passages) // (joined * batch))
    for _ in range(steps):
        chosen = draw.integers(len(passages), size=(batch, joined))
        text = words[chosen].reshape(batch, -1)
        truth = np.eye(width)[np.repeat(labels[chosen], words.shape[1], axis=1)]
        used, at = np.unique(text, return_inverse=True)
        sizes = ends[used] - begins[used]
        flat = np.repeat(begins[used] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        flat = features[flat + np.arange(len(flat))]
        owner = np.repeat(np.arange(len(used)), sizes)
        scores = np.add.reduceat(weights[flat], np.searchsorted(owner, np.arange(len(used))))
        seen = _chances(scores)[at.reshape(text.shape)]
        step = np.exp(transitions)
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        forward[:, 0] = seen[:, 0] / seen[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, text.shape[1]):
            now = forward[:, t - 1] @ step * seen[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(text.shape[1] - 2, -1, -1):
            now = (seen[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] = now / now.sum(axis=1, keepdims=True)
        posterior = forward * backward
        posterior /= posterior.sum(axis=2, keepdims=True)
        pairs = forward[:, :-1, :, None] * step * (seen * backward)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        missed = np.zeros((len(used), width))
        np.add.at(missed, at.reshape(-1), (truth - posterior).reshape(-1, width))
        slope = np.stack([np.bincount(flat, missed[owner, k], _FEATURES) for k in range(width)],
                         axis=1).astype(np.float32) / batch
        steepness += slope ** 2
        weights += rate * slope / np.sqrt(steepness)
        slope = (np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))) / batch
        turning += slope ** 2
        transitions += rate * slope / np.sqrt(turning)
    return Model(languages, weights.astype(np.float32), transitions)


def posteriors(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's language probabilities by forward-backward, for texts laid end to end.

    ``sizes`` are the texts' numbers of words, none of them 0. All texts advance together.
    """
    seen, step = _chances(scores), np.exp(transitions).astype(scores.dtype)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    result = np.empty_like(seen)
    now = np.ones((len(sizes), seen.shape[1]), seen.dtype)
    for t, n in enumerate(active.tolist()):
        at = begins[:n] + t
        now = (now[:n] @ step if t else now) * seen[at]
        now /= now.sum(axis=1, keepdims=True)
        result[at] = now
    after = np.ones((len(sizes), seen.shape[1]), seen.dtype)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        at = begins[:n] + t
        now = (after[:n] * seen[at + 1]) @ step.T
        now /= now.sum(axis=1, keepdims=True)
        after[:n] = now
        result[at] *= now
    return result / result.sum(axis=1, keepdims=True)


def passages(labelled: DataFrame, most: int = PASSAGES, words: int = PASSAGE_WORDS,
             per_document: int = PASSAGES_PER_DOCUMENT) -> list[tuple[str, list[bytes]]]:
    """At most about ``most`` passages from the texts of ``labelled`` (text, lang), evenly by language.

    Equal texts count once. Texts shorter than a passage are joined with others in their language.
    """
    labelled = labelled.where("lang is not null and text is not null").select(
        F.col("text").cast("string"), F.col("lang").cast("string")).withColumn("key", F.xxhash64("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(letter_words(text)) for text in batch[0].to_pylist()]
            held = [float(min(per_document, n // words or n / words)) for n in sizes]
            yield pa.RecordBatch.from_arrays([batch[1], batch[2], pa.array(held, pa.float64())],
                                             ["lang", "key", "held"])

    held = {r["lang"]: r["held"] for r in
            labelled.mapInArrow(measure, "lang string, key long, held double").where("held > 0")
            .distinct().groupBy("lang").agg(F.sum("held").alias("held")).collect()}
    if not held:
        return []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for text, lang, place in zip(*(c.to_pylist() for c in batch.columns)):
                line = letter_words(text)
                for k in range(min(per_document, len(line) // words or 1)):
                    at = (place + k * len(line) // per_document) % max(1, len(line) - words + 1)
                    langs.append(lang)
                    found.append(b" ".join(line[at:at + words]))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()),
                                              pa.array(found, pa.binary())], ["lang", "words"])

    place = F.pmod("key", F.lit(1 << 30))
    share = F.create_map(*[F.lit(x) for lang, n in held.items()
                           for x in (lang, most / len(held) / n)])[F.col("lang")]
    drawn = labelled.where(place < share * (1 << 30)).dropDuplicates(["lang", "key"])
    rows = drawn.select("text", "lang", place).mapInArrow(cut, "lang string, words binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["words"])))  # the same model from the same rows
    whole, short = [], defaultdict(list)
    for row in rows:
        line = bytes(row["words"]).split()
        if len(line) == words:
            whole.append((row["lang"], line))
        else:
            short[row["lang"]] += line
    for lang, line in short.items():  # the last one is filled up from the first
        whole += [(lang, [line[k % len(line)] for k in range(at, at + words)])
                  for at in range(0, len(line), words)]
    return whole


_RUN = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])


def _labels(batches: Iterator[pa.RecordBatch], model: Model, chunk_chars: int = 4_000_000,
            remembered: int = 300_000) -> Iterator[pa.RecordBatch]:
    """(doc_id, lang, score, runs) for all rows of ``batches`` (an id and a text), in their order.

    Up to ``remembered`` words keep their scores between texts.
    """
    languages, weights, transitions = model.languages, model.weights, model.transitions
    names = pa.array([*languages, UNDETERMINED])
    index = defaultdict(count().__next__)
    scores = np.zeros((0, len(languages)), np.float32)
    for ids, texts in _chunks(batches, chunk_chars):
        if len(index) > remembered:
            index, scores = defaultdict(count().__next__), scores[:0]
        words, sizes = [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            if text and languages and has_letter(text):
                line = letter_words(text)
                sizes[k] = len(line)
                words.append(np.fromiter(map(index.__getitem__, line), np.int64, len(line)))
        if len(index) > len(scores):
            new, parts = list(index)[len(scores):], [scores]
            for at in range(0, len(new), 20_000):  # a word has dozens of features
                features, begins = word_features(new[at:at + 20_000])
                parts.append(np.add.reduceat(weights[features], begins))
            scores = np.concatenate(parts)
        best = np.full(len(texts), len(languages))
        means, runs_of = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        first, lengths, labels = (np.zeros(0, np.int64),) * 3
        told = np.flatnonzero(sizes)
        if len(told):
            chances = posteriors(scores[np.concatenate(words)], sizes[told], transitions)
            ends = np.cumsum(sizes[told])
            begins = ends - sizes[told]
            share = np.add.reduceat(chances, begins, dtype=np.float64) / sizes[told, None]
            best[told], means[told] = share.argmax(axis=1), share.max(axis=1)
            word_label = chances.argmax(axis=1)
            new = np.append(True, word_label[1:] != word_label[:-1])
            new[begins] = True
            starts = np.flatnonzero(new)
            text_of = np.searchsorted(ends, starts, side="right")
            first, labels = starts - begins[text_of], word_label[starts]
            lengths = np.diff(np.append(starts, ends[-1]))
            runs_of[told] = np.bincount(text_of, minlength=len(told))
        runs = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(runs_of)), pa.int32()),
            pa.StructArray.from_arrays([names.take(pa.array(labels)), pa.array(first, pa.int32()),
                                        pa.array(lengths, pa.int32())], fields=list(_RUN)))
        yield pa.RecordBatch.from_arrays(
            [ids, names.take(pa.array(best)), pa.array(np.minimum(means, 1.0)), runs],
            ["doc_id", "lang", "score", "runs"])


def identify(documents: DataFrame, model: Model, chunk_chars: int = 4_000_000,
             remembered: int = 300_000) -> DataFrame:
    """(doc_id, lang, score, runs) for every row of ``documents``.

    ``lang`` is the language with the largest mean probability over all words
    of the whole text, ``score`` that mean, and ``runs`` the stretches of words
    in one language. A text that is null or has no letter is ``und`` with score 0, and so
    is every text if the model knows no language. Columns other than doc_id and
    text are ignored. Up to ``remembered`` words keep their scores between texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _labels(batches, shared.value, chunk_chars, remembered),
        "doc_id long, lang string, score double, "
        "runs array<struct<lang:string,first_word:int,words:int>>")


def _chunks(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of about ``chars`` characters at a time."""
    for batch in batches:
        ids, column = batch.columns
        begin, gathered, texts = 0, 0, []
        for at, text in enumerate(column):
            texts.append(text.as_py())
            gathered += len(texts[-1] or "")
            if gathered >= chars or at + 1 == len(column):
                yield ids[begin:at + 1], texts
                begin, gathered, texts = at + 1, 0, []


def fold(doc_id: str, folds: int) -> F.Column:
    """A fixed fold for each document: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a model that never saw a third of them (``held_out``)."""
    documents = read(spark, data_dir, "documents")
    model = fit(passages(documents.where(fold("doc_id", 3) != 1)))
    return identify(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str,
                    least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is mostly in one of the languages their labels name.

    Every row is judged by its own text, whatever its doc_id. Without any labelled text there is
    nothing to tell languages by, and all rows stay.
    """
    model = fit(passages(docs))
    if not model.languages:
        return docs
    shared = spark.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()

        def texts() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    yield pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch["text"]], ["doc_id", "text"])

        kept: list[bool] = []
        for found in _labels(texts(), shared.value):
            kept += [lang != UNDETERMINED and score >= least_score
                     for lang, score in zip(found["lang"].to_pylist(), found["score"].to_pylist())]
            if len(kept) == waiting[0].num_rows:  # labels never reach across batches
                yield waiting.popleft().filter(pa.array(kept))
                kept = []

    return docs.mapInArrow(identified, docs.schema)
