"""How likely texts are to be toxic, by a weighted lexicon learned from labelled texts.

Characters are folded first, so that look-alike letters and digits put for letters do not hide a word. An
Aho-Corasick automaton then finds all entries of the lexicon in one pass. An entry is a
word or the beginning of a family of words, and weighs as much as it is more frequent in toxic
texts. Matches inside exception phrases, in which an entry is harmless, do not count. The sum
of the weights is set against the length of the text and turned into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ladle.llm.common import keep, read, spread

#: Labelled texts of each class that the lexicon is learned from, at most.
LABELLED_TEXTS = 10_000
#: Letters of the shortest and longest word beginnings that can stand for a family of words.
FAMILY_LETTERS = (4, 10)
#: How many times as frequent in toxic texts an entry must be, and how sure that must be (a log likelihood).
LEAST_RATIO, EVIDENCE = 10.0, 10.0
#: Clean texts that a phrase must occur in to be an exception.
EXCEPTION_TEXTS = 3
#: Words that every text counts as having besides its own, so that one match in a few words is not all.
EXTRA_WORDS = 20
THRESHOLD = 0.7

#: Letters of other alphabets and digits, with the Latin letters that they are put for.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "α": "a", "ε": "e",
    "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "l": "i",  # as 1 is put for both i and l
}


class _Folded(dict):
    """What each character becomes: letters and digits in their folded form, invisible ones nothing, others a blank."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if unicodedata.category(char) == "Cf":
            folded = ""
        elif char.isalnum() or unicodedata.category(char)[0] == "M":
            folded = "".join(LOOKALIKES.get(c, c) for c in unicodedata.normalize("NFKC", char).lower())
        else:
            folded = " "
        self[code] = folded
        return folded


_FOLD = _Folded()


def fold(text: str | None) -> str:
    """The folded words of a text, with one blank before and after each."""
    return f" {' '.join((text or '').translate(_FOLD).split())} "


class Lexicon(NamedTuple):
    """Entries with their weights, exception phrases, and the slope and offset that give a probability.

    Entries and phrases are folded and begin with a blank; those that end with one are whole words.
    """
    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 0.0
    offset: float = 0.0


def matcher(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry in lexicon.weights:
        found.add_word(entry, (len(entry), entry))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def matches(line: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str]]:
    """Where entries begin in a folded text, without those inside exception phrases."""
    if not len(automaton):
        return []
    found, harmless = [], []
    for end, (size, entry) in automaton.iter(line):
        if entry is None:
            harmless.append((end - size + 1, end))
        else:
            found.append((end - size + 1, entry))
    if harmless:
        covered = np.zeros(len(line), bool)
        for begin, end in harmless:
            covered[begin:end] = True
        found = [match for match in found if not covered[match[0]]]
    return found


def density(line: str, found: list[tuple[int, str]], weights: dict[str, float]) -> float:
    """The weight of a text's matches for its length, on a scale that grows more slowly from 0 on."""
    words = line.count(" ") - 1
    return math.log1p(1000 * sum(weights[entry] for _, entry in found) / (words + EXTRA_WORDS))


def _sketch(line: str) -> int:
    """Equal for most copies of a text with small changes."""
    words = line.split()
    return min(xxhash.xxh3_64_intdigest(" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4))) >> 1


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> DataFrame:
    """(line, toxic): up to ``most`` different folded texts of each class, copies and near copies left out."""
    marked = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id")
              .agg((F.avg("toxic") > 0.5).alias("toxic")))
    different = (documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
                 .join(marked, "doc_id").groupBy("hash").agg(F.min("doc_id").alias("doc_id"),
                                                              F.max("toxic").alias("toxic")))
    drawn = keep(different.where("toxic").orderBy("hash").limit(most)
                 .unionByName(different.where("not toxic").orderBy("hash").limit(most))
                 .select("doc_id", "toxic"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [fold(text) for text in batch[0].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_sketch(line) for line in lines], pa.int64()), pa.array(lines, pa.string()), batch[1]],
                ["sketch", "line", "toxic"])

    # At most twice ``most`` ids, which go to every task.
    texts = documents.join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    return keep(spread(texts.mapInArrow(prepare, "sketch long, line string, toxic boolean")
                       .groupBy("sketch").agg(F.min_by(F.struct("line", "toxic"), "line").alias("text"))
                       .select("text.*"), "line"))


def _counted(texts: DataFrame, parts_of: Callable[[str], Counter]) -> DataFrame:
    """How often the strings that ``parts_of`` counts in a text are used.

    (part, texts, toxic, clean): toxic texts that have it, and its uses in texts of either class.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses, texts_with = (Counter(), Counter()), Counter()
            for line, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                parts = parts_of(line)
                uses[toxic].update(parts)
                texts_with.update(parts.keys() if toxic else ())
            parts = list(uses[0] | uses[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.string()), *[pa.array([own[p] for p in parts], pa.int64())
                                                 for own in (texts_with, uses[1], uses[0])]],
                ["part", "texts", "toxic", "clean"])

    return (texts.mapInArrow(count, "part string, texts long, toxic long, clean long")
            .groupBy("part").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "clean")]))


def _beginnings(line: str) -> Counter:
    """The different words and their beginnings; the empty string counts all words."""
    shortest, longest = FAMILY_LETTERS
    words = set(line.split())
    parts = Counter(f" {word[:k]}" for word in words for k in range(shortest, min(longest, len(word)) + 1))
    parts.update(f" {word} " for word in words)
    parts[""] = len(words)
    return parts


def learn_weights(texts: DataFrame) -> dict[str, float]:
    """The lexicon's entries and weights from labelled ``texts`` (line, toxic)."""
    counts = keep(_counted(texts, _beginnings))
    toxic, clean = counts.where("part = ''").agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}
    ratio = ((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean)
    share, base = F.col("toxic") / (F.col("toxic") + F.col("clean")), toxic / (toxic + clean)
    evidence = (F.col("toxic") * F.log(share / base)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0))
    # Few enough for the driver, as the texts that they come from are.
    found = {part: (n, weight) for part, n, weight in
             counts.where((F.col("texts") > 1) & (F.col("part") != ""))
             .where((ratio >= LEAST_RATIO) & (evidence >= EVIDENCE))
             .select("part", "toxic", F.log(ratio)).collect()}
    # A beginning stands for all words that share it, unless nearly all its uses go on alike.
    longest_use = Counter()
    for part, (n, _) in found.items():
        for k in range(1 + FAMILY_LETTERS[0], len(part)):
            longest_use[part[:k]] = max(longest_use[part[:k]], n)
    chosen: dict[str, float] = {}
    for part in sorted(found, key=len):
        n, weight = found[part]
        if longest_use[part] < 0.9 * n and not any(part[:k] in chosen for k in range(2, len(part))):
            chosen[part] = weight
    return chosen


def learn_exceptions(texts: DataFrame, weights: dict[str, float]) -> list[str]:
    """Matches with the word before or after that occur in clean texts and in no toxic one."""
    def phrases(line: str) -> Counter:
        found = set()
        for begin, _ in matches(line, matcher_of()):
            end = line.index(" ", begin + 1)
            before, after = line.rfind(" ", 0, begin), line.find(" ", end + 1)
            found |= {line[before:end + 1]} if before >= 0 else set()
            found |= {line[begin:after + 1]} if after >= 0 else set()
        return Counter(found)

    built: list = []

    def matcher_of() -> ahocorasick.Automaton:  # once in every task
        if not built:
            built.append(matcher(Lexicon(weights, [])))
        return built[0]

    harmless = _counted(texts, phrases).where((F.col("toxic") == 0) & (F.col("clean") >= EXCEPTION_TEXTS))
    return sorted(row["part"] for row in harmless.select("part").collect())


def _probability(densities: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled densities, both classes weighing the same."""
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    inputs, model = np.stack([densities, np.ones(len(densities))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ model))
        # A slight pull towards 0 keeps the curve finite where the classes do not overlap.
        slope = inputs.T @ (share * (toxic - p)) - np.array([1e-3, 1e-4]) * model
        bend = (inputs * (share * p * (1 - p))[:, None]).T @ inputs + np.diag([1e-3, 1e-4])
        step = np.linalg.solve(bend, slope)
        model += step
        if np.abs(step).max() < 1e-9:
            break
    return float(model[0]), float(model[1])


def learn_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) cover."""
    texts = labelled_texts(documents, labels)
    weights = learn_weights(texts)
    if not weights:
        return Lexicon({}, [], 0.0, -2.0)
    lexicon = Lexicon(weights, learn_exceptions(texts, weights))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(lexicon)
        for batch in batches:
            found = [density(line, matches(line, automaton), weights) for line in batch[0].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch[1]], ["density", "toxic"])

    measured = np.array(texts.mapInArrow(measure, "density double, toxic boolean").collect(), float).reshape(-1, 2)
    slope, offset = _probability(measured[:, 0], measured[:, 1] > 0)
    return lexicon._replace(slope=slope, offset=offset)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score, matches, entries) of every whole text, by ``lexicon``.

    ``score`` is a probability, ``matches`` counts the entries found and ``entries`` lists the different
    ones. Null and empty texts match nothing. Repeated rows are scored each, null ids stay null, and other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(lexicon)
        for batch in batches:
            rows = []
            for text in batch[1]:
                line = fold(text.as_py())
                found = matches(line, automaton)
                odds = lexicon.slope * density(line, found, lexicon.weights) + lexicon.offset
                rows.append((1 / (1 + math.exp(-odds)), len(found), sorted({e.strip() for _, e in found})))
            columns = zip(*rows) if rows else [()] * 3
            kinds = (pa.float64(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch[0], *map(pa.array, columns, kinds)],
                                             ["doc_id", "score", "matches", "entries"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, matches long, entries array<string>")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; labels of a third of them (``held_out``) are not learned from."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    lexicon = learn_lexicon(documents, labels.where(~_held_out(F.col("doc_id"))))
    return score_toxicity(documents, lexicon).select(
        "doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "matches")
