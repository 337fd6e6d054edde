"""Personal data in texts, by exact forms and by learned contexts.

E-mail and IP addresses, card and phone numbers of regular form are found by
rule. They then serve as seeds: the words around them induce patterns, and a
graph of patterns and the identifiers they surround is scored in turns. A pattern is
as good as the identifiers in it, an identifier as good as its patterns.
Patterns of high confidence mark identifiers that no rule covers, and these
support further patterns in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladle.llm.common import keep, read

KINDS = ("email", "ip", "card", "phone")
#: Share of a pattern's identifiers that must be of its kind, and how many known ones it needs.
CONFIDENCE = 0.9
SUPPORT = 5
#: Turns of scoring, at least; they go on for as long as new patterns appear.
ROUNDS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin with the first of adjoining digits, which keeps long numbers cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
# Groups of digits between spaces and hyphens belong together; else a word is a candidate.
_IDENTIFIER = re.compile(r"(?<!\S)[^\s0-9@]*+(?:(?<![^\W0-9_])[0-9][0-9().-]*+"
                         r"(?:\x20(?:-\x20)?\(?[0-9][0-9().-]*+(?![\w@]))++|[0-9@]\S*+)")
_WORD = re.compile(r"\S*[0-9@]\S*")
#: Characters of context on either side in which a pattern's words are looked for.
_CONTEXT = 64


def _luhn(digits: str) -> bool:
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield begin, free
        at = text.find("@", free)


def regular_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of all identifiers of regular form, sorted."""
    if not _HINT.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before an identifier, and the ones on both sides of it."""
    before = ["", "", *text[max(0, start - _CONTEXT):start].lower().split()][-2:]
    after = [*text[end:end + _CONTEXT].lower().split(), ""][0]
    return [f"{before[0]} {before[1]} _", f"{before[1]} _ {after}"]


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds, and the words with digits or an at sign that no rule covers, with their patterns."""
    seen = [(s, e, KINDS[k]) for s, k, e in spans]
    at = 0

    def free(start: int, end: int) -> bool:
        nonlocal at
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        return not any(s < end and e > start for s, _, e in spans[at:at + len(KINDS)])

    for m in _IDENTIFIER.finditer(text) if _HINT.search(text) else ():
        # Where a rule covers some of the groups, the others stand alone.
        for part in [m] if free(*m.span()) else _WORD.finditer(text, *m.span()):
            if part is m or free(*part.span()):
                word = part.group().rstrip(".,;:!?)")
                seen.append((part.start(), part.start() + len(word), None))
    return [{"start": s, "end": e, "kind": kind, "instance": text[s:e].lower(),
             "patterns": _patterns(text, s, e)} for s, e, kind in seen]


_SPAN = pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32())])
_SCANNED = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("regular", pa.list_(_SPAN)),
    ("mentions", pa.list_(pa.struct([
        ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
        ("instance", pa.string()), ("patterns", pa.list_(pa.string()))])))])


def scan(documents: DataFrame) -> DataFrame:
    """Spans of regular form in every whole text, and the mentions that patterns are learned from."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*batch.columns):
                text = text.as_py() or ""
                spans = regular_spans(text)
                rows.append({"doc_id": doc_id.as_py(), "text_hash": key.as_py(),
                             "regular": [dict(zip(("start", "order", "end"), s)) for s in spans],
                             "mentions": _mentions(text, spans)})
            yield pa.RecordBatch.from_pylist(rows, _SCANNED)

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                            F.col("text").cast("string")).mapInArrow(
        of, from_arrow_schema(_SCANNED))


def confident_patterns(mentions: DataFrame, confidence: float = CONFIDENCE,
                       support: int = SUPPORT, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind, score) of the patterns that reliably surround one kind of identifier.

    ``mentions`` has kind (null where unknown), instance and patterns. A
    pattern's score is the mean of its distinct instances' scores for the kind, with one
    unknown instance added; an unknown instance scores as its patterns together. It supports
    other patterns once a confident one surrounds it.
    """
    edges = keep(mentions.select(F.explode("patterns").alias("pattern"), "instance", "kind")
                 .groupBy("pattern", "instance").agg(F.max("kind").alias("kind")))
    totals = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    known = (edges.where("kind is not null")
             .select("pattern", "instance", "kind", F.lit(1.0).alias("score"), F.lit(True).alias("sure")))
    unknown = edges.where("kind is null").select("pattern", "instance")
    scored, confident = known, 0
    for turn in count(1):
        patterns = keep(
            scored.groupBy("pattern", "kind")
            .agg(F.sum("score").alias("sum"), F.count_if("sure").alias("support"))
            .join(totals, "pattern")
            .select("pattern", "kind", "support", (F.col("sum") / (F.col("n") + 1)).alias("score"))
            .where(F.col("support") >= support))
        before, confident = confident, patterns.where(F.col("score") >= confidence).count()
        if patterns.isEmpty() or (turn >= rounds and confident == before):
            break
        instances = (unknown.join(patterns, "pattern").groupBy("instance", "kind")
                     .agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("score"),
                          (F.max("score") >= confidence).alias("sure")))
        scored = known.unionByName(unknown.join(instances, "instance")
                                   .select("pattern", "instance", "kind",
                                           F.least("score", F.lit(0.999)).alias("score"), "sure"))
    return patterns.where(F.col("score") >= confidence).select("pattern", "kind", "score")


def personal_data(documents: DataFrame, confidence: float = CONFIDENCE,
                  support: int = SUPPORT) -> DataFrame:
    """(doc_id, text_hash, regular, learned) for every row of ``documents``.

    ``regular`` holds the spans found by rule and ``learned`` those that only
    the patterns found, as arrays of (start, order, end): code points, end
    exclusive, ``order`` the position in ``KINDS``. Null and empty texts have none. Equal
    rows have equal results. Columns other than doc_id and text are ignored.
    """
    scanned = keep(scan(documents))
    mentions = scanned.select("doc_id", "text_hash", F.explode("mentions").alias("m")).select(
        "doc_id", "text_hash", "m.*")
    patterns = confident_patterns(mentions, confidence, support)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    learned = keep(
        mentions.where("kind is null").drop("kind").distinct()
        .withColumn("pattern", F.explode("patterns")).join(patterns, "pattern")
        .groupBy("doc_id", "text_hash", "start", "end").agg(F.max_by("kind", "score").alias("kind"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end")))
             .alias("learned")))
    same = (F.col("s.doc_id").eqNullSafe(F.col("l.doc_id"))
            & (F.col("s.text_hash") == F.col("l.text_hash")))
    return (scanned.alias("s").join(learned.alias("l"), same, "left")
            .select("s.doc_id", "s.text_hash", "regular",
                    F.coalesce("learned", F.array().cast(scanned.schema["regular"].dataType))
                    .alias("learned")))


def _joined(spans: F.Column | str) -> F.Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: numbers by kind, a digest of the regular spans, all spans."""
    found = personal_data(read(spark, data_dir, "documents"))
    both = F.array_sort(F.concat("regular", "learned"))
    orders = F.col("regular.order")
    count = [(F.size("regular") - F.size(F.array_remove(orders, k))).cast("long")
             .alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *count, F.sha2(_joined("regular"), 256).alias("base_sha256"),
                        _joined(both).alias("spans"))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for start, order, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[order].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows of ``docs``, with the personal data in their texts replaced by its kind.

    ``n_chars`` follows the new text where there is such a column.
    """
    found = keep(personal_data(docs).where("size(regular) + size(learned) > 0")
                 .select("doc_id", "text_hash", F.concat("regular", "learned").alias("spans"))
                 .dropDuplicates(["doc_id", "text_hash"]))

    @F.pandas_udf("string")
    def replaced(text, spans):
        return text.combine(spans, lambda t, s: t if s is None else redact(
            t, [(x["start"], x["order"], x["end"]) for x in s]))

    same = (F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
            & (F.xxhash64("d.text") == F.col("f.text_hash")))
    changed = docs.alias("d").join(found.alias("f"), same, "left")
    text = F.when(F.col("spans").isNull(), F.col("d.text")).otherwise(replaced("d.text", "spans"))
    new = {"text": text.alias("text")}
    rows = changed.select(*[new.get(c, F.col(f"d.`{c}`")) for c in docs.columns])
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows
