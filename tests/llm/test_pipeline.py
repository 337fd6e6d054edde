"""The pipeline from documents to packed sequences, on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ladle.llm import tokens
from ladle.llm.language import keep_identified


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    words = [f"{a}{b}" for a in ("ka", "ri", "to", "mu", "sel") for b in ("na", "lo", "pi", "du", "ven")]
    draw = random.Random(6)
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(40)]
    leak = "one small passage of a well known test that nobody should train on"
    clean = dict(enumerate(texts))
    own = {name: " ".join(draw.choices(words, k=50)) for name in ("no id", "twice", "beside a leak")}
    rows = [(i, t, "aa", "s") for i, t in clean.items()] + [
        (100, texts[0], "aa", "s"), (101, "12 34", None, None), (102, None, None, None),
        (103, f"{texts[1]} {leak} {texts[2]}", "aa", "s"),
        # Rows without an id, or with that of another one, are judged by their own text.
        (None, own["no id"], "aa", "s"), (None, f"{texts[3]} {leak} {texts[4]}", "aa", "s"), (None, "56 78", None, None),
        (7, own["twice"], "aa", "s"), (103, own["beside a leak"], "aa", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert max(r["offset"] + r["length"] for r in packed) <= 2048

    # The sequences hold the texts of all clean rows and nothing else.
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], bytes(r["ids"])))
    stream = np.concatenate([np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u2")
                             for parts in sequences.values()])
    library = Tokenizer.from_file(tokens.default_vocabulary())
    found = [library.decode(part.tolist()) for part in np.split(stream, np.flatnonzero(stream == 0) + 1)]
    assert sorted(text.removesuffix("!") for text in found if text) == sorted([*clean.values(), *own.values()])


def test_without_labels_no_text_is_rejected_for_its_language(spark):
    docs = spark.createDataFrame([(1, "ka ri to", None), (2, None, None)], "doc_id long, text string, lang string")
    assert keep_identified(spark, docs, "").count() == 2
