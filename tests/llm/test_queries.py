"""The queries over a data folder: their folds, columns and digests, on small tables made up for the test."""

import binascii
import hashlib
import re

import pytest
from tokenizers import Tokenizer

from ladle.llm import (embeddings, language, packing, personal_data, simhash,
                       tokens, url_filter, web_archive)

TEXTS = {
    1: "The cat sat on the mat and the dog ran to the old house by the sea in the warm rain of May",
    2: "El perro corre por la calle y la casa de la abuela en el campo donde vive el gato negro",
    3: None, 4: "", 5: "½ ² ٣", 6: "12 34",
    7: "Write to jo.doe@mail.example.org or call +49 (30) 1234-5678 from 10.0.0.256 or 10.0.0.25.",
    8: "Card 4111 1111 1111 1111 and <|endoftext|> in one text",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    write("documents", [(i, t, {1: "en", 2: "es"}.get(i % 10 if t and i > 8 else i), i)
                        for i, t in [*TEXTS.items(), *[(10 * k + j, TEXTS[j] + f" {k}") for k in range(1, 20) for j in (1, 2)]]],
          "doc_id long, text string, lang string, score long")
    write("labels", [(i, 1, i % 2) for i in TEXTS], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, TEXTS[2])], "item_id long, text string")
    write("pages", [(1, "http://WWW.Example.com/en/a?b", "x"), (2, None, None), (3, "https://a.net/fr/1", "x"),
                    (4, "http://www.example.com/de/", "")], "page_id long, url string, html string")
    write("embeddings", [(1, [1.0, 0.0]), (2, [0.95, 0.1]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0])],
          "vec_id long, embedding array<float>")
    return path


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def fold(doc_id, folds):
    return binascii.crc32(str(doc_id).encode()) % folds


def test_language(spark, folder):
    found = by_id(language.language_of_documents(spark, folder))
    assert all(r["held_out"] == (fold(i, 3) == 1) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert [i for i, r in sorted(found.items()) if r["lang_pred"] == "und"] == [3, 4, 5, 6]
    assert found[1]["lang_pred"] == "en" and found[2]["lang_pred"] == "es"


def test_packed_ids_are_those_of_the_tokenizers_library(spark, folder):
    library = Tokenizer.from_file(tokens.default_vocabulary())
    found = by_id(packing.packed_sequences(spark, folder))
    for i, text in TEXTS.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        data = b"".join(n.to_bytes(4, "little") for n in ids)
        assert (found[i]["length"], found[i]["ids_crc32"]) == (len(ids), binascii.crc32(data))


def test_regular_personal_data(spark, folder):
    found = by_id(personal_data.personal_data_spans(spark, folder))
    expected = {7: [("email", r"jo\.doe\S+org"), ("phone", r"\+49.*?5678"), ("ip", r"10\.0\.0\.25(?=\.$)")],
                8: [("card", r"4111[ 1]+1")]}
    for i, text in TEXTS.items():
        spans = sorted((m.start(), kind, m.end()) for kind, pattern in expected.get(i, ())
                       for m in re.finditer(pattern, text))
        joined = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set(found[i]["spans"].split(","))
    assert [found[7][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [1, 1, 0, 1]


def test_near_duplicates(spark, folder):
    found = by_id(simhash.simhash_components(spark, folder))
    assert found[3]["fingerprint"] == "0" * 16 and found[3]["component_id"] == found[4]["component_id"] == 3
    vectors = by_id(embeddings.similar_vectors(spark, folder), "vec_id")
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in vectors.items()} == {
        1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True), 4: (0, 4, True), 5: (0, 5, True)}


def test_pages(spark, folder):
    found = by_id(url_filter.url_verdicts(spark, folder), "page_id")
    assert {i: (r["host"], r["path"], r["rule"], r["verdict"]) for i, r in found.items()} == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("", "", None, "allow"),
        3: ("a.net", "/fr/1", "net/fr/", "block"), 4: ("www.example.com", "/de/", "com/", "allow")}
    archived = by_id(web_archive.archived_pages(spark, folder), "page_id")
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in archived.items()} == {
        1: (1, "revisit", 3), 2: (0, "revisit", 4), 3: (1, "response", None), 4: (0, "response", None)}
