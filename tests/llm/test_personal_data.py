"""Spans of regular form against plain regular expressions, and learned spans on made-up rows."""

import re

from hypothesis import given, settings, strategies as st

from ladle.llm import personal_data as p

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    doubled = [int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d))))
               for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in m.group().split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


piece = st.sampled_from(["a", "@", ".", "-", " ", "+", "(", "1", "25", "300", "0", "é", "x.y@b.co",
                         "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 555-0100"])


@settings(max_examples=500, deadline=None)
@given(st.lists(piece, max_size=25).map("".join))
def test_regular_spans_match_plain_expressions(text):
    assert p.regular_spans(text) == plain_spans(text)


def test_patterns_of_known_identifiers_find_others(spark):
    # Made-up people and addresses.
    known = [(i, f"Please write to user{i}@mail.example.com today") for i in range(30)]
    unseen = [(100, "Please write to user77(at)mail.example today"), (101, "In room 12 we met"),
              (102, None), (103, ""), (None, "call +1 (555) 555-0100"), (104, "9" * 200_000)]
    docs = spark.createDataFrame([(i, t, "k", 3) for i, t in known + unseen + known[:1]],
                                 "doc_id long, text string, kind string, n_chars long")
    found = {r["doc_id"]: r for r in p.personal_data(docs).collect()}
    start = unseen[0][1].index("user")
    assert [tuple(s) for s in found[100]["learned"]] == [(start, 0, start + len("user77(at)mail.example"))]
    assert all(not found[i]["learned"] and not found[i]["regular"] for i in (101, 102, 103, 104))
    assert [s["order"] for s in found[None]["regular"]] == [3]
    assert p.personal_data(docs).count() == docs.count()
    assert p.personal_data(docs.limit(0)).count() == 0

    clean = p.redact_personal_data(spark, docs, "")
    assert clean.columns == docs.columns
    texts = [(r["doc_id"], r["text"], r["n_chars"]) for r in clean.collect()]
    assert len(texts) == docs.count()
    assert (100, "Please write to [EMAIL] today", 29) in texts
    assert (None, "call [PHONE]", 12) in texts and (101, "In room 12 we met", 17) in texts


def test_learned_numbers_go_on_over_spaces(spark):
    # Made-up numbers.
    odd = ["555 010 0199", "(555) 010-0199", "555 - 010 - 0199", "555.010.0199"]
    texts = [f"just call me +1 555 010 {i:04}" for i in range(60)] + [f"just call me {n}, ok" for n in odd]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in p.redact_personal_data(spark, docs, "").collect()}
    assert [clean[60 + k] for k in range(len(odd))] == ["just call me [PHONE], ok"] * len(odd)

    def candidates(text):
        return [m["instance"] for m in p._mentions(text, p.regular_spans(text)) if m["kind"] is None]

    assert candidates("user7 12 times") == ["user7", "12"]
    assert candidates("room 12 2nd floor") == ["12", "2nd"]
    assert candidates("id 555 10.0.0.1 7") == ["555", "7"]


def test_discovered_identifiers_support_new_patterns(spark):
    # Made-up names: the last two contexts hold only names that no rule covers.
    names = [f"user{i}(at)mail" for i in range(1040)]
    rows = ([("email", f"u{i}@mail.example", ["write to _"]) for i in range(30_000)]
            + [(None, name, ["write to _", "ask for _"]) for name in names[:1000]]
            + [(None, name, ["ask for _", "signed by _"]) for name in names[1000:]]
            + [(None, f"{i}", ["room no _"]) for i in range(40)])
    frame = spark.createDataFrame(rows, "kind string, instance string, patterns array<string>")
    for rounds in (1, 3):
        found = p.confident_patterns(frame, rounds=rounds).collect()
        assert {(r["pattern"], r["kind"]) for r in found} == {
            ("write to _", "email"), ("ask for _", "email"), ("signed by _", "email")}


def test_overlapping_spans_are_replaced_once():
    assert p.redact("x 123456 y", [(2, 2, 6), (4, 3, 8)]) == "x [CARD] y"
