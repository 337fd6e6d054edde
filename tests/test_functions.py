"""Column functions against plain-Python versions on generated values.

Each example builds one DataFrame of many generated rows, so a few Spark
jobs cover thousands of values.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from ladle.functions.cleaning import measure_from_text, timestamp_from_text
from ladle.functions.numeric import half_up_mean, minute_field, truncated_percent
from ladle.functions.rows import in_portions, repeat_rows
from ladle.functions.temporal import week_start

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def spark_values(spark, values, schema, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {schema}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def python_id_list(text):
    if text is None:
        return []
    out = []
    for piece in text.split(","):
        piece = piece.strip(" ")
        if re.fullmatch(r"[0-9]+", piece) and int(piece) < 2 ** 31:
            out.append(int(piece))
    return out


def python_measure(text):
    if text is None:
        return None
    digits = re.sub(r"[^0-9.]", "", text)
    if digits == "":
        return None
    try:
        value = Decimal(digits).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if value < Decimal(10) ** 10 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.kmKM minutes", max_size=12)),
                min_size=1, max_size=200))
def test_measure_from_text(spark, texts):
    assert spark_values(spark, texts, "string", measure_from_text) == [python_measure(t) for t in texts]


def python_pickup(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


pickup_texts = st.one_of(
    st.none(), st.sampled_from(["null", "", "2021-02-30 10:00:00", "2021-01-01T10:00:00"]),
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(2019, 2023), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
              st.integers(0, 60), st.integers(0, 60)))


@SETTINGS
@given(st.lists(pickup_texts, min_size=1, max_size=200))
def test_timestamp_from_text(spark, texts):
    assert spark_values(spark, texts, "string", timestamp_from_text) == [python_pickup(t) for t in texts]


ANCHOR = dt.date(2021, 1, 1)


def python_week_start(day, floor):
    if day is None:
        return None
    offset = (day - ANCHOR).days
    remainder = offset % 7 if floor else int(Decimal(offset) % 7)
    return day - dt.timedelta(days=remainder)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2023, 12, 31))),
                min_size=1, max_size=200), st.booleans())
def test_week_start(spark, days, floor):
    got = spark_values(spark, days, "date", lambda c: week_start(c, ANCHOR, 7, floor))
    assert got == [python_week_start(d, floor) for d in days]


def python_half_up(total_cents, n):
    if n == 0:
        return None
    return float((Decimal(total_cents) / 100 / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 12), st.integers(0, 10 ** 6)),
                min_size=1, max_size=200))
def test_half_up_mean(spark, pairs):
    df = spark.createDataFrame([(i, Decimal(c) / 100, n) for i, (c, n) in enumerate(pairs)],
                               "i int, total decimal(22,2), n bigint")
    got = [r[0] for r in df.orderBy("i").select(half_up_mean(F.col("total"), F.col("n"))).collect()]
    assert got == [python_half_up(c, n) for c, n in pairs]


def python_minute_field(total_seconds, n):
    if n == 0:
        return None
    minutes = int(Decimal(total_seconds) / (60 * n))
    return minutes - int(Decimal(minutes) / 60) * 60


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(0, 10 ** 6)),
                min_size=1, max_size=200))
def test_minute_field_and_percent(spark, pairs):
    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(pairs)],
                               "i int, s bigint, n bigint")
    got = df.orderBy("i").select(minute_field(F.col("s"), F.col("n")),
                                 truncated_percent(F.abs(F.col("s")) % (F.col("n") + 1), F.col("n"))).collect()
    assert [r[0] for r in got] == [python_minute_field(s, n) for s, n in pairs]
    assert [r[1] for r in got] == [None if n == 0 else (abs(s) % (n + 1)) * 100 // n for s, n in pairs]


def test_copies_of_a_frequent_row_come_from_many_tasks(spark):
    counted = spark.createDataFrame([("house", 5000), ("A", 3), ("B", 0)], "customer_id string, n long")
    copies = repeat_rows(counted, "n", together=100)
    tasks = copies.groupBy("customer_id", F.spark_partition_id()).count().groupBy("customer_id").agg(
        F.sum("count"), F.count("*")).collect()
    found = {r[0]: (r[1], r[2]) for r in tasks}
    assert found["house"][0] == 5000 and found["house"][1] >= 4
    assert found["A"][0] == 3 and "B" not in found


def test_portions_hold_few_rows_however_small_they_are(spark):
    numbers = spark.range(40_000)
    dealt = in_portions(numbers, 40_000, "id", together=1000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 1300
    assert in_portions(numbers, 1000, "id", together=1000) is numbers
