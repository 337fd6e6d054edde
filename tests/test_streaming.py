"""Streaming jobs end with the batch answer, and restarting from the
checkpoint after more input arrives neither loses nor repeats rows."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import functions as F

from ladle.operators import delivery, loyalty, quality
from ladle.operators.bursts import order_bursts, orders_by_hour
from ladle.operators.cleaning import clean_deliveries, delivery_quarantine
from ladle.operators.orders import volume_by_hour
from ladle.sources.schemas import CUSTOMER_ORDERS, PURCHASES, RUNNER_ORDERS
from ladle.streaming import jobs
from ladle.streaming.io import append_files, newest_span, read_stream, state_on_disk
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.plans_util import physical_plan, rows
from ladle.plans.common import tables

SF = "sf0.01"


def split_into(folder: str, df, parts: int) -> list:
    """Write ``df`` as ``parts`` Parquet folders and return the halves' writers."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    return [lambda i=i, p=p: p.write.parquet(f"{folder}/part-{i}") for i, p in enumerate(pieces)]


def stream_in_two_steps(spark, source_df, schema, run):
    """Run ``run(stream, out_dir)`` on half the files, then again after the
    rest arrive; return what the second run returns."""
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    writers = split_into(source, source_df, 2)
    writers[0]()
    run(read_stream(spark, source + "/*", schema), out)
    writers[1]()
    return run(read_stream(spark, source + "/*", schema), out)


def test_clean_deliveries_stream_restarts_without_loss(spark):
    (runs,) = tables(spark, data_dir(SF), "runner_orders")
    clean_path, quarantine_path = stream_in_two_steps(spark, runs, RUNNER_ORDERS, jobs.run_clean_deliveries)
    assert_same_rows(rows(spark.read.parquet(clean_path)), rows(clean_deliveries(runs)))
    assert_same_rows(rows(spark.read.parquet(quarantine_path)), rows(delivery_quarantine(runs)))


def test_distinct_rows_stream(spark):
    (runs,) = tables(spark, data_dir(SF), "runner_orders")
    path = stream_in_two_steps(spark, runs.unionByName(runs.limit(50)), RUNNER_ORDERS, jobs.run_distinct_rows)
    assert_same_rows(rows(spark.read.parquet(path)), rows(quality.dedupe_rows(runs)))
    offsets = path.replace("runner_orders", "_checkpoints/distinct/offsets")
    assert "RocksDB" in "".join(r.value for r in spark.read.text(offsets).collect())


def test_keyed_aggregates_match_batch(spark):
    purchases, menu, members = tables(spark, data_dir(SF), "purchases", "menu", "members")
    spend = stream_in_two_steps(spark, purchases, PURCHASES,
                                lambda s, o: jobs.run_keyed(jobs.customer_spend(s, menu), o, ["customer_id"]))
    assert_same_rows(rows(spend), rows(loyalty.customer_spend(purchases, menu)))
    points = stream_in_two_steps(
        spark, purchases, PURCHASES,
        lambda s, o: jobs.run_keyed(jobs.purchase_points(s, menu), o, ["customer_id"]))
    assert_same_rows(rows(jobs.member_points(points, members)), rows(loyalty.loyalty_points(
        loyalty.member_item_counts(purchases, menu, members))))


def test_success_rate_stream(spark):
    (runs,) = tables(spark, data_dir(SF), "runner_orders")
    counts = stream_in_two_steps(spark, runs, RUNNER_ORDERS,
                                 lambda s, o: jobs.run_keyed(jobs.delivery_counts(s), o, ["runner_id"]))
    assert_same_rows(rows(jobs.delivery_success_rate(counts)),
                     rows(delivery.delivery_success_rate(clean_deliveries(runs))))


def test_merged_changelog_keeps_the_latest_values(spark):
    (runs,) = tables(spark, data_dir(SF), "runner_orders")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    writers = split_into(source, runs, 5)

    def counts():
        stream = read_stream(spark, source + "/*", RUNNER_ORDERS, max_files_per_trigger=1)
        return jobs.run_keyed(jobs.delivery_counts(stream), out, ["runner_id"], merge_every=2)

    for write in writers[:3]:
        write()
    counts()
    merged = newest_span(spark, f"{out}/changelog")
    assert merged >= 2
    for write in writers[3:]:
        write()
    result = counts()  # a restart goes on from the recorded span
    assert newest_span(spark, f"{out}/changelog") > merged
    assert_same_rows(rows(jobs.delivery_success_rate(result)),
                     rows(delivery.delivery_success_rate(clean_deliveries(runs))))


def test_hourly_windows_within_lateness_bound(spark):
    (orders,) = tables(spark, data_dir(SF), "customer_orders")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    orders.write.parquet(f"{source}/part-0")
    got = jobs.run_hourly_windows(read_stream(spark, source + "/*", CUSTOMER_ORDERS), orders, out)
    exact = (orders.filter("order_time is not null")
             .groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("window_start"))
             .agg(F.count(F.lit(1)).alias("c"), F.count_distinct("order_id").alias("o")))
    joined = got.join(exact, "window_start", "full")
    assert joined.filter("pizza_count is null or c is null").count() == 0
    assert joined.filter("pizza_count > c or orders > o").count() == 0
    # One input file is one micro-batch, so no row can arrive late.
    assert joined.filter("pizza_count != c or orders != o").count() == 0
    assert got.count() == got.select("window_start").distinct().count()


def test_hourly_windows_drop_rows_later_than_two_hours(spark):
    from tests.samples import T, frame
    # Made-up orders: a morning, the next day, one more order, then a late
    # batch for the first morning, whose window has already been emitted.
    first = [(1, 1, 1, "", "", T(2021, 1, 1, 10, 5)), (2, 1, 1, "", "", T(2021, 1, 1, 10, 40)),
             (2, 1, 2, "", "", T(2021, 1, 1, 10, 40))]
    second = [(3, 2, 1, "", "", T(2021, 1, 2, 9, 0)), (4, 2, 1, "", "", T(2021, 1, 2, 12, 30))]
    third = [(7, 4, 1, "", "", T(2021, 1, 2, 13, 0))]
    late = [(5, 3, 1, "", "", T(2021, 1, 1, 10, 50)), (6, 3, 1, "", "", T(2021, 1, 2, 11, 10))]
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    for i, part in enumerate((first, second, third, late)):
        frame(spark, "customer_orders", part).coalesce(1).write.parquet(f"{source}/part-{i}")
    stream = read_stream(spark, source + "/*", CUSTOMER_ORDERS, max_files_per_trigger=1)
    everything = frame(spark, "customer_orders", first + second + third + late)
    result = jobs.run_hourly_windows(stream, everything, out).collect()
    got = {r[0]: (r[2], r[3]) for r in result}
    assert len(got) == len(result)
    # The late 10:50 row is over two hours behind 2021-01-02 13:00 and is dropped;
    # 11:10 on the second day is within two hours of 12:30 and counts. Windows
    # still open at the end (11:00 to 13:00) are emitted once at the end.
    assert got == {T(2021, 1, 1, 10): (3, 2), T(2021, 1, 2, 9): (1, 1), T(2021, 1, 2, 11): (1, 1),
                   T(2021, 1, 2, 12): (1, 1), T(2021, 1, 2, 13): (1, 1)}
    # Nothing new arrives: a restart changes nothing.
    assert_same_rows([tuple(r) for r in jobs.run_hourly_windows(stream, everything, out).collect()],
                     [tuple(r) for r in result])


def test_hourly_windows_keep_wall_clock_hours_in_any_time_zone(spark):
    from tests.samples import T, frame
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # a made-up order in an hour that this zone's clocks skip
        orders = frame(spark, "customer_orders", [(1, 1, 1, "", "", T(2021, 3, 14, 2, 30))])
        source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
        orders.write.parquet(f"{source}/part-0")
        got = jobs.run_hourly_windows(read_stream(spark, source + "/*", CUSTOMER_ORDERS), orders, out)
        assert [tuple(r) for r in got.collect()] == [(T(2021, 3, 14, 2), T(2021, 3, 14, 3), 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_continuous_aggregate_can_be_read_while_running(spark):
    (orders,) = tables(spark, data_dir(SF), "customer_orders")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    orders.write.parquet(f"{source}/part-0")
    volume = jobs.hourly_volume(read_stream(spark, source + "/*", CUSTOMER_ORDERS))
    query = jobs.start_keyed(volume, out, ["hour_of_day"], processing_time="1 second")
    try:
        query.processAllAvailable()
        assert_same_rows(rows(jobs.latest_keyed(volume, out, ["hour_of_day"])),
                         rows(volume_by_hour(orders)))
    finally:
        query.stop()


def test_order_pickups_match_in_any_order_of_arrival(spark):
    """Half of either feed arrives first; some pickups come before their orders, and some rows twice."""
    items, runs = tables(spark, data_dir("odd"), "customer_orders", "runner_orders")
    folders = {name: tempfile.mkdtemp(prefix="ladle-src-") for name in ("items", "runs", "out")}
    writers = [split_into(folders["items"], items, 2), split_into(folders["runs"], runs.union(runs.limit(40)), 2)]
    for nth in ((0, 1), (1, 0)):
        for own, part in zip(writers, nth):
            own[part]()
        path = jobs.run_order_pickups(read_stream(spark, folders["items"] + "/*", CUSTOMER_ORDERS),
                                      read_stream(spark, folders["runs"] + "/*", RUNNER_ORDERS), folders["out"])
    expected = (items.where("order_time IS NOT NULL").select("order_id", "order_time").distinct()
                .join(clean_deliveries(runs).where("pickup_time IS NOT NULL")
                      .select("order_id", "runner_id", "pickup_time").distinct(), "order_id"))
    found = spark.read.parquet(path)
    assert_same_rows(rows(found.select(*expected.columns)), rows(expected))


def test_order_pickups_look_up_each_row_once(spark):
    items, runs = tables(spark, data_dir(SF), "customer_orders", "runner_orders")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    items.write.parquet(f"{source}/items")
    runs.write.parquet(f"{source}/runs")
    matches = jobs.order_pickups(read_stream(spark, f"{source}/item[s]", CUSTOMER_ORDERS),
                                 read_stream(spark, f"{source}/run[s]", RUNNER_ORDERS))
    with state_on_disk(spark):
        query = append_files(matches, f"{out}/matches", f"{out}/checkpoint")
    query.awaitTermination()
    join, *repeats = query.recentProgress[0].stateOperators
    assert join.operatorName == "symmetricHashJoin"
    assert join.numStateStoreInstances == join.numShufflePartitions
    arrived = items.where("order_time IS NOT NULL").count() + runs.count()
    assert 0 < sum(int(r.customMetrics["rocksdbGetCount"]) for r in repeats) <= arrived


def test_order_pickups_resume_from_a_checkpoint_with_default_state_settings(spark):
    items, runs = tables(spark, data_dir("odd"), "customer_orders", "runner_orders")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    writers = [*split_into(f"{source}/items", items, 2), *split_into(f"{source}/runs", runs, 2)]
    writers[0]()
    writers[2]()
    feeds = [read_stream(spark, f"{source}/{name}/*", schema)
             for name, schema in (("items", CUSTOMER_ORDERS), ("runs", RUNNER_ORDERS))]
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        append_files(jobs.order_pickups(*feeds), f"{out}/order_pickups", f"{out}/_checkpoints/pickups").awaitTermination()
    finally:
        spark.conf.set(provider, before)
    writers[1]()
    writers[3]()
    found = spark.read.parquet(jobs.run_order_pickups(*feeds, out))
    expected = (items.where("order_time IS NOT NULL").select("order_id", "order_time").distinct()
                .join(clean_deliveries(runs).where("pickup_time IS NOT NULL")
                      .select("order_id", "runner_id", "pickup_time").distinct(), "order_id"))
    assert_same_rows(rows(found.select(*expected.columns)), rows(expected))


def test_late_orders_extend_and_join_bursts(spark):
    minutes = {1: [0, 50, 105, 300], 2: [0, 60, 119]}
    orders = [(c * 100 + m, c, m) for c, own in minutes.items() for m in own]
    frame = spark.createDataFrame(orders, "order_id long, customer_id long, m int").selectExpr(
        "order_id", "customer_id", "1 AS pizza_id", "'' AS exclusions", "'' AS extras",
        "timestampadd(MINUTE, m, TIMESTAMP_NTZ'2022-03-27 01:30:00') AS order_time")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    found = []
    for condition in ("order_id != 150", "order_id = 150"):
        frame.where(condition).write.parquet(f"{source}/{len(found)}")
        latest = jobs.run_orders_by_hour(read_stream(spark, source + "/*", CUSTOMER_ORDERS), out)
        found.append(sorted((r["customer_id"], r["orders"]) for r in order_bursts(latest).collect()))
    # The order at 50 minutes joins those at 0 and at 105; an hour apart is too far.
    assert found == [[(1, 1), (1, 1), (1, 1), (2, 1), (2, 2)], [(1, 1), (1, 3), (2, 1), (2, 2)]]


def test_latest_orders_are_shuffled_once_before_they_are_summed_up_by_hour(spark):
    (items,) = tables(spark, data_dir(SF), "customer_orders")
    source, out = tempfile.mkdtemp(prefix="ladle-src-"), tempfile.mkdtemp(prefix="ladle-out-")
    for write in split_into(source, items, 2):  # an order's rows come in several batches
        write()
    stream = read_stream(spark, source + "/*", CUSTOMER_ORDERS, max_files_per_trigger=1)
    found = order_bursts(jobs.run_orders_by_hour(stream, out, merge_every=2))
    # By customer and order, by customer and hour, and by customer.
    assert len(re.findall(r"\(\d+\) Exchange", physical_plan(found))) == 3
    assert_same_rows(rows(found), rows(order_bursts(orders_by_hour(items))))
