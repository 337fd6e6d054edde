"""Physical plans: no Python evaluation, no Cartesian products, filters and
column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from ladle.plans import delivery_jobs, loyalty_jobs, order_jobs, quality_jobs
from tests.conftest import data_dir
from tests.plans_util import physical_plan


def ordered(df):
    return sorted(df.collect(), key=repr)

JOBS = [loyalty_jobs.customer_spend, loyalty_jobs.first_purchase, loyalty_jobs.favourite_products,
        loyalty_jobs.first_after_join, loyalty_jobs.last_before_join, loyalty_jobs.loyalty_points,
        loyalty_jobs.visit_gaps, loyalty_jobs.customer_loyalty_profile,
        order_jobs.changes_per_customer, order_jobs.delivered_by_product,
        order_jobs.topping_usage_delivered, order_jobs.daily_order_funnel,
        delivery_jobs.pickup_minutes, delivery_jobs.delivery_speed, delivery_jobs.runner_scorecard,
        delivery_jobs.timing_anomaly_report, quality_jobs.audit_delivery_columns,
        quality_jobs.duplicate_row_report]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.01")))
    assert not [word for word in FORBIDDEN if word in plan]


def test_scans_are_pruned_and_filtered(spark):
    plan = physical_plan(loyalty_jobs.customer_spend(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<customer_id:string,product_id:int>" in plan
    plan = physical_plan(order_jobs.volume_by_hour(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_time)]" in plan
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in plan


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = data_dir("sf0.01")
    before = ordered(delivery_jobs.pickup_minutes(spark, folder))
    hours = ordered(order_jobs.volume_by_hour(spark, folder))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert ordered(delivery_jobs.pickup_minutes(spark, folder)) == before
        assert ordered(order_jobs.volume_by_hour(spark, folder)) == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    before = ordered(loyalty_jobs.favourite_products(spark, folder))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert ordered(loyalty_jobs.favourite_products(spark, folder)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_first_week_cutoff_reaches_the_purchases_scan(spark):
    plan = physical_plan(loyalty_jobs.first_week_points(spark, data_dir("sf0.01")))
    assert "LessThan(order_date,2021-02-01)" in plan
