"""End-to-end reports publish exactly what the single jobs return; segment
and propensity jobs cover the right customers."""

from __future__ import annotations

import pytest

from ladle.plans import case_studies, delivery_jobs, loyalty_jobs, order_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.plans_util import rows

SF = "sf0.01"

LOYALTY = {"customer_spend": loyalty_jobs.customer_spend, "visit_days": loyalty_jobs.visit_days,
           "first_purchase": loyalty_jobs.first_purchase, "top_product": loyalty_jobs.top_product,
           "favourite_products": loyalty_jobs.favourite_products,
           "first_after_join": loyalty_jobs.first_after_join,
           "last_before_join": loyalty_jobs.last_before_join,
           "spend_before_join": loyalty_jobs.spend_before_join,
           "loyalty_points": loyalty_jobs.loyalty_points,
           "first_week_sales": loyalty_jobs.first_week_sales,
           "first_week_points": loyalty_jobs.first_week_points}
DELIVERY = {"items_ordered": order_jobs.items_ordered, "unique_orders": order_jobs.unique_orders,
            "deliveries_per_runner": order_jobs.deliveries_per_runner,
            "delivered_by_product": order_jobs.delivered_by_product,
            "product_mix": order_jobs.product_mix,
            "largest_delivered_order": order_jobs.largest_delivered_order,
            "changes_per_customer": order_jobs.changes_per_customer,
            "items_with_both_changes": order_jobs.items_with_both_changes,
            "volume_by_hour": order_jobs.volume_by_hour,
            "volume_by_weekday": order_jobs.volume_by_weekday,
            "weekly_signups": delivery_jobs.weekly_signups,
            "pickup_minutes": delivery_jobs.pickup_minutes,
            "prep_time_by_size": delivery_jobs.prep_time_by_size,
            "runner_distance": delivery_jobs.runner_distance,
            "duration_spread": delivery_jobs.duration_spread,
            "delivery_speed": delivery_jobs.delivery_speed,
            "delivery_success_rate": delivery_jobs.delivery_success_rate}


@pytest.mark.parametrize("report, jobs", [(case_studies.loyalty_case_study, LOYALTY),
                                          (case_studies.delivery_case_study, DELIVERY)],
                         ids=["loyalty", "delivery"])
def test_report_publishes_every_answer(spark, report, jobs):
    folder = data_dir(SF)
    summary = {r.answer: r for r in report(spark, folder).collect()}
    assert set(jobs) <= set(summary)
    for name, job in jobs.items():
        published = spark.read.parquet(summary[name].path)
        expected = job(spark, folder)
        assert published.columns == expected.columns
        assert_same_rows(rows(published), rows(expected))
        assert summary[name].rows == published.count()


def test_a_repeated_load_replaces_the_tables(spark, tmp_path):
    from ladle.plans.quality_jobs import load_loyalty_tables
    folder = data_dir("sf0.001")
    for _ in range(2):
        summary = load_loyalty_tables(spark, folder, str(tmp_path), "loyalty_load_test")
    try:
        for name, read, written in summary.collect():
            assert read == written == spark.table(f"loyalty_load_test.{name}").count()
    finally:
        spark.sql("DROP DATABASE loyalty_load_test CASCADE")


def test_the_delivery_report_leaves_no_tables_and_one_file_a_bucket(spark, tmp_path):
    from ladle.plans.case_studies import delivery_case_study
    from ladle.sources.publish import publish_table
    before = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    delivery_case_study(spark, data_dir("sf0.001"))
    assert {t.name for t in spark.catalog.listTables() if not t.isTemporary} == before
    publish_table(spark.range(0, 1000, 1, 5), str(tmp_path / "t"), table="bucket_test", bucket_by=("id", 4))
    spark.sql("DROP TABLE bucket_test")
    assert len(list((tmp_path / "t").glob("*.parquet"))) == 4
