"""Plan shapes that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.plans import catalog, purchases, ratings


@pytest.mark.parametrize("job", [purchases.purchase_report, catalog.catalog_report,
                                 catalog.orphan_ratings, ratings.item_rating_leaderboard,
                                 purchases.product_popularity])
def test_no_cross_products(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_days_and_hours_ignore_the_session_time_zone(spark, sf0001):
    utc_days = sorted(ratings.daily_rating_counts(spark, sf0001).collect())
    utc_hours = sorted(ratings.hourly_ratings(spark, sf0001).select(
        F.unix_seconds("window_start"), "n_ratings").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(ratings.daily_rating_counts(spark, sf0001).collect()) == utc_days
        assert sorted(ratings.hourly_ratings(spark, sf0001).select(
            F.unix_seconds("window_start"), "n_ratings").collect()) == utc_hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
