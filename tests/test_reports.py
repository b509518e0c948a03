"""Landing jobs and reports against equivalent SQL, on the sf0.01
tables and on the small odd-row copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from tessera.plans import catalog, landing, purchases, ratings
from tests.compare import check_against_sql

CASES = [
    (landing.load_ratings, landing.LOAD_RATINGS_SQL),
    (landing.rating_quarantine, landing.RATING_QUARANTINE_SQL),
    (landing.load_purchases, landing.LOAD_PURCHASES_SQL),
    (landing.purchase_quarantine, landing.PURCHASE_QUARANTINE_SQL),
    (landing.user_quarantine, landing.USER_QUARANTINE_SQL),
    (landing.item_quarantine, landing.ITEM_QUARANTINE_SQL),
    (ratings.hourly_ratings, ratings.HOURLY_RATINGS_SQL),
    (landing.upsert_users, landing.UPSERT_USERS_SQL),
    (landing.upsert_items, landing.UPSERT_ITEMS_SQL),
    (landing.first_rating_record, landing.FIRST_RATING_RECORD_SQL),
    (landing.landing_quality_report, landing.LANDING_QUALITY_REPORT_SQL),
    (landing.line_arity_profile, landing.LINE_ARITY_PROFILE_SQL),
    (ratings.rating_report, ratings.RATING_REPORT_SQL),
    (ratings.ratings_by_user, ratings.RATINGS_BY_USER_SQL),
    (ratings.ratings_by_item, ratings.RATINGS_BY_ITEM_SQL),
    (ratings.top_items_by_ratings, ratings.TOP_ITEMS_BY_RATINGS_SQL),
    (ratings.high_rating_share, ratings.HIGH_RATING_SHARE_SQL),
    (ratings.high_rating_rows_per_key, ratings.HIGH_RATING_ROWS_PER_KEY_SQL),
    (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    (ratings.rating_stats_by_item, ratings.RATING_STATS_BY_ITEM_SQL),
    (ratings.rating_stats_by_user, ratings.RATING_STATS_BY_USER_SQL),
    (ratings.user_activity_histogram, ratings.USER_ACTIVITY_HISTOGRAM_SQL),
    (ratings.item_rating_leaderboard, ratings.ITEM_RATING_LEADERBOARD_SQL),
    (ratings.daily_rating_counts, ratings.DAILY_RATING_COUNTS_SQL),
    (ratings.latest_rating_per_user_item, ratings.LATEST_RATING_PER_USER_ITEM_SQL),
    (ratings.repeat_ratings, ratings.REPEAT_RATINGS_SQL),
    (ratings.rating_arrival_delays, ratings.RATING_ARRIVAL_DELAYS_SQL),
    (purchases.purchase_report, purchases.PURCHASE_REPORT_SQL),
    (purchases.product_popularity, purchases.PRODUCT_POPULARITY_SQL),
    (purchases.spend_by_user, purchases.SPEND_BY_USER_SQL),
    (purchases.revenue_by_product, purchases.REVENUE_BY_PRODUCT_SQL),
    (catalog.user_report, catalog.USER_REPORT_SQL),
    (catalog.catalog_report, catalog.CATALOG_REPORT_SQL),
    (catalog.release_year_counts, catalog.RELEASE_YEAR_COUNTS_SQL),
    (catalog.ratings_by_occupation, catalog.RATINGS_BY_OCCUPATION_SQL),
    (catalog.ratings_by_release_year, catalog.RATINGS_BY_RELEASE_YEAR_SQL),
    (catalog.orphan_ratings, catalog.ORPHAN_RATINGS_SQL),
    (catalog.column_distinct_counts, catalog.COLUMN_DISTINCT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir)
