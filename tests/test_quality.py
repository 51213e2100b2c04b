"""Data-quality checks and period analyses against SQL; sketch estimates against exact counts."""

import pytest
from compare import assert_same_rows, duck, rows_of

from clickmart.operators import quality_sql
from clickmart.plans import analytics, analytics_sql, jobs, marts_sql

CASES = {
    "duplicate_events": quality_sql.DUPLICATE_EVENTS_SQL,
    "join_coverage": quality_sql.JOIN_COVERAGE_SQL,
    "device_conflicts": quality_sql.DEVICE_CONFLICTS_SQL,
    "late_events": quality_sql.LATE_EVENTS_SQL,
    "period_source_users": analytics_sql.PERIOD_SOURCE_USERS_SQL,
    "period_region_buyers": analytics_sql.PERIOD_REGION_BUYERS_SQL,
    "campaign_funnel": analytics_sql.CAMPAIGN_FUNNEL_SQL,
    "device_per_click": marts_sql.DEVICE_PER_CLICK_SQL,
    "geo_per_click": marts_sql.GEO_PER_CLICK_SQL,
    "events_enriched": marts_sql.EVENTS_ENRICHED_SQL,
    "purchase_events": marts_sql.PURCHASE_EVENTS_SQL,
    "hourly_events": marts_sql.HOURLY_EVENTS_SQL,
    "leading_pages": marts_sql.LEADING_PAGES_SQL,
    "hourly_region_buyers": marts_sql.HOURLY_REGION_BUYERS_SQL,
}


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, sf, name):
    root = f"{data_dir}/{sf}"
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duck(root, CASES[name]))


@pytest.mark.parametrize(
    "approx,exact,measure,keys",
    [
        ("approx_hourly_source_users", marts_sql.HOURLY_SOURCE_USERS_SQL, "cnt_users", 2),
        ("approx_hourly_region_buyers", marts_sql.HOURLY_REGION_BUYERS_SQL, "cnt_users", 3),
    ],
)
def test_estimates_within_five_percent(spark, data_dir, approx, exact, measure, keys):
    root = f"{data_dir}/sf0.01"
    want = {tuple(r[:keys]): r[keys] for r in duck(root, exact)}
    got = {tuple(r[:keys]): r[keys] for r in rows_of(getattr(jobs, approx)(spark, root))}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_period_estimate_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = dict(duck(root, analytics_sql.PERIOD_SOURCE_USERS_SQL.replace(
        "FROM j WHERE hour IS NOT NULL", "FROM j")))
    got = dict(rows_of(jobs.approx_period_source_users(spark, root)))
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_sketches_count_the_empty_user(spark):
    users = spark.createDataFrame([("",), ("a",), (None,)], "user_custom_id string")
    assert users.agg(analytics._estimate(analytics._sketch("user_custom_id"))).first()[0] == 2
