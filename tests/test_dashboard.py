"""Dashboard datasets against SQL, their row order, filters, and the CSV export round trip."""

import datetime as dt

import pytest
from compare import assert_same_rows, duck, rows_of

from clickmart.plans import dashboard, dashboard_sql, jobs

CASES = {
    "events_per_hour": dashboard_sql.EVENTS_PER_HOUR_SQL,
    "purchases_per_hour": dashboard_sql.PURCHASES_PER_HOUR_SQL,
    "events_by_browser_device": dashboard_sql.EVENTS_BY_BROWSER_DEVICE_SQL,
    "purchases_by_browser_device": dashboard_sql.PURCHASES_BY_BROWSER_DEVICE_SQL,
    "top_pages": dashboard_sql.TOP_PAGES_SQL,
    "top_pages_by_browser_device": dashboard_sql.TOP_PAGES_BY_BROWSER_DEVICE_SQL,
    "purchases_by_source": dashboard_sql.PURCHASES_BY_SOURCE_SQL,
    "source_user_share": dashboard_sql.SOURCE_USER_SHARE_SQL,
    "top_regions": dashboard_sql.TOP_REGIONS_SQL,
    "dashboard_last_day": dashboard_sql.DASHBOARD_LAST_DAY_SQL,
    "dashboard_filtered": dashboard_sql.DASHBOARD_FILTERED_SQL,
    "dashboard_cross_filter": dashboard_sql.DASHBOARD_CROSS_FILTER_SQL,
    "export_chart_csv": dashboard_sql.EXPORT_CHART_CSV_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duck(root, CASES[name]))


def test_all_datasets_at_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    charts = [name for name in CASES if not name.startswith(("dashboard_", "export_"))]
    counts = {}
    written = jobs.dashboard_datasets(spark, root, scratch).collect()
    for name in charts:
        rows = duck(root, CASES[name])
        assert_same_rows(rows_of(spark.read.parquet(f"{scratch}/dashboard/{name}")), rows)
        counts[name] = len(rows)
    assert {tuple(r) for r in written} == set(counts.items()) and len(written) == 9


@pytest.mark.parametrize("name", ["top_pages", "top_pages_by_browser_device", "top_regions",
                                  "dashboard_cross_filter"])
def test_top_lists_in_rank_order(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    got = rows_of(getattr(jobs, name)(spark, root))
    assert got == [tuple(r) for r in duck(root, CASES[name])]


def test_filters(spark):
    h = dt.datetime(2024, 3, 1, 10)
    rows = [
        (h, "Chrome", "Mobile", 5, 1),
        (h, "chrome", "Mobile", 7, 2),
        (h, None, "Mobile", 11, 3),
        (h + dt.timedelta(hours=30), "Chrome", "Computer", 2, 0),
        (None, "Chrome", "Mobile", 1, 1),
    ]
    mart = spark.createDataFrame(
        rows, "hour timestamp, browser_name string, device_type string, "
        "total_event_count bigint, buy_cnt bigint"
    )
    got = dashboard.filtered_traffic(mart, ["Chrome"], None).collect()
    assert sorted(tuple(r) for r in got) == [(h, 5, 1), (h + dt.timedelta(hours=30), 2, 0)]
    assert dashboard.filtered_traffic(mart, [], None).count() == 0
    assert dashboard.filtered_traffic(mart, None, None).count() == 2
    last = dashboard.last_day(mart, h + dt.timedelta(hours=31)).collect()
    assert [r.total_event_count for r in last] == [2]
    assert {r.total_event_count for r in dashboard.last_day(mart).collect()} == {2}


def test_cross_filter_null_matches_null(spark):
    h = dt.datetime(2024, 3, 1, 10)
    pages = spark.createDataFrame(
        [(h, "/product_1", None, "Mobile", 4), (h, "/product_2", "Chrome", "Mobile", 9)],
        "hour timestamp, page_url string, browser_name string, device_type string, cnt bigint",
    )
    got = dashboard.cross_filtered_pages(spark, pages, [(None, "Mobile")]).collect()
    assert [tuple(r) for r in got] == [("/product_1", 4)]
    assert dashboard.cross_filtered_pages(spark, pages, []).count() == 0


def test_share_null_when_no_users(spark):
    m4 = spark.createDataFrame([(None, "google", 0)], "hour timestamp, utm_source string, cnt_users bigint")
    assert [tuple(r) for r in dashboard.source_user_share(m4).collect()] == [("google", 0, None)]


def test_csv_export_quoting(spark, scratch):
    from clickmart.sources.store import export_csv, read_csv_export

    # Made-up sources and campaigns with characters that need quoting.
    rows = [("a,b", "x", 1), ('q"t', " lead", 2), ("line\nbreak", "", 3), (None, "Кампания", 4)]
    df = spark.createDataFrame(rows, "utm_source string, utm_campaign string, purchases bigint")
    folder = f"{scratch}/csv"
    export_csv(df, folder)
    back = read_csv_export(spark, folder, df.columns).collect()
    assert sorted((tuple(r) for r in back), key=repr) == sorted(
        ((a, b, str(c)) for a, b, c in rows), key=repr
    )
    import glob

    texts = [open(f, encoding="utf-8").read() for f in glob.glob(f"{folder}/part-*")]
    assert all(t.startswith("utm_source,utm_campaign,purchases\n") for t in texts)
    body = "".join(texts)
    assert '"a,b"' in body and '"q""t"' in body and '" lead"' in body and ',"",3' in body
