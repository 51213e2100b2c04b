"""Properties of the physical plans: no Python in the marts, pushed filters, pruned columns, and no
window frame that runs to the end of a partition."""

import re

import pytest
from pyspark.sql import functions as F

from clickmart.operators import attribution
from clickmart.plans import marts
from clickmart.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return RawTables(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize(
    "build",
    [
        lambda r: marts.hourly_events(r.browser, r.location, r.device),
        lambda r: marts.leading_pages(r.browser, r.location, r.device),
        lambda r: marts.campaign_purchases(r.browser, r.location),
        lambda r: marts.hourly_source_users(r.browser, r.location, r.device),
        lambda r: marts.hourly_region_buyers(r.browser, r.location, r.device, r.geo),
    ],
)
def test_marts_run_without_python(raw, build):
    plan = _plan(build(raw))
    assert "Python" not in plan and "Pandas" not in plan


def test_purchase_filter_reaches_location_scan(raw):
    plan = _plan(marts.campaign_purchases(raw.browser, raw.location))
    assert "EqualTo(page_url_path,/confirmation)" in plan


def test_unused_columns_are_not_read(raw):
    plan = _plan(marts.hourly_events(raw.browser, raw.location, raw.device))
    assert "browser_user_agent" not in plan and "page_url:" not in plan


def test_segments_use_no_frame_to_the_end(raw):
    df = attribution.purchase_segments(raw.browser, raw.location, raw.device)
    assert "unboundedfollowing" not in _plan(df).lower()


def test_range_selection_pushes_keys_into_the_scan(spark, data_dir):
    import datetime as dt

    from clickmart.sources import archives as arc
    from clickmart.sources.tables import read_archives

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    objects = read_archives(spark, f"{data_dir}/sf0.001")
    (picked,) = arc.selected_content(objects, dt.date(2026, 4, 20), dt.date(2026, 4, 21))
    plan = _plan(picked)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "In(object_key, [" in plan
    assert picked.count() == arc.archives_in_range(
        objects, dt.date(2026, 4, 20), dt.date(2026, 4, 21)
    ).count()


def test_enriched_events_are_shuffled_by_click_once(spark, raw):
    from clickmart.operators.enrich import events_enriched

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(events_enriched(raw.browser, raw.location, raw.device, raw.geo))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"hashpartitioning\(click_id#\d+, _salt#\d+", plan)) == 2


def test_a_line_is_parsed_once_for_all_its_values(spark):
    from clickmart.sources import archives as arc

    lines = spark.createDataFrame([], "object_key string, line binary")
    plan = arc.decode_lines(lines.repartition(2), "raw_browser_events")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('$1"$2"') <= 1


def test_archives_of_one_file_are_unzipped_by_several_tasks(spark, data_dir, tmp_path):
    from clickmart.sources import archives as arc
    from clickmart.sources.tables import read_archives

    staged = arc.stage_archive_lines(spark, read_archives(spark, f"{data_dir}/sf0.001"), None, None, str(tmp_path))
    browser = staged.where("feed = 'browser_events'")
    assert browser.select(F.input_file_name()).distinct().count() > 1
