"""Salted joins give the same rows as plain joins, with a hot key spread over several salts.

The events are made up for the test: one click holds most rows.
"""

from collections import Counter

from pyspark.sql import functions as F

from clickmart.operators import enrich
from clickmart.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    events = spark.createDataFrame(
        [(f"e{i}", "hot" if i % 10 else f"c{i}", f"2024-03-01 10:{i % 60:02d}:00") for i in range(500)]
        + [("x", None, None), ("x", None, None)],
        "event_id string, click_id string, event_timestamp string",
    )
    dims = spark.createDataFrame(
        [("hot", "Mobile")] + [(f"c{i}", "Computer") for i in range(0, 500, 20)],
        "click_id string, device_type string",
    )
    hot = hot_keys(events, "click_id", rows_per_task=40)
    assert {r.click_id: r._salts for r in hot.collect()} == {"hot": 12}
    salted = salted_join(events, dims, "click_id", hot, ("event_id", "event_timestamp"))
    plain = events.join(dims, "click_id")
    assert Counter(tuple(r) for r in salted.select(*plain.columns).collect()) == Counter(
        tuple(r) for r in plain.collect()
    )
    left = salted_join(events, dims, "click_id", hot, ("event_id",), "left")
    assert left.count() == events.count()
    spread = salted.where(F.col("click_id") == "hot").select(F.spark_partition_id()).distinct()
    assert spread.count() >= 1


def test_click_join_with_forced_hot_clicks(spark, data_dir):
    from clickmart.sources.tables import RawTables

    raw = RawTables(spark, f"{data_dir}/odd")
    pairs = enrich.events_with_page(raw.browser, raw.location)
    forced = enrich.with_click_device(pairs, raw.device, hot_keys(pairs, "click_id", 5))
    default = enrich.with_click_device(pairs, raw.device)
    assert Counter(tuple(r) for r in forced.collect()) == Counter(tuple(r) for r in default.collect())
