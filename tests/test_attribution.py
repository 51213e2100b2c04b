"""Purchase segments and attribution against a brute-force per-user scan of random histories.

The histories are made up for the test: few users (one of them heavy, one anonymous), few distinct
timestamp texts so that ties are common, null ids and times, repeated rows.
"""

import random
from collections import Counter, defaultdict

import pytest

from clickmart.operators import attribution
from clickmart.plans import marts
from clickmart.schemas import BROWSER, DEVICE, LOCATION, RAW_SCHEMAS

KEY = "year=2024/month=03/day=01/a.zip"
PATHS = ["/confirmation", "/product_a", "/product_b", "/products", "/home", "/Confirmation", None]
TIMES = [
    "2024-03-01 10:00:00", "2024-03-01 10:00:01", "2024-03-01 10:05:00", "2024-03-01 11:00:00",
    "2024-03-02T09:00:00Z", "1709288100", "n/a", "", None, "2024-03-01 10:00",
]


def _history(seed):
    rnd = random.Random(seed)
    users = ["heavy"] * 8 + ["u1", "u2", "u3", None, None]
    browser, location, device = [], [], []
    for c in range(40):
        click = f"c{c:02d}"
        device.append(dict(click_id=click, device_type=rnd.choice(["Computer", "Mobile"]),
                           user_custom_id=rnd.choice(users), input_file_name=KEY))
    for i in range(600):
        eid = None if rnd.random() < 0.02 else f"e{i % 450:04d}"
        click = f"c{rnd.randrange(40):02d}"
        ts = rnd.choice(TIMES)
        browser.append(dict(event_id=eid, click_id=click, event_timestamp=ts,
                            browser_name=rnd.choice(["Chrome", "Safari"]), input_file_name=KEY))
    for i in range(450):
        if rnd.random() < 0.95:
            location.append(dict(event_id=f"e{i:04d}", page_url_path=rnd.choice(PATHS),
                                 input_file_name=KEY))
    return browser, location, device


def _frame(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _brute_segments(browser, location, device):
    kept = {}
    for d in sorted(device, key=lambda r: (r["device_type"] is None, r["device_type"] or "",
                                           r["user_custom_id"] is None, r["user_custom_id"] or "")):
        kept.setdefault(d["click_id"], d)
    locs = defaultdict(list)
    for loc in location:
        locs[loc["event_id"]].append(loc)
    rows = []
    for b in browser:
        if b["event_id"] is None or b["click_id"] not in kept:
            continue
        for loc in locs.get(b["event_id"], []):
            d = kept[b["click_id"]]
            rows.append((d["user_custom_id"], b["event_id"], b["event_timestamp"],
                         loc["page_url_path"], loc["page_url_path"] == "/confirmation",
                         b["browser_name"], d["device_type"]))
    def key(r):
        return (r[2] is None, r[2] or "", r[4], r[1] is None, r[1] or "")
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    out = []
    for user_rows in by_user.values():
        for r in user_rows:
            group = sum(1 for p in user_rows if p[4] and key(p) >= key(r))
            out.append((*r, group))
    return out


@pytest.mark.parametrize("seed,partitions", [(1, None), (2, 3), (3, 1), (4, 40)])
def test_segments_match_brute_force(spark, seed, partitions):
    b, loc, d = _history(seed)
    got = attribution.purchase_segments(
        _frame(spark, BROWSER, b), _frame(spark, LOCATION, loc), _frame(spark, DEVICE, d),
        partitions=partitions,
    )
    want = Counter((r[0], r[1], r[2], r[3], r[4], r[7]) for r in _brute_segments(b, loc, d))
    assert Counter(tuple(r) for r in got.collect()) == want


def test_long_history_is_cut_into_few_parts(spark):
    """One made-up user with 2,000 different short timestamp texts."""
    from pyspark.sql import functions as F

    rows = spark.range(2000).select(
        F.lit("u").alias("user_custom_id"), F.struct((F.col("id") + 1709288100).cast("string")).alias("order_key")
    )
    parts = attribution.with_parts(rows, 8).groupBy("user_custom_id", attribution.PART).count().collect()
    assert 4 <= len(parts) <= 8
    assert max(p["count"] for p in parts) < 1000


def test_leading_views_and_segments(spark):
    b, loc, d = _history(7)
    bf, lf, df = _frame(spark, BROWSER, b), _frame(spark, LOCATION, loc), _frame(spark, DEVICE, d)
    brute = _brute_segments(b, loc, d)
    counted = [r for r in brute if r[7] >= 1 and (r[3] or "").startswith("/product_")]
    views = attribution.attributed_views(bf, lf, df)
    assert Counter(r.event_id for r in views.collect()) == Counter(r[1] for r in counted)

    from pyspark.sql import functions as F

    per_group = (
        views.groupBy("hour", F.col("page_url_path").alias("page_url"), "browser_name", "device_type")
        .count()
        .collect()
    )
    mart = marts.leading_pages(bf, lf, df).collect()
    assert Counter(tuple(r) for r in per_group) == Counter(tuple(r) for r in mart)

    segments = attribution.converted_segments(attribution.purchase_segments(bf, lf, df)).collect()
    want = defaultdict(lambda: [0, [], []])
    for r in brute:
        if r[7] >= 1:
            w = want[(r[0], r[7])]
            w[0] += r[4]
            if (r[3] or "").startswith("/product_"):
                w[1].append(r[3])
            if r[2] is not None:
                w[2].append(r[2])
    assert {(s.user_custom_id, s.confirmation_group): (s.purchase_rows, s.product_paths,
             s.first_timestamp, s.last_timestamp) for s in segments} == {
        k: (v[0], sorted(v[1]), min(v[2]) if v[2] else None, max(v[2]) if v[2] else None)
        for k, v in want.items()
    }
