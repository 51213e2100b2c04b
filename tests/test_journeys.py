"""Visit analyses against SQL that looks at whole visits, and stitched identities against a union-find.

The rows are made up for the tests: few visits (one holds most events), few times so that ties are common,
null ids, repeated rows and unreadable times.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from clickmart.operators import identities, journeys, journeys_sql, quality_sql
from clickmart.operators.components import connected_components
from clickmart.plans import jobs
from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION, RAW_SCHEMAS
from clickmart.sources.tables import RawTables
from compare import assert_same_rows, duck, rows_of

KEY = "year=2024/month=03/day=01/a.zip"


def write_rows(spark, folder, table, rows):
    schema = RAW_SCHEMAS[table]
    values = [tuple({"input_file_name": KEY, **r}.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(values, schema).repartition(2).write.parquet(f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(11)
    pages = ["/confirmation", "/home", "/cart", "/checkout", "/Home/ ", "/", "", None, "/products", *(f"/product_{i}" for i in range(25))]
    times = [f"2024-03-01 1{h}:00:0{s}" for h in range(4) for s in range(5)] + ["n/a", None, "2024-03-01T10:00:00Z"]
    visits = ["huge"] * 6 + [f"c{i}" for i in range(25)] + [None]
    browser = [
        dict(event_id=f"e{draw.randrange(500)}" if draw.random() < 0.98 else None, click_id=draw.choice(visits),
             event_timestamp=draw.choice(times), browser_name="Chrome")
        for _ in range(900)
    ]
    location = [
        dict(event_id=f"e{draw.randrange(500)}", page_url_path=draw.choice(pages),
             utm_source=draw.choice([None, None, "ads", "Ads ", "mail"]), utm_campaign=draw.choice([None, "a", "b"]))
        for _ in range(700)
    ]
    device = [
        dict(click_id=v, device_type=draw.choice(["Mobile", "Computer"]), user_custom_id=draw.choice([None, "u1", "u2", "huge"]))
        for v in visits * 2 if v != "c3"
    ]
    geo = [dict(click_id=v, geo_country=draw.choice(["DE", "FR"]), geo_region_name=None) for v in visits if v != "c4"]
    root = str(tmp_path_factory.mktemp("journeys"))
    for table, rows in ((BROWSER, browser + browser[:50]), (LOCATION, location + location[:50]), (DEVICE, device), (GEO, geo)):
        write_rows(spark, root, table, rows)
    return root


QUERIES = {
    "last_touch_purchases": journeys_sql.LAST_TOUCH_PURCHASES_SQL,
    "page_transitions": journeys_sql.PAGE_TRANSITIONS_SQL,
    "related_products": journeys_sql.RELATED_PRODUCTS_SQL,
    "visit_summary": journeys_sql.VISIT_SUMMARY_SQL,
    "click_skew_report": quality_sql.CLICK_SKEW_SQL,
    "checkout_funnel": journeys_sql.CHECKOUT_FUNNEL_SQL,
    "dashboard_cube": journeys_sql.DASHBOARD_CUBE_SQL,
    "weekly_retention": journeys_sql.WEEKLY_RETENTION_SQL,
    "label_spellings": quality_sql.LABEL_SPELLINGS_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_made_up_visits(spark, folder, name):
    assert_same_rows(rows_of(getattr(jobs, name)(spark, folder)), duck(folder, QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_given_tables(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    assert_same_rows(rows_of(getattr(jobs, name)(spark, tables)), duck(tables, QUERIES[name]))


def test_histories_cut_into_many_ranges(spark, folder):
    r = RawTables(spark, folder)
    touches = journeys.last_touch_purchases(r.browser, r.location, r.device, partitions=40)
    assert_same_rows(rows_of(touches), duck(folder, QUERIES["last_touch_purchases"]))
    moves = journeys.page_transitions(r.browser, r.location, partitions=40)
    assert_same_rows(rows_of(moves), duck(folder, QUERIES["page_transitions"]))


def test_products_paired_in_blocks(spark, folder):
    r = RawTables(spark, folder)
    found = journeys.related_products(r.browser, r.location, paired=3)
    assert_same_rows(rows_of(found), duck(folder, QUERIES["related_products"]))


def union_find(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_components_equal_a_union_find(spark, rows_per_task):
    draw = random.Random(2)
    chain = list(range(100, 160))
    draw.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(1000, i) for i in range(200, 260)] + [(7, 7), (8, 8), (8, 9), (250, 110)]
    pairs += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    edges = spark.createDataFrame(pairs + pairs[:9] + [(None, 5), (6, None)], "a long, b long")
    found = rows_of(connected_components(edges, rows_per_task))
    assert len(found) == len(dict(found)) and dict(found) == union_find(pairs)


@pytest.mark.parametrize("rows_per_task", [4, 1000])
def test_stitched_identities(spark, tmp_path, rows_per_task):
    draw = random.Random(4)
    ids = [(f"v{i:02d}", draw.choice([None, "", f"u{i // 5}"]), draw.choice([None, "", f"k{i % 13}", "v01"])) for i in range(60)]
    ids += [(f"s{i}", None, "shared") for i in range(30)] + [("s3", "x", None), (None, "x", "y"), ("é", None, "y")]
    ids += [(None, "lost", "ends"), (None, None, None), ("", None, None), ("alone", "", "")] + ids[:5]
    write_rows(spark, str(tmp_path), DEVICE, [dict(click_id=c, user_custom_id=u, user_domain_id=k) for c, u, k in ids])
    pairs = []
    for click, user, cookie in ids:
        nodes = [(kind, x) for kind, x in (("1", click), ("2", user), ("3", cookie)) if x is not None and (x or kind == "1")]
        pairs += [(nodes[0], node) for node in nodes]
    people = defaultdict(set)
    component = union_find(pairs)
    for node, root in component.items():
        people[root].add(node)
    expected = {
        (node[1], root[1], *(sum(n[0] == kind for n in people[root]) for kind in "123"))
        for node, root in component.items() if node[0] == "1"
    }
    found = rows_of(identities.stitch_identities(RawTables(spark, str(tmp_path)).device, rows_per_task))
    assert len(found) == len(expected) and set(found) == expected


def test_customer_profiles_sum_up_visits(spark, folder):
    visits = {v.click_id: v for v in jobs.visit_summary(spark, folder).collect()}
    person = {r.click_id: r.person_id for r in jobs.stitch_identities(spark, folder).collect()}
    bought = duck(folder, f"""SELECT b.click_id, max({journeys_sql.TIME}) FROM raw_browser_events b
        JOIN raw_location_events l ON b.event_id = l.event_id WHERE l.page_url_path = '/confirmation' GROUP BY ALL""")
    bought = {click: time and time.replace(tzinfo=None) for click, time in bought}
    people = defaultdict(list)
    for click, visit in visits.items():
        people[person.get(click, click)].append(visit)
    expected = set()
    for name, held in people.items():
        tagged = min((v for v in held if v.utm_source), key=lambda v: (v.started_at, v.click_id), default=None)
        times = [[v.started_at for v in held], [v.ended_at for v in held], [bought.get(v.click_id) for v in held]]
        first, last, purchase = ([t for t in found if t] for found in times)
        expected.add((
            name, len(held), sum(v.purchases > 0 for v in held), sum(v.product_views for v in held),
            sum(v.purchases for v in held), min(first, default=None), max(last, default=None), max(purchase, default=None),
            tagged and tagged.utm_source, tagged and tagged.utm_campaign,
        ))
    assert set(rows_of(jobs.customer_profiles(spark, folder))) == expected


def test_sketches_answer_periods_without_raw_rows(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    jobs.store_source_user_sketches(spark, tables, scratch)
    for start, end in ((None, None), (dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1))):
        exact = {r.utm_source: r.users for r in jobs.period_source_users(spark, tables, start, end).collect()}
        found = jobs.period_source_users_from_sketches(spark, "no-such-folder", start, end, scratch).collect()
        assert {r.utm_source for r in found} == set(exact)
        assert all(abs(r.est_users - exact[r.utm_source]) <= 0.05 * exact[r.utm_source] for r in found)
