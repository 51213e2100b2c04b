"""Credit per traffic source against a plain walk over each visitor's made-up history."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from clickmart.operators import journeys_sql
from clickmart.operators.source_chain import source_attribution
from clickmart.schemas import BROWSER, DEVICE, LOCATION
from clickmart.sources.tables import RawTables
from compare import duck
from test_journeys import folder, write_rows  # noqa: F401

EVENTS_SQL = f"""
WITH {journeys_sql.KEPT_DEVICE_CTE}
SELECT DISTINCT coalesce('u' || d.user_custom_id, 'v' || b.click_id) AS visitor, {journeys_sql.TIME} AS t,
       b.event_id, l.page_url_path, l.utm_source
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
JOIN kept_device d ON b.click_id = d.click_id WHERE t IS NOT NULL
ORDER BY visitor, t, event_id, page_url_path NULLS LAST, utm_source NULLS LAST"""


def paths_of(events):
    """The sources of each journey without neighbouring repeats, and whether it ends with a purchase."""
    histories, paths = defaultdict(list), []
    for visitor, _, _, page, source in events:
        histories[visitor].append((page, source))
    for history in histories.values():
        stops = []
        for page, source in history:
            if source is not None and stops[-1:] != [source]:
                stops.append(source)
            if page == "/confirmation":
                paths.append((stops, True))
                stops = []
        paths.append((stops, False))
    return [(stops, bought) for stops, bought in paths if stops]


def chance_of_purchase(paths, removed=None):
    """Follow the chain step by step until next to nothing is left on the way."""
    steps = defaultdict(Counter)
    for stops, bought in paths:
        places = ["<start>", *stops, "<purchase>" if bought else "<lost>"]
        for a, b in zip(places, places[1:]):
            steps[a][b] += 1
    at, won = {"<start>": 1.0}, 0.0
    while sum(at.values()) > 1e-14:
        moved = Counter()
        for a, chance in at.items():
            for b, times in steps[a].items():
                moved[b] += chance * times / steps[a].total()
        won += moved.pop("<purchase>", 0)
        at = {b: chance for b, chance in moved.items() if b not in ("<lost>", removed)}
    return won


def expected_rows(paths):
    journeys = Counter(source for stops, _ in paths for source in set(stops))
    whole = chance_of_purchase(paths)
    effects = {s: 1 - chance_of_purchase(paths, s) / whole if whole else 0 for s in journeys}
    purchases, total = sum(bought for _, bought in paths), sum(effects.values()) or 1
    return {s: (journeys[s], effects[s], purchases * effects[s] / total) for s in journeys}


def check(spark, tables, partitions=None):
    r = RawTables(spark, tables)
    found = source_attribution(r.browser, r.location, r.device, partitions).collect()
    expected = expected_rows(paths_of(duck(tables, EVENTS_SQL)))
    assert len(found) == len(expected)
    for source, journeys, effect, credit in found:
        assert (journeys, pytest.approx(effect, abs=1e-9), pytest.approx(credit, abs=1e-9)) == expected[source]
    return expected


@pytest.mark.parametrize("partitions", [None, 40])
def test_made_up_histories(spark, folder, partitions):  # noqa: F811
    assert check(spark, folder, partitions)


def test_given_tables(spark, data_dir):
    assert check(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("pages", [[], ["/home"]])
def test_without_purchases(spark, tmp_path, pages):
    write_rows(spark, str(tmp_path), BROWSER, [dict(event_id="e", click_id="c", event_timestamp="2024-03-01 10:00:00") for _ in pages])
    write_rows(spark, str(tmp_path), LOCATION, [dict(event_id="e", page_url_path=p, utm_source="ads") for p in pages])
    write_rows(spark, str(tmp_path), DEVICE, [dict(click_id="c") for _ in pages])
    assert check(spark, str(tmp_path)) == {"ads": (1, 0, 0) for _ in pages}
