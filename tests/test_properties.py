"""Results do not depend on row order or on how the inputs are partitioned."""

import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from clickmart.operators import attribution
from clickmart.plans import marts
from clickmart.sources.tables import RawTables

BUILDS = {
    "hourly_events": lambda b, loc, d, g: marts.hourly_events(b, loc, d),
    "leading_pages": lambda b, loc, d, g: marts.leading_pages(b, loc, d),
    "hourly_region_buyers": lambda b, loc, d, g: marts.hourly_region_buyers(b, loc, d, g),
    "purchase_segments": lambda b, loc, d, g: attribution.purchase_segments(b, loc, d),
}


def _shuffled(df, n, seed):
    return df.repartition(n).orderBy(F.rand(seed))


@pytest.mark.parametrize("name", sorted(BUILDS))
def test_partitioning_and_order_do_not_matter(spark, data_dir, name):
    raw = RawTables(spark, f"{data_dir}/odd")
    tables = (raw.browser, raw.location, raw.device, raw.geo)
    want = rows_of(BUILDS[name](*tables))
    shuffled = [_shuffled(t, n, i) for i, (t, n) in enumerate(zip(tables, (7, 3, 5, 2)))]
    assert_same_rows(rows_of(BUILDS[name](*shuffled)), want)
