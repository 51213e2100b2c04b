"""The filter that tells rows without any listed key from those that may have one."""

from clickmart.operators.key_filter import MAYBE, key_filter


def test_no_listed_key_is_missed_and_few_others_are_found(spark):
    rows = spark.createDataFrame([(str(i),) for i in range(2_000)] + [(None,)], "k string")
    keys = spark.createDataFrame([(str(i),) for i in range(0, 2_000, 100)] + [(None,)], "k string")
    listed = {str(i) for i in range(0, 2_000, 100)}
    for filter_bits, most in ((1 << 27, 30), (64, 2_000)):
        found = [r.k for r in key_filter(keys, "k", filter_bits)(rows).where(MAYBE).collect()]
        assert listed <= set(found) and None not in found
        assert len(found) == len(set(found)) <= most
    assert key_filter(keys.where("false"), "k")(rows).where(MAYBE).count() == 0
