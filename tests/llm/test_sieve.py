"""Test the join key Bloom filter against exact set membership."""

from tallycast.llm.common.sieve import bloom_might_contain
from tests.helpers import make_df

MATCHING_KEYS = {*range(-3000, 3000, 7), -(2**63), 2**63 - 1}
KEYS = {*range(-3000, 3000), *MATCHING_KEYS, None}


def make_keys_df(spark, keys, dtype="long"):
    return make_df(spark, f"key {dtype}", [(key,) for key in keys])


def collect_matching_keys(df, condition):
    return {row.key for row in df.filter(condition).collect()}


def test_no_false_negatives_and_few_false_positives(spark):
    keys_df = make_keys_df(spark, KEYS)
    bloom_filter = bloom_might_contain(make_keys_df(spark, MATCHING_KEYS), "key")
    passed = collect_matching_keys(keys_df, bloom_filter)
    assert (
        MATCHING_KEYS <= passed
        and len(passed - MATCHING_KEYS) < len(KEYS - MATCHING_KEYS) / 10
    )
    assert collect_matching_keys(keys_df, ~bloom_filter) == KEYS - passed
    assert collect_matching_keys(
        make_keys_df(spark, [-3000, 3], "int"), bloom_filter
    ) == {-3000, 3}


def test_small_size_limit_only_adds_false_positives(spark):
    keys_df = make_keys_df(spark, KEYS)
    matching_df = make_keys_df(spark, MATCHING_KEYS)
    assert (
        MATCHING_KEYS
        < collect_matching_keys(
            keys_df, bloom_might_contain(matching_df, "key", max_bytes=256)
        )
        < KEYS
    )
    assert (
        collect_matching_keys(
            keys_df, bloom_might_contain(matching_df, "key", max_bytes=64)
        )
        == KEYS
    )


def test_empty_bloom_filter_rejects_all_keys(spark):
    assert not collect_matching_keys(
        make_keys_df(spark, KEYS), bloom_might_contain(make_keys_df(spark, []), "key")
    )
