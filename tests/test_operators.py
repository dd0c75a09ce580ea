"""Test that skew-resistant operators match their plain equivalents and distribute hot keys."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc

from leadline.operators.bloom import BloomFilter
from leadline.operators.components import connected_components
from leadline.operators.joins import (
    BROADCAST_ROW_LIMIT,
    KeySet,
    broadcast_if_small,
    lookup,
    sparse_join,
    with_group_totals,
)
from leadline.operators.ordering import as_of_join, forward_fill, with_row_numbers
from leadline.operators.rows import repeat_rows
from tests.comparison import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.rows import values

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(uncoalesced):
    """Return a DataFrame where half the rows have key 0 and other keys have a few rows each."""
    return uncoalesced.range(ROWS, numPartitions=12).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1501) AS key", "pmod(hash(id), 50) AS amount"
    )


def largest_task_share(df):
    partition_sizes = Counter(values(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(uncoalesced, skewed, how):
    fact_df = skewed.selectExpr("if(amount < 5, NULL, key) AS key", "amount")
    lookup_df = uncoalesced.range(1000).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS found"
    )
    expected = fact_df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup(fact_df, lookup_df, ["key"], how).collect(), expected)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(uncoalesced, skewed, hot_key):
    fact_df = skewed.selectExpr(f"if(key = 0, {hot_key}, key) AS key", "id")
    lookup_df = uncoalesced.range(100).selectExpr("id AS key")
    assert largest_task_share(fact_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup(fact_df, lookup_df, ["key"])) < 0.2


def test_lookup_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, skewed, ["key"], "full")


def test_group_totals_match_window_sum_without_skew(skewed):
    actual_df = with_group_totals(skewed, ["key"], "id", "sum(amount) AS total")
    expected = values(skewed, "id", "sum(amount) OVER (PARTITION BY key)")
    assert values(actual_df, "id", "total") == expected
    assert largest_task_share(actual_df) < 0.2


def test_table_is_broadcast_only_within_row_limit(uncoalesced, skewed, capsys):
    lookup_df = uncoalesced.range(10).selectExpr("id AS key")
    for row_limit, expect_broadcast in ((10, True), (9, False)):
        skewed.join(broadcast_if_small(lookup_df, row_limit), "key").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) is expect_broadcast


@pytest.mark.parametrize("row_limit", [2, 3])
def test_key_set_filters_same_rows_within_and_above_row_limit(
    uncoalesced, skewed, row_limit
):
    keys = KeySet(uncoalesced.range(9).selectExpr("id % 3 AS key"), row_limit)
    assert values(keys.keep(skewed), "id") == values(skewed.filter("key < 3"), "id")
    assert values(keys.drop(skewed), "id") == values(skewed.filter("key >= 3"), "id")


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    keys_df = spark.range(size).selectExpr(
        "nullif(string(id % 3), '0') AS tenant", "id - 7 AS id"
    )
    df = spark.range(60_000).selectExpr(
        "nullif(string(id % 3), '0') AS tenant", "int(id) AS n"
    )
    matches = values(
        df.filter(BloomFilter(keys_df, keys_df.columns).may_hold("tenant", "n - 7")),
        "n",
    )
    assert matches[:size] == list(range(size)) and len(matches) < size + 40


def test_sparse_join_shuffles_only_candidate_matches_above_broadcast_limit(uncoalesced):
    lookup_df = uncoalesced.range(BROADCAST_ROW_LIMIT + 1).selectExpr("id * 100 AS id")
    fact_df = uncoalesced.range(20_000).selectExpr("id", "uuid() AS payload")
    unmatched_df = sparse_join(fact_df, lookup_df, ["id"], "left_anti")
    assert 200 <= count_shuffled_rows(unmatched_df, "payload") < 250
    assert sorted(row.id for row in unmatched_df.collect()) == [
        n for n in range(20_000) if n % 100
    ]


def test_row_numbers_match_window_function_without_skew(skewed):
    actual_df = with_row_numbers(
        skewed, ["key"], [desc("amount"), "id"], greatest="amount"
    )
    assert values(actual_df, "id", "position", "greatest") == values(
        skewed,
        "id",
        "row_number() OVER (PARTITION BY key ORDER BY amount DESC, id)",
        "max(amount) OVER (PARTITION BY key)",
    )
    assert largest_task_share(actual_df) < 0.5


def test_duplicate_rows_get_distinct_row_numbers(uncoalesced):
    df = uncoalesced.range(500, numPartitions=10).selectExpr("1 AS key", "2 AS amount")
    assert values(with_row_numbers(df, ["key"], ["amount"]), "position") == list(
        range(1, 501)
    )


@pytest.mark.parametrize("value", ["amount", "if(id IN (10, 11), id, NULL)"])
def test_forward_fill_crosses_partitions_including_all_null_ones(skewed, value):
    df = skewed.selectExpr("id", "key", f"{value} AS value")
    expected = values(
        df, "id", "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id)"
    )
    assert (
        values(forward_fill(df, ["key"], ["id"], "value"), "id", "previous") == expected
    )


def test_as_of_join_matches_brute_force_search(skewed):
    history_df = skewed.filter("id % 3 = 0").selectExpr(
        "key", "amount AS at", "id AS found"
    )
    probe_df = skewed.filter("id % 7 = 0").selectExpr("id", "key", "amount - 1 AS at")
    history = history_df.collect()

    def find_latest(key, as_of):
        candidates = [
            (row.at, row.found) for row in history if row.key == key and row.at <= as_of
        ]
        return max(candidates, default=(None, None))[1]

    expected = sorted(
        (probe.id, find_latest(probe.key, probe.at)) for probe in probe_df.collect()
    )
    assert (
        values(as_of_join(probe_df, history_df, ["key"], "at", "found"), "id", "found")
        == expected
    )


def test_repeat_rows_distributes_large_counts_across_partitions(uncoalesced):
    counts_df = uncoalesced.sql(
        "SELECT * FROM VALUES ('few', 1L), ('many', 200001L) AS t(name, n)"
    )
    repeated_df = repeat_rows(counts_df, "n")
    assert values(repeated_df.groupBy("name").count()) == [
        ("few", 1),
        ("many", 200_001),
    ]
    assert largest_task_share(repeated_df) < 0.4


def test_connected_components_handles_long_chain_star_and_self_loop(uncoalesced):
    chain = [f"c{n:03d}" for n in range(120)]
    Random(1).shuffle(chain)
    edges = [("a", node, peer) for node, peer in zip(chain, chain[1:], strict=False)]
    edges += [("a", "hub", f"s{n:03d}") for n in range(200)]
    edges += [("a", "alone", "alone"), ("b", "c001", "hub"), ("b", "hub", "c001")]
    edges_df = uncoalesced.createDataFrame(
        edges, "tenant STRING, node STRING, peer STRING"
    )
    assert values(connected_components(edges_df)) == [
        *(("a", f"c{n:03d}", "c000") for n in range(1, 120)),
        *(("a", f"s{n:03d}", "hub") for n in range(200)),
        ("b", "hub", "c001"),
    ]


@pytest.mark.parametrize(
    ("held", "n_keys", "most_others"),
    [(0, 0, 0), (20_000, 20_000, 1_000), (500, 0, 100_000)],
)
def test_bloom_filter_has_no_false_negatives_for_any_key_count(
    spark, held, n_keys, most_others
):
    matched_df = spark.range(held + 100_000).filter(
        BloomFilter(spark.range(held), ["id"], n_keys).may_hold()
    )
    true_positives, false_positives = matched_df.selectExpr(
        f"count_if(id < {held})", f"count_if(id >= {held})"
    ).first()
    assert true_positives == held
    assert false_positives <= most_others
