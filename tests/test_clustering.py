"""Tests for key lookups on a clustered table with the default storage layout."""

import random
from datetime import date

import pytest

from leadline.operators.joins import KeySet
from leadline.settings import StorageLayout
from leadline.storage import clustering
from leadline.storage.clustering import Clustering, KeyRange, merge_ranges, pooled
from leadline.storage.store import TableStore, Table
from tests.plans import count_scanned_rows
from tests.rows import values

TABLE = Table(
    "things", key=("tenant", "id"), clustering=Clustering.by_id("id", StorageLayout())
)
TENANTS, IDS = 70, 1500
EXTREME_IDS = [-(2**63), -(2**20) - 1, -(2**20), -1, 2**20, 2**32, 2**63 - 1]


def make_keys_df(spark, keys):
    values_sql = ", ".join(
        f"('{tenant}', {'NULL' if n is None else f'{n}L'})" for tenant, n in keys
    )
    return spark.sql(
        f"SELECT tenant, bigint(id) AS id FROM VALUES {values_sql} AS t(tenant, id)"
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store populated from unsorted rows, with the same IDs for every tenant."""
    df = spark.range(TENANTS * IDS).selectExpr(
        f"string(id % {TENANTS}) AS tenant", f"id div {TENANTS} * 7 % {IDS} AS id"
    )
    table_store = TableStore(spark, str(tmp_path_factory.mktemp("clustered")))
    table_store.merge(TABLE, df)
    table_store.merge(
        TABLE,
        make_keys_df(spark, [("3", n) for n in EXTREME_IDS]),
        make_keys_df(spark, [("3", 8)]),
    )
    return table_store


def test_sparse_key_lookup_scans_few_pages(spark, store):
    keys = [("12", 3), ("12", IDS - 1), ("3", 7), ("3", 8), ("50", 700)]
    result_df = store.read(TABLE, KeySet(make_keys_df(spark, keys)))
    assert count_scanned_rows(result_df) <= 12 * clustering.PAGE_ROWS
    assert values(result_df) == sorted({*keys} - {("3", 8)})


@pytest.mark.parametrize(
    ("tenants", "max_cells"), [(9, 20_000), (9, 20), (70, 20_000), (70, 20)]
)
def test_range_merging_preserves_all_matching_keys(
    spark, store, monkeypatch, tenants, max_cells
):
    monkeypatch.setattr(clustering, "_MAX_CELLS", max_cells)
    rng = random.Random(0)
    present = {(str(n % tenants), rng.randrange(9, IDS)) for n in range(300)}
    present |= {("3", n) for n in EXTREME_IDS}
    absent = [("3", None), ("3", IDS), ("unknown", 1)]
    assert values(
        store.read(TABLE, KeySet(make_keys_df(spark, [*present, *absent])))
    ) == sorted(present)


def test_latest_key_lookup_across_skewed_tenants_scans_under_ten_percent(spark, output):
    latest_keys_df = spark.range(1, 201).selectExpr(
        "string(id) AS tenant", "300000 div id AS id"
    )
    store = TableStore(spark, output)
    store.merge(
        TABLE, latest_keys_df.selectExpr("tenant", "explode(sequence(1, id)) AS id")
    )
    result_df = store.read(TABLE, KeySet(latest_keys_df))
    assert count_scanned_rows(result_df) < store.read(TABLE).count() / 10
    assert values(result_df) == values(latest_keys_df)


def test_day_lookup_returns_all_keys_when_tenants_exceed_in_list_limit(spark, output):
    daily_table = Table("days", key=("tenant", "day"), clustering=Clustering.by_day())
    days_df = spark.range(2000 * 5).selectExpr(
        "id",
        "string(id % 2000) AS tenant",
        "date_add(DATE'2026-01-01', int(id % 301)) AS day",
    )
    store = TableStore(spark, output)
    store.merge(daily_table, days_df.drop("id"))
    keys_df = days_df.filter("id % 3 = 0").drop("id")
    assert values(store.read(daily_table, KeySet(keys_df))) == values(keys_df)


@pytest.mark.parametrize("tenants", [40, TENANTS])
def test_dense_key_lookup_uses_single_range_predicate(store, tenants):
    keys_df = store.read(TABLE).filter(
        f"int(tenant) < {tenants} AND id % 9 = 0 AND id < {IDS}"
    )
    keys = KeySet(keys_df.filter("id >= 0"))
    assert " OR " not in TABLE.clustering.locate(keys).condition
    assert values(store.read(TABLE, keys)) == values(keys.rows)


def test_null_key_lookup_reads_no_files(spark, store):
    result_df = store.read(TABLE, KeySet(make_keys_df(spark, [("3", None)])))
    assert (result_df.inputFiles(), values(result_df)) == ([], [])


def test_ranges_merge_across_smallest_gaps_and_never_across_tenants():
    ranges = [KeyRange("a", n, n + 1) for n in (0, 5, 100, 110)] + [
        KeyRange("b", 111, 111)
    ]
    assert list(merge_ranges(ranges, 9)) == ranges
    assert list(merge_ranges(ranges, 3)) == [
        ("a", 0, 6),
        ("a", 100, 111),
        ("b", 111, 111),
    ]
    assert list(merge_ranges(ranges, 1)) == [("a", 0, 111), ("b", 111, 111)]


def test_pooled_groups_nearby_ranges_and_never_splits_equal_ranges():
    a, b, c, d = (
        KeyRange(name, n, n) for name, n in zip("abcd", (5, 5, 9, 9000), strict=True)
    )
    assert pooled([a, b, c, d], 1) == [[a, b, c, d]]
    assert pooled([d, a, b, c], 2) == [[a, b, c], [d]]
    assert pooled([a, b, c, d], 9) == [[a, b], [c], [d]]
    first = KeyRange("a", date.min, date.min)
    last = KeyRange("b", date.max, date.max)
    assert pooled([first, last], 2) == [[first], [last]]
