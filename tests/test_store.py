from pathlib import Path

import pytest

from leadline.functions.sql import literal
from leadline.operators.joins import KeySet
from leadline.settings import StorageLayout
from leadline.storage import store as store_module
from leadline.storage.clustering import Clustering
from leadline.storage.store import TableStore, Table
from tests.rows import values

PLAIN_TABLE = Table("plain")
PARTITIONED_TABLE = Table("sliced", partition_by=("tenant",))
KEYED_TABLE = Table("keyed", key=("tenant",))


@pytest.fixture
def frame(spark):
    def build(*rows):
        rows_sql = ", ".join(
            f"({literal(tenant)}, {amount})" for tenant, amount in rows
        )
        return spark.sql(
            f"SELECT * FROM VALUES {rows_sql} AS t(tenant, amount)"
        ).coalesce(1)

    return build


def stored(spark, output, table):
    return values(TableStore(spark, output).read(table), "tenant", "amount")


def test_commit_publishes_staged_tables_atomically(spark, output, frame):
    store = TableStore(spark, output)
    store.replace(PLAIN_TABLE, frame(("a", 1)))
    store.append(PARTITIONED_TABLE, frame(("b", 2)))
    with pytest.raises(FileNotFoundError):
        TableStore(spark, output).read(PLAIN_TABLE)
    store.commit(batch=4)
    assert stored(spark, output, PLAIN_TABLE) + stored(
        spark, output, PARTITIONED_TABLE
    ) == [("a", 1), ("b", 2)]
    assert TableStore(spark, output).notes == {"batch": 4}


def test_reader_keeps_snapshot_and_unreferenced_files_are_not_deleted(
    spark, output, frame
):
    store = TableStore(spark, output)
    store.replace(PLAIN_TABLE, frame(("a", 1)))
    store.commit()
    old_df = store.read(PLAIN_TABLE)
    old_paths = store.paths(PLAIN_TABLE)
    store.replace(PLAIN_TABLE, frame(("a", 2)))
    store.commit()
    assert values(old_df) == [("a", 1)]
    assert store.unlisted_paths() == old_paths


def test_second_concurrent_writer_fails_to_commit(spark, output, frame):
    first_writer = TableStore(spark, output)
    second_writer = TableStore(spark, output)
    first_writer.replace(PLAIN_TABLE, frame(("a", 1)))
    second_writer.replace(PLAIN_TABLE, frame(("a", 2)))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert stored(spark, output, PLAIN_TABLE) == [("a", 1)]


def test_discard_removes_only_staged_files(spark, output, frame):
    store = TableStore(spark, output)
    store.replace(PLAIN_TABLE, frame(("a", 1)))
    store.commit()
    Path(output, "plain", "notes.txt").write_text("someone else's")
    paths_before = set(Path(output).rglob("*"))
    store.replace(PLAIN_TABLE, frame(("a", 2)))
    store.discard()
    assert set(Path(output).rglob("*")) == paths_before


def test_replace_partitions_preserves_other_partitions_with_unusual_names(
    spark, output, frame
):
    untouched_rows = [("", 1), ("007", 1), ("a/b=c %20*[x]", 1)]
    store = TableStore(spark, output)
    store.replace_partitions(
        PARTITIONED_TABLE, frame(*untouched_rows, ("x", 1), ("y", 1))
    )
    store.replace_partitions(PARTITIONED_TABLE, frame(("x", 2), ("z", 2)))
    store.replace_partitions(PARTITIONED_TABLE, frame(("z", 3)), emptied=("tenant=y",))
    store.commit()
    assert stored(spark, output, PARTITIONED_TABLE) == [
        *untouched_rows,
        ("x", 2),
        ("z", 3),
    ]


@pytest.mark.parametrize("bystanders", [0, 20_000])
def test_compaction_preserves_upserts_and_deletes(
    spark, output, frame, monkeypatch, bystanders
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    padding_df = spark.range(bystanders).selectExpr(
        "sha2(string(id), 256) AS tenant", "0 AS amount"
    )
    store = TableStore(spark, output)
    store.merge(
        KEYED_TABLE,
        frame(("p", 1), ("p", 2), ("q", 1), ("r", 1)).union(padding_df).coalesce(1),
    )
    base_paths = store.paths(KEYED_TABLE)
    store.merge(KEYED_TABLE, frame(("p", 3)), removed=frame(("q", 0), ("r", 0)))
    store.merge(KEYED_TABLE, frame(("r", 4), ("r", 5), ("s", 4)))
    expected = [("p", 3), ("r", 4), ("r", 5), ("s", 4)]
    assert values(store.read(KEYED_TABLE).filter("amount > 0")) == expected
    store.merge(KEYED_TABLE, frame(("s", 6)))
    store.commit()
    merged_df = TableStore(spark, output).read(KEYED_TABLE)
    assert values(merged_df.filter("amount > 0")) == [*expected[:3], ("s", 6)]
    assert merged_df.count() == 4 + bystanders
    assert (store.paths(KEYED_TABLE) == base_paths) is (bystanders > 0)


def test_compaction_rewrites_only_affected_buckets(spark, output, frame, monkeypatch):
    def build_df_with_id(*rows):
        return frame(*rows).selectExpr("*", "length(tenant) AS id")

    monkeypatch.setattr(store_module, "MAX_PIECES", 1)
    clustering = Clustering.by_id("id", StorageLayout(ids_per_range=1))
    table = Table("bucketed", key=("tenant", "id"), clustering=clustering)
    store = TableStore(spark, output)
    store.merge(table, build_df_with_id(("a", 1), ("b", 1), ("cc", 1), ("ddd", 1)))
    initial_files = set(store.read(table).inputFiles())
    store.merge(table, build_df_with_id(("a", 2)), removed=build_df_with_id(("cc", 0)))
    store.merge(table, build_df_with_id(("eeee", 2)))
    assert values(store.read(table).drop("id")) == [
        ("a", 2),
        ("b", 1),
        ("ddd", 1),
        ("eeee", 2),
    ]
    assert len(initial_files & set(store.read(table).inputFiles())) == 1
    for tenant, expected in (("ddd", [1]), ("cc", []), ("fffff", [])):
        keys = KeySet(build_df_with_id((tenant, 0)).drop("amount"))
        assert values(store.read(table, keys), "amount") == expected


def test_store_opens_latest_version_after_each_commit(spark, output):
    for version in range(20):
        store = TableStore(spark, output)
        assert store.version == version
        store.commit()


def test_appends_are_compacted_without_data_loss_or_duplicates(
    spark, output, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    store = TableStore(spark, output)
    for amount in range(6):
        assert values(store.append(PLAIN_TABLE, frame(("a", amount))), "amount") == [
            amount
        ]
    assert len(store.paths(PLAIN_TABLE)) <= 3
    assert values(store.read(PLAIN_TABLE), "amount") == list(range(6))


def test_store_pinned_to_all_tenants_rejects_tenant_subset(spark, output):
    store = TableStore(spark, output)
    store.pin(tenants=None)
    store.commit()
    TableStore(spark, output).pin(tenants=None)
    with pytest.raises(ValueError, match="kept for all tenants"):
        TableStore(spark, output).pin(tenants=["a"])


def test_changes_are_compacted_only_when_large_relative_to_buckets(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "_MAX_CHANGE_BYTES", 0)
    table = Table(
        "deals",
        key=("tenant", "id"),
        clustering=Clustering.by_id("id", StorageLayout()),
    )
    df = spark.range(20_000).selectExpr("'main' AS tenant", "id", "0 AS amount")
    store = TableStore(spark, output)
    store.replace(table, df)
    initial_files = set(store.read(table).inputFiles())
    for n_updates, retained_files in ((100, initial_files), (15_000, set())):
        store.merge(
            table,
            df.filter(f"id < {n_updates}").selectExpr("tenant", "id", "1 AS amount"),
        )
        assert initial_files & set(store.read(table).inputFiles()) == retained_files
        assert values(store.read(table), "count(*)", "sum(amount)") == [
            (20_000, n_updates)
        ]


def test_scattered_key_lookup_uses_no_range_filter_or_anti_join(spark, output):
    table = Table(
        "deals",
        key=("tenant", "id"),
        clustering=Clustering.by_id("id", StorageLayout()),
    )
    df = spark.range(30_000).selectExpr("string(id % 7) AS tenant", "id", "1 AS amount")
    store = TableStore(spark, output)
    store.replace(table, df)
    updates_df = df.filter("id < 100").selectExpr("tenant", "id", "3 AS amount")
    store.merge(table, updates_df.union(updates_df), removed=df.filter("id >= 29000"))
    matched_df = store.read(table, KeySet(df.filter("id % 2 = 0").select(*table.key)))
    assert values(matched_df, "count(*)", "sum(amount)") == [(14_550, 14_750)]
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and ">=" not in plan


@pytest.mark.parametrize("stored", [3, 5000])
def test_deltas_accumulate_across_merges_and_compactions(
    spark, output, monkeypatch, stored
):
    monkeypatch.setattr("leadline.storage.store.MAX_PIECES", 2)
    table = Table("totals", key=("id",))
    store = TableStore(spark, output)
    store.accumulate(table, spark.range(stored).selectExpr("id", "1L AS n"))
    store.merge(
        table, spark.sql("SELECT 0L AS id, 10L AS n"), removed=spark.range(1, 2)
    )
    for n_keys in (3, 3, 0, 1):
        store.accumulate(table, spark.range(n_keys).selectExpr("id", "-1L AS n"))
        assert len(store.paths(table)) <= 3
    totals = values(store.read(table).groupBy("id").sum("n"))
    assert dict(totals) == dict.fromkeys(range(stored), 1) | {0: 7, 1: -2, 2: -1}
