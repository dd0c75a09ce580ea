import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from leadline import build_session
from leadline.operators.joins import KeySet
from leadline.storage.store import TableStore, Table
from tests.awkward import generate_edge_case_tables
from tests.plans import count_scanned_rows
from tests.rows import write_source

# The tests run many tiny jobs, so startup time matters more than peak throughput.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def uncoalesced(spark: SparkSession) -> SparkSession:
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled.

    Even tiny tables then span many tasks and use shuffle joins.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the medium-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, hot keys and boundary values."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes source tables to a new directory; omitted tables are empty."""
    counter: Iterator[int] = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def plans_run(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written to a store."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(method: Callable) -> Callable:
        def wrapper(*args: object) -> object:
            plans.append(args[-1]._jdf.queryExecution().sparkPlan().toString())
            return method(*args)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(TableStore, "_write", capture_plan(TableStore._write))
    return plans


@pytest.fixture
def files_read(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Capture the input files of every read from a bucketed table."""
    files, original_read = set(), TableStore.read

    def read_spy(store: TableStore, table: Table, *keys: KeySet | None) -> DataFrame:
        df = original_read(store, table, *keys)
        files.update(df.inputFiles() if table.bucket else [])
        return df

    monkeypatch.setattr(TableStore, "read", read_spy)
    return files


@pytest.fixture
def shares_read(monkeypatch: pytest.MonkeyPatch) -> dict[str, float]:
    """Track, per table, the maximum fraction of stored rows scanned by a key-filtered read."""
    max_scan_ratios = {}
    original_read = TableStore.read

    def read_spy(
        store: TableStore, table: Table, keys: KeySet | None = None
    ) -> DataFrame:
        if keys and (total_rows := original_read(store, table).count()):
            scan_ratio = (
                count_scanned_rows(original_read(store, table, keys)) / total_rows
            )
            max_scan_ratios[table.name] = max(
                scan_ratio, max_scan_ratios.get(table.name, 0)
            )
        return original_read(store, table, keys)

    monkeypatch.setattr(TableStore, "read", read_spy)
    return max_scan_ratios
