"""Tests for schema validation of incoming files on a file system only Spark can access."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadline.sources.schemas import AD_SPEND, DEAL_UPDATES, DEALS, SchemaError
from leadline.streaming.arrivals import ParquetInbox
from leadline.streaming.jobs import CoverageDaily
from tests.rows import deal, values, write_table


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a session and an inbox URI that resolves only through its ViewFs mount table."""
    session = spark.newSession()
    name = f"m{uuid4().hex}"
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(
        f"fs.viewfs.mounttable.{name}.link./inbox", (tmp_path / "inbox").as_uri()
    )
    return session, f"viewfs://{name}/inbox"


def write_inbox_files(tmp_path, table, file_ids, row):
    paths = [
        tmp_path / "inbox" / table.name / f"{file_id}.parquet" for file_id in file_ids
    ]
    for path in paths:
        write_table(path, table, [row])
    return paths


def count_validation_jobs(mounted, table, paths):
    session, inbox = mounted
    values_sql = ", ".join(
        f"('{inbox}/{table.name}/{path.name}', '{table.name}')" for path in paths
    )
    batch_df = session.sql(
        f"SELECT * FROM VALUES {values_sql} AS files (_file, _table)"
    )
    sc, job_group = session.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        ParquetInbox(session, inbox, [table], len(paths)).checked(batch_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize(
    "table", [DEAL_UPDATES, AD_SPEND], ids=lambda table: table.name
)
def test_validation_runs_few_jobs_for_valid_files_with_all_null_columns(
    mounted, tmp_path, table
):
    paths = write_inbox_files(tmp_path, table, range(60), {"tenant": "main"})
    assert 0 < count_validation_jobs(mounted, table, paths) < 10


@pytest.mark.parametrize(
    ("column", "kind", "found"),
    [
        ("deleted", None, "missing"),
        ("total_price", None, "missing"),
        ("converted_at", pa.timestamp("us", "UTC"), "timestamp"),
    ],
)
def test_schema_error_identifies_the_invalid_file(
    mounted, tmp_path, column, kind, found
):
    paths = write_inbox_files(tmp_path, DEAL_UPDATES, range(12), {"tenant": "main"})
    table = pq.read_table(paths[8]).drop_columns(column)
    pq.write_table(
        table.append_column(column, pa.nulls(1, kind)) if kind else table, paths[8]
    )
    with pytest.raises(SchemaError, match=f"/8.parquet: {column} is {found},"):
        count_validation_jobs(mounted, DEAL_UPDATES, paths)


def test_stream_rejects_entire_batch_when_a_file_is_missing_a_column(
    mounted, tmp_path, output
):
    job = CoverageDaily(*mounted, output)
    write_inbox_files(tmp_path, DEALS, range(8), deal())
    job.catch_up()
    invalid_path, *_ = write_inbox_files(tmp_path, DEALS, range(8, 16), deal())
    pq.write_table(pq.read_table(invalid_path).drop_columns("click_id"), invalid_path)
    with pytest.raises(
        StreamingQueryException, match="viewfs:.*/8.parquet: click_id is missing"
    ):
        job.catch_up()
    assert values(job.read(), "leads") == [8]
