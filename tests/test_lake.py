"""Tests for source mirroring and the incremental jobs that read only changed data."""

from pathlib import Path

import pytest

from leadline import Tables
from leadline.ads.incremental import IncrementalSeriesStore
from leadline.ads.reports import dataset_ads, snapshot_summaries
from leadline.ads.series import AdData
from leadline.plans.refresh import refresh
from leadline.settings import DEFAULTS
from leadline.sources.schemas import (
    AD_ACCOUNTS,
    AD_SPEND,
    APPOINTMENTS,
    DEAL_UPDATES,
    DEALS,
)
from leadline.storage.store import TableStore
from tests.rows import account, day, deal, spend, update, values, visit, write_table

AD_TABLES = [AD_SPEND, DEALS, AD_ACCOUNTS]


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def build(spark, output, monkeypatch):
    """Return a function that lazily builds the report documents a refresh would publish."""

    def build_report(source_dir, report):
        def fake_publish(_spark, _folder, builders, partial):
            return builders[report]()

        monkeypatch.setattr("leadline.plans.refresh.publish", fake_publish)
        return refresh(
            spark, Tables.open(spark, source_dir), output, DEFAULTS, [report]
        )

    return build_report


def corrupt_files(directory, pattern):
    """Overwrite matching files with invalid bytes so that any job that reads them fails."""
    files = list(Path(directory).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def test_advance_detects_files_overwritten_in_place(spark, source, output):
    def advance():
        return series.advance(
            AdData.open(spark, source_dir, DEFAULTS), with_updates=True
        )

    source_dir = source(ad_spend=[spend()], deals=[deal(1, "06-01")])
    series = IncrementalSeriesStore(spark, output)
    assert advance() == advance() == []
    assert TableStore(spark, output).version == 1
    overwrites = [
        (AD_ACCOUNTS, account(), ["07-01"]),
        (DEAL_UPDATES, update(1, deal(1, "06-02", source_id="a")), ["06-02"]),
        (AD_SPEND, spend(on="07-02"), ["07-01", "07-02"]),
    ]
    for schema, row, changed_days in overwrites:
        write_table(Path(source_dir, f"{schema.name}.parquet"), schema, [row])
        assert advance() == list(map(day, changed_days))
    assert values(series.read(), "day") == [day("06-02"), day("07-02")]
