"""Tests for JSON field validation. The edge-case strings and malformed lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from leadline import Tables
from leadline.sources import extracts
from leadline.sources.schemas import DEALS, SourceSchema
from tests.rows import deal, values

NAMES_SCHEMA = SourceSchema(
    "names", {"id": "bigint", "name": "string"}, required=("id",)
)


def test_written_records_are_parsed_only_once(spark, source, output, monkeypatch):
    texts = [None, "", "null", ' é,"click_id":\n\\', '"a' * 20_000]
    rows = [deal(-1, None, price=-10, source_id=text) for text in texts] + [deal()] * 2
    deals_df = Tables.open(spark, source(deals=rows)).deals
    extracts.write_extract(deals_df, output, "json")
    monkeypatch.setattr(extracts, "_record_shape", lambda _: "fits no parsed record")
    assert values(extracts.read_extract(spark, output, "json", DEALS)) == values(
        deals_df
    )


def test_accepts_reordered_fields_and_rejects_malformed_records(spark, tmp_path):
    def load_json_line(file_id, line):
        path = tmp_path / f"{file_id}.json"
        path.write_text(line)
        return values(extracts.read_extract(spark, str(path), "json", NAMES_SCHEMA))

    assert load_json_line(0, '{"name": "a", "id": 1}') == [(1, "a")]
    malformed = [
        "1",
        '1,"name":2',
        '1,"name":"a","b":"c"',
        '01,"name":"a"',
        r'1,"name":"\x"',
    ]
    for file_id, fragment in enumerate(malformed, 1):
        with pytest.raises((PySparkException, Py4JJavaError)):
            load_json_line(file_id, f'{{"id":{fragment}}}')
