import json
import re
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from leadline import Tables
from leadline.settings import StorageLayout
from leadline.sources import extracts, queries, validation
from leadline.sources.changes import CurrentDeals, deduplicate_deals
from leadline.sources.schemas import (
    AD_SPEND,
    DEAL_UPDATES,
    DEALS,
    FACT_TABLES,
    SchemaError,
)
from tests.comparison import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.rows import account, day, deal, update, values, visit


def test_conform_rejects_wrong_type_and_drops_extra_columns(spark, source):
    deals_df = Tables.open(spark, source()).deals
    assert DEALS.conform(deals_df.selectExpr("1 AS extra", "*")).columns == list(
        DEALS.columns
    )
    with pytest.raises(SchemaError, match="source_id is bigint, expected string"):
        DEALS.conform(deals_df.selectExpr("* EXCEPT (source_id)", "1L AS source_id"))


def test_accepted_and_quarantined_rows_reconcile_with_input(
    spark, source, awkward, output
):
    queries.source_validation(
        spark, source(deals=[deal(tenant="earlier run")]), output=output
    )
    queries.source_validation(spark, awkward, output=output)
    for schema in FACT_TABLES:
        accepted_rows = validation.read_accepted(spark, output, schema).collect()
        quarantine_df = validation.read_quarantine(spark, output, schema).drop(
            "broken_rules"
        )
        input_rows = Tables.open(spark, awkward)[schema].collect()
        assert Counter(accepted_rows + quarantine_df.collect()) == Counter(input_rows)
        assert len(accepted_rows) == len(set(accepted_rows)) > 0


def test_quarantined_row_lists_all_violated_rules(spark, source, output):
    invalid = deal(1, None, status=5, price=-1)
    conflicting = [deal(2, source_id="x"), deal(2, click_id="x")]
    queries.source_validation(
        spark, source(deals=[invalid, invalid, *conflicting]), output=output
    )
    violations = ["attended_unbooked", "missing_date", "negative_amount"]
    quarantine_df = validation.read_quarantine(spark, output, DEALS)
    assert values(quarantine_df, "deal_id", "sort_array(broken_rules)") == [
        (1, violations),
        (1, [*violations, "repeated_row"]),
        (2, ["conflicting_id"]),
        (2, ["conflicting_id"]),
    ]


@pytest.mark.parametrize("file_format", extracts.FORMATS)
def test_extract_round_trip_is_lossless(spark, source, output, file_format):
    # Synthetic edge-case strings that are easily corrupted by serialization.
    texts = [None, "", " ", "null", "\\N", '"', '""', "a,b", "#x"]
    texts += ["\r\n", "\n\r", "\r", "\\", '\\"']
    texts += [" é\t", "🦷", "\x00", "\ufeff", "007", "1e5", "x" * 5000]
    rows = [
        deal(1, "03-08 02:30:00.000001", click_id=t, deal_origin_name=t) for t in texts
    ]
    rows.append(deal(2**63 - 1, None, price=Decimal("-9999999999999999.99")))
    deals_df = Tables.open(spark, source(deals=rows)).deals
    extracts.write_extract(deals_df, output, file_format)
    loaded_df = extracts.read_extract(spark, output, file_format, DEALS)
    assert_same_rows(loaded_df.collect(), deals_df.collect())


# Synthetic, intentionally malformed records.
HEADER = ",".join(AD_SPEND.columns)
VALID_ROW = dict.fromkeys(AD_SPEND.columns) | {"tenant": "t"}
FUSED_KEYS = '"ad_campaign_name: VOID, ad_name"'
MALFORMED_INPUTS = [
    ("csv", f"{HEADER}\nt,a,1,n,c,yesterday,1.00,2\n"),
    ("csv", f"{HEADER}\nt,a,1\n"),
    ("csv", f"{HEADER.replace('tenant', 'clinic')}\nt,a,1,n,c,2026-07-01,1.00,2\n"),
    ("json", '{"tenant": "t", "started_messages": "many"}\n'),
    ("json", '{"source_id": "a"}\n'),
    ("json", json.dumps(VALID_ROW).replace("source_id", "source")),
    ("json", json.dumps(VALID_ROW).replace('"ad_name": null, ', "")),
    ("json", json.dumps(VALID_ROW)[:-1]),
    ("json", json.dumps(VALID_ROW)[:-1] + ', "tenant": "t"}'),
    (
        "json",
        json.dumps(VALID_ROW).replace(
            '"ad_name": null, "ad_campaign_name"', FUSED_KEYS
        ),
    ),
    ("json", json.dumps([VALID_ROW])),
    ("json", "null"),
    *(
        ("json", json.dumps(VALID_ROW | invalid_field))
        for invalid_field in (
            {"extra": 1},
            {"tenant": None},
            {"source_id": 1.2e17},
            {"source_id": {"x": 1}},
            {"total_spent": "1.00"},
            {"started_messages": 1.5},
            {"started_messages": True},
            {"started_messages": [1]},
        )
    ),
]


@pytest.mark.parametrize(("file_format", "text"), MALFORMED_INPUTS)
def test_malformed_record_fails_load(spark, tmp_path, file_format, text):
    (tmp_path / "extract").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        extracts.read_extract(spark, str(tmp_path), file_format, AD_SPEND).collect()


def test_json_is_parsed_once_for_validation_and_once_for_loading(spark, tmp_path):
    # Synthetic records with the fields in reverse order, covering each JSON number notation.
    template = dict.fromkeys(reversed(DEAL_UPDATES.columns)) | {
        "tenant": "",
        "deal_id": 1,
    }
    record = json.dumps(
        template | {"update_id": 1, "updated_at": "2026-07-01", "deleted": False}
    )
    prices = ["null", "-3", "0.005", "1.5", "1.5", "2e2"]
    lines = [
        record.replace('"total_price": null', f'"total_price" : {p}') for p in prices
    ]
    (tmp_path / "extract").write_text("\n \n".join(lines))
    loaded_df = extracts.read_extract(spark, str(tmp_path), "json", DEAL_UPDATES)
    assert values(loaded_df, "double(total_price)") == [None, -3, 0.01, 1.5, 1.5, 200]
    plan = loaded_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("from_json|parseJson|jsonObjectKeys", plan)) == 2
    assert "variant_get" not in plan


def test_merge_is_idempotent_and_handles_out_of_order_batches(spark, source, output):
    tables = Tables.open(
        spark,
        source(
            deals=[
                deal(1, price=1),
                deal(2, price=2),
                deal(3, price=9),
                deal(3, sold="07-02", price=3),
            ],
            deal_updates=[
                update(1, deal(1, price=10), "07-27", deleted=True),
                update(2, deal(1, price=11), "07-26"),
                update(3, deal(2, price=20), deleted=True),
                update(4, deal(2, price=None)),
                update(5, deal(5, price=50), deleted=True),
                update(6, deal(6, price=60)),
            ],
        ),
    )
    current_deals = CurrentDeals(spark, output)
    current_deals.load(tables.deals)
    for update_ids in ("1, 4, 5", "2, 3, 6", "2, 3, 6"):
        current_deals.merge(tables.deal_updates.filter(f"update_id IN ({update_ids})"))
    current_deals.load(tables.deals)
    assert values(current_deals.read(), "deal_id", "total_price") == [
        (2, None),
        (3, 3),
        (6, 60),
    ]


def test_merging_single_update_reads_one_data_file(spark, source, output, files_read):
    updates = [update(1, deal(42, price=5))]
    tables = Tables.open(
        spark, source(deals=map(deal, range(200)), deal_updates=updates)
    )
    current_deals = CurrentDeals(spark, output, StorageLayout(ids_per_range=10))
    current_deals.load(tables.deals)
    current_deals.merge(tables.deal_updates)
    assert len(files_read) == 1
    assert values(current_deals.read(), "total_price") == [None] * 199 + [5]
    assert len(files_read) == 21
    with pytest.raises(ValueError, match="layout"):
        CurrentDeals(spark, output).merge(tables.deal_updates)


def test_single_update_reads_under_10_percent_of_deals_by_default(
    spark, sample, output, shares_read
):
    deals_df = Tables.open(spark, sample).deals
    current_deals = CurrentDeals(spark, output)
    cdc_columns = [
        "1L AS update_id",
        "TIMESTAMP_NTZ'2026-07-25' AS updated_at",
        "false AS deleted",
    ]
    current_deals.load(deals_df)
    current_deals.merge(deals_df.selectExpr(*cdc_columns, "*"))
    shares_read.clear()
    current_deals.merge(
        deals_df.selectExpr(*cdc_columns, "*")
        .sort("click_id", ascending=False)
        .limit(1)
    )
    assert 0 < shares_read["current_deals"] < 0.1


def test_deduplication_shuffles_only_duplicate_deals(spark, output):
    spark.range(200_100).selectExpr(
        "nullif(id % 200000, 0) AS deal_id",
        "'main' AS tenant",
        "md5(string(id)) AS click_id",
        "if(id >= 200000, DATE'2026-07-02', NULL) AS converted_at",
        "DATE'2026-07-01' AS customer_appointment_date",
    ).write.parquet(output)
    deduplicated_df = deduplicate_deals(spark.read.parquet(output))
    totals_df = deduplicated_df.selectExpr("count(click_id)", "count(converted_at)")
    assert values(totals_df) == [(200_000, 100)]
    assert 0 < count_shuffled_rows(totals_df, "deal_id") < 10_000
