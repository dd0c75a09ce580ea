from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from leadline.llm.corpus import read_table
from leadline.llm.credentials import scan_credentials
from tests.llm.corpora import collect_multiset, documents, edge_case_rows, stored
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_near_duplicates import reference_near_duplicates
from tests.llm.test_packing import count_sequences, reference_pieces


def has_secret(text):
    return any(
        not text[start:end].isdigit() for _, start, end in find_strong_spans(text)
    )


def test_each_stage_consumes_previous_stage_output(spark, sample, output):
    packed_rows = corpus_pipeline.run(spark, sample, output).collect()
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = read_table(spark, sample, "documents")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    filtered, deduplicated, decontaminated, redacted = (
        sorted(collect_multiset(df, "doc_id", "text").elements()) for df in stage_dfs
    )

    assert len(filtered) >= 0.99 * input_df.count()
    assert deduplicated == [
        row
        for row, result in zip(filtered, reference_near_duplicates(filtered))
        if result[-1]
    ]
    contamination = reference_contamination(
        deduplicated, stored(sample, "benchmark", "item_id", "text")
    )
    assert decontaminated == [
        row for row, result in zip(deduplicated, contamination) if not result[2]
    ]
    assert len(filtered) > len(deduplicated) > len(decontaminated)
    linked_docs = scan_credentials(stage_dfs[2]).filter(
        "exists(findings, f -> size(f.linked_with) > 0)"
    )
    linked_docs = collect_multiset(linked_docs, "doc_id", "text")
    for before, after in zip(decontaminated, redacted, strict=True):
        assert (before != after) == (has_secret(before[1]) or before in linked_docs)
        assert not has_secret(after[1])
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    assert Counter(row[:4] for row in packed_rows) == Counter(
        p[:4] for p in reference_pieces(redacted, 2048)
    )
    count_sequences(packed_rows, 2048)

    files_before = set(Path(output).glob("*/*"))
    sequences = corpus_pipeline.run(spark, sample, output, sequences=True).collect()
    assert {
        file.parent.name for file in set(Path(output).glob("*/*")) ^ files_before
    } == {"sequences"}
    assert sum(len(row.token_ids) for row in sequences) == 4 * sum(
        row.length for row in packed_rows
    )


def test_failed_run_on_empty_input_resumes_from_incomplete_stage(
    spark, sample, output, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, source):
        return spark.range(1).selectExpr("string(raise_error('stopped')) AS text")

    for name in ("documents", "benchmark"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    *cleaning_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*cleaning_stages, ("packing", failing_stage)]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((n, failing_stage) for n, _ in cleaning_stages), packing_stage],
    )
    assert corpus_pipeline.run(spark, str(tmp_path), output).isEmpty()
    with pytest.raises(ValueError, match="was started from"):
        corpus_pipeline.run(spark, sample, output)


def test_packing_handles_edge_case_rows(spark, sample):
    packed_rows = corpus_pipeline.pack(
        spark, documents(spark, edge_case_rows()), sample
    ).collect()
    assert Counter(row[:4] for row in packed_rows) == Counter(
        p[:4] for p in reference_pieces(edge_case_rows(), 2048)
    )
    count_sequences(packed_rows, 2048)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 12),
        ("near_dedup", 14),
        ("decontamination", 17),
        ("secret_scan", 17),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    for rows, expected_count in ((edge_case_rows(), rows_left), ([], 0)):
        docs = documents(spark, rows).selectExpr(
            "*",
            "string(doc_id) AS lang",
            "string(NULL) AS source",
            "bigint(NULL) AS n_chars",
        )
        result_df = stage(spark, docs, sample)
        assert (result_df.dtypes, len(result_df.collect())) == (
            docs.dtypes,
            expected_count,
        )
