"""Named jobs that run the corpus operators on a source directory with production settings."""

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import array_of, is_in, record
from leadline.llm import chat, language, resampling, target_selection
from leadline.llm.archive_reader import read_index, read_records, resolve_revisits
from leadline.llm.archive_writer import write_packages
from leadline.llm.corpus import read_table
from leadline.llm.credentials import RULES, STRONG_RULES, scan_credentials
from leadline.llm.decontamination import find_contamination
from leadline.llm.filter_audit import audit_filters
from leadline.llm.near_duplicates import group_near_duplicates
from leadline.llm.packing import split_documents, pack_pieces
from leadline.llm.repetition import apply_quality_rules
from leadline.llm.sketches import SimilarityConfig
from leadline.llm.tokens import count_tokens
from leadline.llm.warc import sha1_base32
from leadline.operators.joins import KeySet
from leadline.session import new_scratch_folder

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def packed_documents(
    spark: SparkSession, source: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packing_layout(read_table(spark, source, "documents"), tokenizer)


def packing_layout(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Split and pack documents, replacing each piece's token ids with a checksum."""
    pieces = split_documents(docs, tokenizer, CONTEXT_TOKENS)
    with_checksums = pieces.selectExpr(
        "* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32"
    )
    return pack_pieces(with_checksums, CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, then read the packages back and summarize each page's record.

    Sizes and digests are computed from the payloads read back. A revisit record uses those of the
    response it refers to.
    """
    pages = read_table(spark, source, "pages")
    packages = write_packages(pages, output or new_scratch_folder(spark, "archives"))
    record_stats = read_records(read_index(packages)).selectExpr(
        "bigint(page_id) AS page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "bigint(length(payload)) AS payload_bytes",
        f"{sha1_base32('payload')} AS payload_digest",
    )
    return resolve_revisits(
        record_stats, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, then hash the turns and loss text parsed back from the result."""
    formatted = chat.format_conversations(chat.with_text_parts(turns))
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return formatted.selectExpr(
        "*",
        f"{chat.parse_turns('text')} AS turns",
        f"{chat.extract_loss_text('text', 'loss_spans')} AS learned",
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "bigint(size(attachments)) AS n_attachments",
        "attachment_tokens",
    )


def credential_findings(spark: SparkSession, source: str) -> DataFrame:
    """Count and hash each document's strong matches, and list all spans, including linked ones.

    A strong span covers the whole match, so the span of an assignment starts at its keyword.
    """
    strong_kinds = [rule.kind for rule in STRONG_RULES]
    span_fields = {
        "start": f"if({is_in('f.kind', strong_kinds)}, f.match_start, f.start)",
        "rule": f"array_position({array_of(rule.kind for rule in RULES)}, f.kind)",
        "kind": "f.kind",
        "end": "f.end",
    }

    def format_findings(findings: str) -> str:
        sorted_spans = f"sort_array(transform({findings}, f -> {record(span_fields)}))"
        span_strings = (
            f"transform({sorted_spans}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({span_strings}, ',')"

    strong_findings = f"filter(findings, f -> {is_in('f.kind', strong_kinds)})"
    return scan_credentials(_read_texts(spark, source)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({format_findings(strong_findings)}, 256) AS base_sha256",
        f"{format_findings('findings')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(
        _read_texts(spark, source), SimilarityConfig(shingle_words=4)
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on 75% of them and marking the rest ``held_out``."""
    docs = read_table(spark, source, "documents")
    profiles = language.fit_profiles(docs.filter(f"NOT ({_IS_HELD_OUT})"))
    return language.identify_language(docs, profiles).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    return count_tokens(_read_texts(spark, source), tokenizer).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def repetition_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return apply_quality_rules(_read_texts(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def quality_sample(
    spark: SparkSession, source: str, fraction: float | None = None
) -> DataFrame:
    """Return each document's weight and rank when resampling toward high-quality documents.

    A document is high quality if any label with its id has a ``quality`` of 1. ``fraction`` defaults
    to the proportion of such labels, counting duplicates and ignoring null qualities, or to 1 if no
    labels remain. Raises ``ValueError`` if that proportion is zero, as there is no target to fit.
    """
    docs = _read_texts(spark, source)
    labels = read_table(spark, source, "labels")
    high_quality_docs = KeySet(labels.filter("quality = 1").select("doc_id")).keep(docs)
    if fraction is None:
        fraction = labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()[0]
        if not fraction:
            raise ValueError("no document is labelled as of good quality")
    return resampling.resample(
        docs, resampling.fit_log_ratios(high_quality_docs, docs), fraction
    )


def target_sample(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank the 5% that are sampled."""
    docs = _read_texts(spark, source)
    model = target_selection.fit_importance(
        docs, read_table(spark, source, "benchmark")
    )
    sampled = target_selection.sample_by_importance(docs, model)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Report, per source, what each of the five filters removes at each step of every ordering."""
    return audit_filters(
        *(read_table(spark, source, name) for name in ("documents", "labels"))
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")
