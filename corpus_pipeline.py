"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. Each stage's output is written as Parquet to shared storage and read back, so executor loss
never triggers recomputation of an earlier stage.

All stages process texts without truncation, accept nulls in any column and return empty output for
empty input. Extra columns pass through unchanged regardless of name, until packing drops them.
Duplicate rows are treated identically, except that deduplication keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from leadline.llm.corpus import read_table
from leadline.llm.credentials import redact_credentials
from leadline.llm.decontamination import drop_contaminated
from leadline.llm.language import (
    calibrate_profiles,
    filter_known_languages,
    fit_profiles,
)
from leadline.llm.near_duplicates import drop_near_duplicates
from leadline.llm.packing import assemble_sequences, split_documents, pack_pieces
from leadline.llm.queries import CONTEXT_TOKENS, TOKENIZER, packing_layout
from leadline.session import new_scratch_folder
from leadline.storage.files import HadoopFolder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in the corpus."""
    return filter_known_languages(docs, calibrate_profiles(fit_profiles(docs), docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each group of exact duplicates, near duplicates or repeated rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or any of its word 10-grams. Keep null texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    return redact_credentials(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the sequence packing layout, with one row per piece of each input row."""
    return packing_layout(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return the token ids, with one row per sequence."""
    pieces = split_documents(docs, TOKENIZER, CONTEXT_TOKENS)
    return assemble_sequences(pack_pieces(pieces, CONTEXT_TOKENS))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, sequences: bool = False
) -> DataFrame:
    """Run all stages on the source documents, writing each to its own folder under ``output``.

    Folders are committed atomically, so an interrupted run resumes after its last completed stage.
    Raises ``ValueError`` if ``output`` was created from a different source. With ``sequences``, the
    last stage writes and returns token ids, one row per training sequence, instead of the layout.
    """
    folder = HadoopFolder(spark, output or new_scratch_folder(spark, "corpus"))
    source = HadoopFolder(spark, sf_dir).path
    if not folder.exists("source.txt"):
        folder.create_text("source.txt", source)
    if (recorded_source := folder.read_text("source.txt")) != source:
        raise ValueError(f"{folder.path} was started from {recorded_source}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in (
        [*STAGES[:-1], ("sequences", pack_tokens)] if sequences else STAGES
    ):
        if not folder.exists(name):
            with folder.creating(name) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(folder.resolve(name))
    return docs
