"""Replay historical data through a streaming job, to backfill or test it."""

import math

from pyspark.sql import DataFrame, SparkSession

from leadline.session import run_concurrently, new_scratch_folder
from leadline.settings import Settings
from leadline.sources.schemas import SourceSchema
from leadline.sources.tables import Tables
from leadline.storage.files import HadoopFolder
from leadline.streaming.runtime import StreamJob


def replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: str,
    settings: Settings,
    folder: str | None = None,
    batches: int = 3,
    instalment: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Replay a job's source tables in roughly ``batches`` micro-batches and return its result.

    Rows are copied unchanged to ``<folder>/inbox``, where live files can be added later. Tables
    that were already copied are skipped, so an interrupted replay can be resumed.
    ``instalment`` selects a hash bucket of the rows: ``(2, 3)`` replays the second of three.
    """
    folder = folder or new_scratch_folder(spark, "stream")
    tables = Tables.open(spark, source, settings)
    inbox = HadoopFolder(spark, f"{folder}/inbox")
    bucket, num_buckets = instalment
    subfolder = f"history-{bucket}-of-{num_buckets}"

    def copy_to_inbox(table: SourceSchema) -> None:
        if inbox.exists(f"{table.name}/{subfolder}"):
            return
        df = tables[table]
        if num_buckets > 1:
            bucket_expr = f"pmod(hash({', '.join(table.columns)}), {num_buckets}) + 1"
            df = df.filter(f"{bucket_expr} = {bucket}")
        partition_expr = f"monotonically_increasing_id() % {batches} AS part"
        with inbox.creating(f"{table.name}/{subfolder}") as staging_path:
            df.selectExpr("*", partition_expr).write.partitionBy("part").parquet(
                staging_path
            )

    run_concurrently(spark, copy_to_inbox, job_class.streamed)
    max_file_count = max(
        len(inbox.glob(f"{table.name}/{subfolder}/*/*.parquet"))
        for table in job_class.streamed
    )
    files_per_batch = max(math.ceil(max_file_count / batches), 1)
    job = job_class(spark, inbox.path, folder, settings, tables, files_per_batch)
    job.catch_up()
    return job.read()
