"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# None of these settings affect results; every job also runs in an externally created session.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("leadline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that all executors can access."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive execution cannot size by input bytes.

    Uses the session setting. If that is unset in local mode, uses one partition per core.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured is None and _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured or spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently[T](
    spark: SparkSession, job: Callable[[T], object], items: Iterable[T]
) -> None:
    """Run one Spark job per item concurrently, raising the first failure after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    for future in futures:
        future.result()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. A single machine may leave that open."""
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="leadline-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
