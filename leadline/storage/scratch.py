"""Materialize a job's intermediate tables in the checkpoint directory shared by all executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadline.session import get_checkpoint_dir
from leadline.storage.files import HadoopFolder

MaterializeFn = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame as Parquet; delete its tables on exit.

    Like a checkpoint, a scratch table survives executor loss. Spark also knows its size, so it
    reads a small one with few tasks, and can apply column pruning.
    """
    folder = HadoopFolder(spark, get_checkpoint_dir(spark))

    def materialize(df: DataFrame) -> DataFrame:
        path = folder.resolve(folder.new_subfolder("table"))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        folder.remove_new_subfolders()
