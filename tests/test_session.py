from pathlib import Path
from types import SimpleNamespace

import pytest

from leadline.session import (
    checkpoint,
    run_concurrently,
    new_scratch_folder,
    get_shuffle_partitions,
)


def make_stub_session(master, **conf):
    """Return a minimal SparkSession stub with no checkpoint directory set."""

    def get(key, default="200"):
        return conf.get(key, default)

    context = SimpleNamespace(
        master=master, defaultParallelism=4, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=get))


def test_checkpoints_and_scratch_folders_use_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    first, second = (Path(new_scratch_folder(spark, "work")) for _ in range(2))
    assert first != second and first.parent == checkpoint_dir


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_stub_session("yarn"), "work")


def test_shuffle_partitions_follow_session_conf_unless_unset_in_local_mode():
    assert (
        get_shuffle_partitions(
            make_stub_session("local[4]", **{"spark.sql.shuffle.partitions": "64"})
        )
        == 64
    )
    assert get_shuffle_partitions(make_stub_session("local[4]")) == 4
    assert get_shuffle_partitions(make_stub_session("yarn")) == 200


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 2, 3])
    assert sorted(results) == [2, 3]
