"""Tests for scratch table storage and shuffle partition sizing."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom import scratch
from orderloom.session import size_shuffles


def session_without_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf={})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    root = spark.conf.get(scratch.CHECKPOINT_SETTING)
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(file.startswith(f"file://{root}/") for file in files)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        scratch.shared_root(session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(session_without_checkpoint_dir("yarn"))


def test_shuffle_partitions_scale_with_input_unless_already_configured(spark, tmp_path):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = spark.newSession()
    (tmp_path / "export.csv").write_text("x" * 5000)

    def configure_partitions(bytes_per_partition):
        size_shuffles(session, str(tmp_path), bytes_per_partition)
        return session.conf.get(config_key, None)

    assert [configure_partitions(size) for size in (5000, 100, 10)] == [
        None,
        "50",
        "50",
    ]
