"""Tests for session config isolation, concurrent jobs and the shared scratch directory."""

import time
from types import SimpleNamespace

import pytest

from shelfline.operators.skew import HOT_KEY_ROWS_SETTING
from shelfline.session import fixed_partitioning, rebind_to_session, run_concurrently
from shelfline.workspace import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_dir


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    assert first != second
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in first


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_fixed_partitioning_scales_with_row_count_without_changing_caller_conf(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), fixed_partitioning(spark.range(3), 10**10) as df:
        assert int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= 1_000
        assert spark.conf.getAll == original_conf
        raise OSError
    assert spark.conf.getAll == original_conf


def test_fixed_partitioning_inherits_conf_and_result_rebinds_to_caller_session(
    spark, hot_keys
):
    with fixed_partitioning(spark.range(3), 3) as df:
        assert df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING) == "2"
        result = rebind_to_session(spark, df.filter("id > 0"))
    assert df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None) is None
    assert result.sparkSession is spark and result.count() == 2


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_job)
    assert completed == ["slow"]
