"""Test that jobs write intermediate results to shared storage and restore the caller's session config."""

from threading import Event
from types import SimpleNamespace

import pytest

from fiscalake.scratch import materialize, create_scratch_dir
from fiscalake.session import TUNING, defaults, run_concurrently
from fiscalake.sinks.table import Table


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "t").inputFiles()
    assert files and all(
        checkpoint_dir.removeprefix("file:").lstrip("/") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "t")


def test_tuning_defaults_respect_caller_overrides_and_are_reverted(spark, tmp_path):
    overridden_key, *unset_keys = TUNING
    try:
        spark.conf.set(overridden_key, "false")
        for name in unset_keys:
            spark.conf.unset(name)
        with defaults(spark, TUNING):
            assert {name: spark.conf.get(name) for name in TUNING} == TUNING | {
                overridden_key: "false"
            }
        Table(spark, tmp_path / "t").replace(spark.range(1))
        assert {name: spark.conf.get(name, None) for name in TUNING} == dict.fromkeys(
            unset_keys
        ) | {overridden_key: "false"}
    finally:
        for name, value in TUNING.items():
            spark.conf.set(name, value)


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    failed, finished = Event(), Event()

    def failing_job():
        failed.set()
        raise OSError("disk on fire")

    with pytest.raises(OSError, match="disk on fire"):
        run_concurrently(
            spark,
            [
                failing_job,
                lambda: failed.wait(60) and spark.range(1).count() and finished.set(),
            ],
        )
    assert finished.is_set()
