"""Tests for session defaults, scratch directories and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from orderlens import session

SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_defaults_apply_without_overriding_user_config(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(SKEW_SETTING, "false")
    assert session.apply_defaults(default_session).conf.get(SKEW_SETTING) == "true"
    assert session.apply_defaults(configured_session).conf.get(SKEW_SETTING) == "false"


def test_defaults_exclude_hash_join_settings(spark):
    conf = session.apply_defaults(spark.newSession()).conf
    assert not any(conf.get(key, None) for key in session.HASH_JOIN_SETTINGS)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []

    def count_rows(size: int) -> None:
        if size < 0:
            raise ValueError("negative size")
        counts.append(spark.range(size).count())

    with pytest.raises(ValueError, match="negative size"):
        session.map_concurrently(spark, count_rows, [-1, 2, 3])
    assert sorted(counts) == [2, 3]
