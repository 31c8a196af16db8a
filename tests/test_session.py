"""Scratch space comes from the session's checkpoint folder, one new folder per run."""

from __future__ import annotations

import os

from switchboard.session import RECOMMENDED_CONF, run_folder, shared_folder


def test_shared_folder_is_the_checkpoint_folder(spark):
    folder = shared_folder(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert folder == configured


def test_each_run_gets_its_own_folder(spark):
    first, second = run_folder(spark, "audit"), run_folder(spark, "audit")
    assert first != second
    assert os.path.basename(first).startswith("audit-")
    assert os.path.dirname(first) == os.path.dirname(second)


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
