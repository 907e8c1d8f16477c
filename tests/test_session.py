"""Workspace resolution and scale settings."""

from __future__ import annotations

from seclake.session import checkpoint_root, dataset_tag, scale_settings, workspace


def test_workspace_is_under_the_checkpoint_folder_and_stable(spark):
    root = checkpoint_root(spark)
    a = workspace(spark, "/data/landed/sf1", "ingest")
    assert a.startswith(root + "/seclake/") and a.endswith("/ingest")
    assert a == workspace(spark, "/data/landed/sf1/", "ingest")
    assert dataset_tag("/a/x") != dataset_tag("/b/x")


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**2, 8)
    big = scale_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
