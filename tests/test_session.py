"""The shared work folder comes from the session's checkpoint folder."""

from __future__ import annotations

from labourlens.session import checkpoint_root, work_dir


def test_work_dirs_are_new_folders_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "jobs"), work_dir(spark, "jobs")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/labourlens/jobs-") and b.startswith(root.rstrip("/") + "/labourlens/jobs-")
