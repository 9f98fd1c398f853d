"""Session helpers: the shared work folder comes from the session's checkpoint setting."""

from strata.session import checkpoint_root, work_dir


def test_work_dirs_are_new_folders_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/strata/job-") and b.startswith(root.rstrip("/"))


def test_session_pins_the_settings_jobs_rely_on(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
