"""Session settings and the shared folder."""

from tillroll.session import DEFAULT_CONF, fresh_dir, shared_dir


def test_settings_applied(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert shared_dir(spark) == root
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/runs/job-") and second.startswith(root + "/runs/job-")
