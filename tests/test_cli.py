"""The command-line runner."""

from tillroll import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "delivered_spend_stats" in names and "stream_ingest_orders" in names and len(names) > 100


def test_runs_a_job(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["delivered_volume_by_customer", sf_tiny, out]) == 0
    assert spark.read.parquet(out).count() > 0
