"""The command line runs a packaged job over a table folder and writes Parquet."""

import sys

from tripwise import __main__ as cli


def test_cli_lists_jobs_with_descriptions(capsys, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["tripwise", "--list"])
    cli.main()
    out = capsys.readouterr().out
    assert "personalize_searches_minimum" in out and "last viewed" in out


def test_cli_writes_a_job_result(spark, sf001, tmp_path, monkeypatch):
    target = str(tmp_path / "out")
    monkeypatch.setattr(sys, "argv", ["tripwise", "classify_trip_type", sf001, target])
    cli.main()
    written = spark.read.parquet(target)
    assert written.columns == ["request_id", "guests", "trip_type"]
    assert written.count() == spark.read.parquet(f"{sf001}/searches.parquet").select("request_id").distinct().count()
