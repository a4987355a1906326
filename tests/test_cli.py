"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from churnwise.__main__ import available_jobs, main


def test_lists_every_job_with_a_description(capsys):
    jobs = available_jobs()
    assert {"account_features", "train_and_evaluate", "verify_checksums", "streaming_first_churn"} <= set(jobs)
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "account_features" in out and "Flagship" in out


def test_runs_a_job_into_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/overview"
    assert main(["table_overview", small_dir, out]) == 0
    rows = {r["table"]: r for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"}
    assert rows["accounts"]["columns"] == 10
