"""The command line lists jobs and runs one into a new output folder."""

from __future__ import annotations

from feedgate.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "reconciliation_report" in listed and "classify_feed" in listed and len(listed) == len(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/report"
    assert main(["reconciliation_report", f"{data_dir}/sf0.001", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["unreconciled_rows"] == 0 and row["total_received"] > 0
