"""Restartable validation runs and incremental staging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from feedgate.sources import incremental
from feedgate.sources.staging import staged_feed
from tests.conftest import landing_frame

SOURCE = [("2024-01-01", "S1", "P1"), ("2024-01-02", "S1", "P1")]


def _landing(spark):
    rows = []
    for f in range(1, 5):
        for line in range(2, 6):
            rows.append((f"f_{f}.csv", line, f"2024-01-0{line - 1}", "S1" if line != 3 else "S7", "P1", "1"))
    rows.append(("f_3.csv", 4, "2024-01-03", "S1", "P1", "1"))  # a line landed twice
    return landing_frame(spark, rows)


def test_incremental_staging_matches_one_staging(spark, scratch_dir):
    landing = _landing(spark)
    assert incremental.stage_new_files(landing, scratch_dir, max_files=1) == 1
    assert incremental.read_staged(spark, scratch_dir).select("feed_file").distinct().count() == 1
    assert incremental.stage_new_files(landing, scratch_dir, max_files=2) == 2
    done = incremental.incremental_stage_files(landing, scratch_dir, files_per_run=1)
    want = sorted(tuple(r) for r in staged_feed(landing).collect())
    assert sorted(tuple(r) for r in done.collect()) == want
    assert incremental.stage_new_files(landing, scratch_dir) == 0


def test_uncommitted_increment_is_invisible_and_redone(spark, scratch_dir):
    landing = _landing(spark)
    # A run that wrote its rows but stopped before its commit record.
    staged_feed(landing.where(F.col("feed_file") == "f_1.csv")).write.parquet(f"{scratch_dir}/data/orphan")
    assert incremental.read_staged(spark, scratch_dir).count() == 0
    done = incremental.incremental_stage_files(landing, scratch_dir, files_per_run=3)
    assert done.count() == 17
    assert sorted(r["source_row_id"] for r in done.collect()) == list(range(1, 18))


def test_resent_file_under_new_name_is_a_new_file(spark, scratch_dir):
    landing = _landing(spark)
    incremental.incremental_stage_files(landing, scratch_dir)
    resend = landing.where(F.col("feed_file") == "f_1.csv").withColumn("feed_file", F.lit("f_9_resend.csv"))
    done = incremental.incremental_stage_files(landing.unionByName(resend), scratch_dir)
    assert done.count() == 21
    assert done.where(F.col("feed_file") == "f_9_resend.csv").agg(F.min("source_row_id")).first()[0] == 18
