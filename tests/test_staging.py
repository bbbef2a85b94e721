"""Arrival positions, missing tokens and CSV round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.plans import load
from feedgate.plans.warehouse import Warehouse
from feedgate.schema import FEED_LANDING_SCHEMA
from feedgate.sources.staging import MISSING_VALUE_TOKENS, number_rows, sort_spreading_ties, stage_fields, staged_feed
from tests.conftest import landing_frame


def test_positions_are_dense_and_follow_the_order(spark):
    df = spark.range(5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")
    ).repartition(13)
    numbered = number_rows(df, ["g", "k"], "pos").collect()
    brute = sorted((r["g"], r["k"]) for r in numbered)
    by_pos = sorted(numbered, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(1, 5001))
    assert [(r["g"], r["k"]) for r in by_pos] == brute


def test_positions_with_an_offset_and_copies(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (1,)], "k int")
    numbered = number_rows(df, ["k"], "pos", start=10).orderBy("pos").collect()
    assert [(r["pos"], r["k"]) for r in numbered] == [(11, 1), (12, 1), (13, 1), (14, 2)]


def test_a_large_group_of_identical_rows_is_spread_over_tasks(spark):
    df = spark.range(40000).select(F.lit(1).alias("k"), (F.col("id") % 2).alias("g")).repartition(4)
    # Keep adaptive execution from merging the small sorted ranges back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = sort_spreading_ties(df, ["k"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 40000
    numbered = number_rows(df, ["k"], "pos")
    assert numbered.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first() == (1, 40000, 40000)


def test_staged_feed_uses_arrival_order(spark):
    landing = landing_frame(
        spark,
        [("f_2.csv", 3, "d", "S", "P", "1"), ("f_1.csv", 5, "d", "S", "P", "1"), ("f_2.csv", 2, "d", "S", "P", "1"),
         ("f_1.csv", 2, "d", "S", "P", "1"), ("f_1.csv", 2, "d", "S", "P", "1")],
    )
    rows = staged_feed(landing).orderBy("source_row_id").collect()
    assert [(r["feed_file"], r["line_no"]) for r in rows] == [
        ("f_1.csv", 2), ("f_1.csv", 2), ("f_1.csv", 5), ("f_2.csv", 2), ("f_2.csv", 3)
    ]


def test_missing_tokens_exact_and_case_sensitive(spark):
    values = list(MISSING_VALUE_TOKENS) + [" ", "n.a.", "Null", " NA", "na", "x"]
    landing = landing_frame(spark, [("f_1.csv", i + 2, v, "S", "P", "1") for i, v in enumerate(values)])
    got = {r["line_no"]: r["date"] for r in stage_fields(landing).collect()}
    for i, v in enumerate(values):
        assert got[i + 2] == (None if v in MISSING_VALUE_TOKENS else v)


def test_stage_feed_refuses_an_empty_landing(spark, scratch_dir):
    with pytest.raises(ValueError):
        load.stage_feed(spark.createDataFrame([], FEED_LANDING_SCHEMA), Warehouse(scratch_dir))


def test_stage_feed_replaces_the_previous_staging(spark, scratch_dir):
    wh = Warehouse(scratch_dir)
    first = landing_frame(spark, [("f_1.csv", 2, "d", "S", "P", "1"), ("f_1.csv", 3, "d", "S", "P", "1")])
    second = landing_frame(spark, [("f_9.csv", 2, "d", "S", "P", "1")])
    assert load.stage_feed(first, wh).count() == 2
    staged = load.stage_feed(second, wh)
    assert [(r["feed_file"], r["source_row_id"]) for r in staged.collect()] == [("f_9.csv", 1)]
