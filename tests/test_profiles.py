"""Profiles: interpolated quartiles, column types and the approximate variants' error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.operators import profile
from feedgate.plans import jobs
from feedgate.schema import FEED_COLUMNS


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v), None) for v in (4, 1, 3, 2)], "price double, discount double")
    rows = {r["column_name"]: r for r in profile.profile_numeric_summary(df, ["price", "discount"]).collect()}
    assert (rows["price"]["p25"], rows["price"]["p50"], rows["price"]["p75"]) == (1.75, 2.5, 3.25)
    assert rows["discount"]["count"] == 0 and rows["discount"]["mean"] is None


def test_group_sizes_of_no_dates(spark):
    df = spark.createDataFrame([(None,)], "date string")
    row = profile.profile_group_sizes(df).first()
    assert row["count"] == 0 and row["mean"] is None and row["p50"] is None


def test_column_types(spark):
    values = {"date": ["1", "-2", None], "store_id": ["1.5", "2", "3e4"], "product_id": ["1", " 2"],
              "category": [None, None], "region": ["9223372036854775808", "1"]}
    rows = []
    for i in range(3):
        rows.append(tuple((values.get(c, ["x"])[i] if i < len(values.get(c, ["x"])) else None) for c in FEED_COLUMNS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))
    got = dict(profile.profile_column_types(df).collect())
    assert got["date"] == "bigint" and got["store_id"] == "double" and got["product_id"] == "string"
    assert got["category"] == "double" and got["region"] == "double" and got["seasonality"] == "string"


def test_approximate_cardinality_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    src, feed = jobs.source(spark, base), jobs.feed_fields(spark, base)
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_profile_cardinality(spark, base).collect()}
    assert len(approx) == 8
    for name, df in (("source_panel", src), ("feed_landing", feed)):
        key_complete = F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        exact = df.agg(
            F.count_distinct("store_id"), F.count_distinct("product_id"), F.count_distinct("date"),
            F.count_distinct(F.when(key_complete, F.struct("date", "store_id", "product_id"))),
        ).first()
        for col, want in zip(("store_id", "product_id", "date", "business key"), exact):
            assert abs(approx[(name, col)] - want) <= 0.05 * want, (name, col)


def test_approximate_quartiles_within_one_percent_of_rank(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    src = jobs.source(spark, base)
    for r in jobs.approx_numeric_quantiles(spark, base).collect():
        col = F.col(r["column_name"])
        n = src.where(col.isNotNull()).count()
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            below = src.where(col < v).count()
            at_or_below = src.where(col <= v).count()
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (r["column_name"], q)


def _brute_resends(rows):
    files = {}
    for f, when, content in rows:
        entry = files.setdefault(f, [when, []])
        entry[1].append(content)
    out = set()
    for f, (fw, lines) in files.items():
        for o, (ow, olines) in files.items():
            if o != f and (ow < fw or (ow == fw and o < f)) and set(lines) <= set(olines):
                out.add((f, o, len(lines)))
    return out


def test_quartiles_over_many_tasks_match_the_built_in(spark):
    df = spark.range(4001).select(
        F.when(F.col("id") % 7 > 0, F.col("id") * 31 % 1009).alias("price"), F.lit(5).alias("discount"), F.lit(None).cast("int").alias("units_sold")
    )
    columns = ["price", "discount", "units_sold"]
    got = {r["column_name"]: r["_q"] for r in profile.exact_quartiles(df, columns).collect()}
    want = df.agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(c) for c in columns]).first()
    assert got["price"] == pytest.approx(want["price"]) and got["discount"] == want["discount"] and got["units_sold"] is None
