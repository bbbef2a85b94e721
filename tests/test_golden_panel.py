"""The published figures of the standard test feed, rebuilt on a 731 x 5 x 20 panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.operators import classify, inject, model, reconcile
from feedgate.schema import SOURCE_PANEL_SCHEMA


@pytest.fixture(scope="module")
def panel(spark):
    k = F.col("id")
    cols = {
        "date": F.date_format(F.date_add(F.lit("2022-01-01").cast("date"), (k / 100).cast("int")), "yyyy-MM-dd"),
        "store_id": F.concat(F.lit("S"), F.lpad(((k % 100) / 20).cast("int") + 1, 3, "0")),
        "product_id": F.concat(F.lit("P"), F.lpad((k % 20 + 1).cast("string"), 4, "0")),
        "inventory_level": (F.lit(50) + k % 451),
    }
    out = spark.range(73100).select(
        *[(cols[f.name] if f.name in cols else F.lit(1)).cast(f.dataType).alias(f.name) for f in SOURCE_PANEL_SCHEMA.fields]
    )
    return out


@pytest.fixture(scope="module")
def feed(panel):
    """The seeded feed, staged: its fields as text, with its row numbers."""
    defective = inject.make_defective_feed(panel)
    return defective.select("source_row_id", *[F.col(c).cast("string").alias(c) for c in defective.columns[1:]])


def test_published_reconciliation(spark, panel, feed):
    refs = classify.references(model.dim_stores(panel), model.dim_products(panel))
    rollup = reconcile.key_rollup(feed, refs)
    assert tuple(reconcile.reconciliation_report(rollup).first()) == (73130, 72970, 145, 15, 0)
    assert [r["row_count"] for r in reconcile.exception_summary(rollup).collect()] == [15, 25, 40, 20, 125]
    summary = reconcile.reconciliation_summary(rollup).first()
    assert summary["unique_affected_rows"] == 160 and summary["clean_rows"] == 72970
    counts = reconcile.feed_validation_counts(rollup, panel).first()
    assert counts["excess_duplicate_records"] == 86
    assert (counts["records_received"], counts["clean_target_records"], counts["row_difference"]) == (73130, 73100, 30)


def test_duplicate_groups_and_failing_rows(spark, panel, feed):
    sizes = sorted(r["duplicate_count"] for r in reconcile.feed_duplicate_keys(feed).collect())
    assert sizes == [2] * 35 + [5, 15, 15, 20]
    classified = classify.classify(feed, model.dim_stores(panel), model.dim_products(panel))
    failing = classify.failing_rows(classified)
    totals = dict(failing.groupBy("total_validation_failures").count().collect())
    assert totals == {2: 65, 1: 95}
    ordered = [r["total_validation_failures"] for r in failing.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_seeded_rows(spark, panel, feed):
    rows = {r["source_row_id"]: r for r in feed.where(F.col("source_row_id") <= 131).collect()}
    assert rows[1]["store_id"] == "S999" and rows[26]["product_id"] == "P9999"
    assert rows[66]["product_id"] is None and rows[81]["inventory_level"] == "-10"
    copies = feed.where(F.col("source_row_id") > 73100).orderBy("source_row_id").collect()
    assert [r["source_row_id"] for r in copies] == list(range(73101, 73131))
    assert copies[0]["date"] == rows[101]["date"] and copies[0]["product_id"] == rows[101]["product_id"]


def test_short_source_gets_fewer_copies(spark, panel):
    small = inject.make_defective_feed(panel.orderBy("date", "store_id", "product_id").limit(110))
    assert small.count() == 110 + 10
