"""Row-by-row rule semantics on a small feed with every awkward case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.operators import classify, reconcile
from feedgate.schema import FLAG_COLUMNS
from feedgate.sources.staging import stage_fields, staged_feed
from tests.conftest import landing_frame

# (line, date, store, product, inventory, flags, status, reason)
CASES = [
    (1, "2022-01-01", "S001", "P0001", "10", "00000", "ACCEPT", None),
    (2, "2022-01-01", "S001", "P0002", "0", "00000", "ACCEPT", None),
    (3, "2022-01-01", None, "P0001", "10", "00000", "ACCEPT", None),
    (4, None, "S002", "P0001", None, "00000", "ACCEPT", None),
    (5, "2022-01-01", "S999", None, "-1", "11011", "REJECT", "Missing Product ID"),
    (6, "2022-01-01", "S999", None, "5", "11001", "REJECT", "Missing Product ID"),
    (7, "2022-01-01", "S999", "P9999", "5", "01100", "QUARANTINE", "Unknown Store"),
    (8, "2022-01-01", "S002", "P9999", "-10", "00110", "QUARANTINE", "Unmapped Product"),
    (9, "2022-01-02", "S001", "P0001", "-10", "00011", "QUARANTINE", "Negative Inventory"),
    (10, "2022-01-02", "S001", "P0001", "7", "00001", "QUARANTINE", "Duplicate Business Key"),
    (11, "2022-1-2", "S001", "P0001", "7", "00000", "ACCEPT", None),
    (12, "2022-01-02", "s001", "P0002", "7", "01000", "QUARANTINE", "Unknown Store"),
]


@pytest.fixture()
def dims(spark):
    stores = spark.createDataFrame([("S001",), ("S002",)], "store_id string")
    products = spark.createDataFrame([("P0001",), ("P0002",)], "product_id string")
    return stores, products


def _landing(spark, cases):
    return landing_frame(spark, [("f_1.csv", line + 1, d, s, p, inv) for line, d, s, p, inv, *_ in cases])


def test_every_row_gets_expected_flags_status_and_reason(spark, dims):
    staged = staged_feed(_landing(spark, CASES))
    got = {r["source_row_id"]: r for r in classify.classify_feed(staged, *dims).collect()}
    assert len(got) == len(CASES)
    for line, *_, flags, status, reason in CASES:
        row = got[line]
        assert "".join(str(row[c]) for c in FLAG_COLUMNS) == flags, line
        assert row["validation_status"] == status, line
        assert row["primary_validation_reason"] == reason, line


def test_reports_on_edge_cases(spark, dims):
    rollup = reconcile.key_rollup(stage_fields(_landing(spark, CASES)), classify.references(*dims))
    assert tuple(reconcile.reconciliation_report(rollup).first()) == (12, 5, 5, 2, 0)
    assert [r["row_count"] for r in reconcile.exception_summary(rollup).collect()] == [2, 4, 2, 3, 4]
    counts = reconcile.feed_validation_counts(rollup, spark.range(3)).first()
    assert counts["excess_duplicate_records"] == 2
    assert counts["missing_store_ids"] == 1


def test_empty_feed_follows_sql_sums(spark, dims):
    rollup = reconcile.key_rollup(stage_fields(_landing(spark, CASES).limit(0)), classify.references(*dims))
    assert tuple(reconcile.reconciliation_report(rollup).first()) == (0, None, None, None, None)
    assert [r["row_count"] for r in reconcile.exception_summary(rollup).collect()] == [None] * 5
    assert reconcile.classification_summary(rollup).count() == 0
    summary = reconcile.reconciliation_summary(rollup).first()
    assert summary["total_received"] == 0 and summary["unique_affected_rows"] is None


def test_clean_rows_only(spark, dims):
    rollup = reconcile.key_rollup(stage_fields(_landing(spark, CASES[:2])), classify.references(*dims))
    assert [r["row_count"] for r in reconcile.exception_summary(rollup).collect()] == [0] * 5
    assert reconcile.feed_duplicate_keys(stage_fields(_landing(spark, CASES[:2]))).count() == 0
    assert reconcile.feed_validation_counts(rollup, spark.range(1)).first()["excess_duplicate_records"] is None


def test_repeated_dimension_ids_do_not_multiply_rows(spark, dims):
    stores, products = dims
    doubled = stores.unionByName(stores)
    assert classify.classify_feed(staged_feed(_landing(spark, CASES)), doubled, products).count() == 12


def test_empty_dimensions_flag_every_id(spark):
    stores = spark.createDataFrame([], "store_id string")
    products = spark.createDataFrame([], "product_id string")
    rows = classify.classify_feed(staged_feed(_landing(spark, CASES)), stores, products).collect()
    for r in rows:
        assert r["unknown_store_flag"] == (1 if r["store_id"] is not None else 0)
        assert r["unmapped_product_flag"] == (1 if r["product_id"] is not None else 0)


@pytest.mark.parametrize("token", ["", "NA", "N/A", "null", "NaN", "None", "#N/A"])
def test_missing_tokens_reject_the_row(spark, dims, token):
    landing = landing_frame(spark, [("f_1.csv", 2, "2022-01-01", "S001", token, "3")])
    row = classify.classify_feed(staged_feed(landing), *dims).first()
    assert row["product_id"] is None and row["validation_status"] == "REJECT"


@pytest.mark.parametrize(
    "text,flag", [("-10.0", 1), ("-10", 1), (" -3 ", 1), ("-0.004", 1), ("12 units", 0), ("15.0", 0), ("-0", 0), ("abc", 0)]
)
def test_inventory_text_is_read_as_a_number_without_errors(spark, dims, text, flag):
    landing = landing_frame(spark, [("f_1.csv", 2, "2022-01-01", "S001", "P0001", text)])
    row = classify.classify_feed(staged_feed(landing), *dims).first()
    assert row["negative_inventory_flag"] == flag


def test_blank_text_is_not_missing(spark, dims):
    landing = landing_frame(spark, [("f_1.csv", 2, "2022-01-01", " S001", " ", "3")])
    row = classify.classify_feed(staged_feed(landing), *dims).first()
    assert row["product_id"] == " " and row["unknown_store_flag"] == 1 and row["unmapped_product_flag"] == 1


def test_rollup_and_row_level_classification_agree(spark, dims):
    landing = _landing(spark, CASES)
    rows = classify.classify(stage_fields(landing), *dims)
    by_status = dict(rows.groupBy("validation_status").count().collect())
    rollup = reconcile.key_rollup(stage_fields(landing), classify.references(*dims))
    summary = {r["validation_status"]: r["row_count"] for r in reconcile.classification_summary(rollup).collect()}
    assert summary == by_status
    assert reconcile.flag_pattern_counts(rows).agg(F.sum("row_count")).first()[0] == 12
