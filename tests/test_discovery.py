"""The discovery report agrees with the single profiles; a clean load passes every target check."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.plans import discovery, jobs
from tests.conftest import source_frame


def test_discovery_agrees_with_profiles(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    report = {(r["section"], r["item"], r["metric"]): r["value"] for r in jobs.source_discovery(spark, base).collect()}
    shape = jobs.profile_shape(spark, base).first()
    assert report[("shape", "table", "row_count")] == shape["row_count"]
    assert report[("shape", "table", "column_count")] == shape["column_count"]
    for r in jobs.profile_cardinality(spark, base).collect():
        assert report[("cardinality", r["column_name"], "distinct_count")] == r["distinct_count"]
    for r in jobs.profile_null_counts(spark, base).collect():
        assert report[("completeness", r["column_name"], "null_count")] == r["null_count"]
    for r in jobs.profile_numeric_summary(spark, base).collect():
        for m in ("count", "min", "max", "p25", "p50", "p75"):
            assert abs(report[("distribution", r["column_name"], m)] - r[m]) < 1e-9, (r["column_name"], m)
    negative = jobs.fact_quality_checks(spark, base).first()["negative_forecast_count"]
    assert report[("anomalies", "demand_forecast", "negative_count")] == negative
    dates = jobs.profile_group_sizes(spark, base).first()
    assert report[("rows_per_date", "date", "dates")] == dates["count"]


def test_clean_load_passes_every_target_check(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    checks = jobs.source_to_target_validation(spark, base)
    assert checks.where(~F.col("passed")).count() == 0
    per_date = checks.where(F.col("check_name") == "records_per_date").count()
    assert per_date == jobs.records_per_date(spark, base).count()


def test_discovery_does_not_copy_rows_for_its_distinct_counts(spark):
    source = source_frame(spark, [("2024-01-01", "S1", "P1"), ("2024-01-01", "S1", "P1"), ("2024-01-02", "S2", "P1")])
    report = discovery.source_discovery(source)
    values = {(r["section"], r["item"]): r["value"] for r in report.where("section IN ('cardinality', 'grain')").collect()}
    assert values == {
        ("cardinality", "store_id"): 2, ("cardinality", "product_id"): 1, ("cardinality", "date"): 2,
        ("grain", "date, store_id, product_id"): 1,
    }
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand [" in line and "price" in line]
