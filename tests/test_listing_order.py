"""Listings come in the order that their readers expect."""

from __future__ import annotations

import pytest

from feedgate.plans import jobs

ORDERED = {
    "failing_rows": lambda r: (-r["total_validation_failures"], r["source_row_id"]),
    "exception_report": lambda r: (r["feed_file"], r["line_no"], r["source_row_id"]),
    "records_per_date": lambda r: r["date"],
    "feed_duplicate_keys": lambda r: (
        -r["duplicate_count"], *[(v is not None, v or "") for v in (r["date"], r["store_id"], r["product_id"])]
    ),
    "negative_forecast_by_category": lambda r: (-r["negative_forecast_count"], r["category"] is None, r["category"] or ""),
    "late_arrivals_by_date": lambda r: r["business_date"],
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_listing_order(spark, data_dir, name):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()
    assert rows == sorted(rows, key=ORDERED[name])


def test_status_and_reason_orders(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    statuses = [r["validation_status"] for r in jobs.classification_summary(spark, base).collect()]
    assert statuses == [s for s in ("REJECT", "QUARANTINE", "ACCEPT") if s in statuses]
    reasons = [r["exception_reason"] for r in jobs.exception_summary(spark, base).collect()]
    assert reasons == ["Missing Product ID", "Unknown Store", "Unmapped Product", "Negative Inventory",
                       "Duplicate Business Key"]
    dispositions = [r["validation_status"] for r in jobs.exceptions_by_disposition(spark, base).collect()]
    assert dispositions == sorted(dispositions)
