"""Checks of the target tables on rows that break them, made up for the tests."""

from __future__ import annotations

import pytest

from feedgate.operators import model, profile, reconcile

FACT = "date string, store_id string, product_id string, inventory_level int, units_sold int, units_ordered int, price double"


@pytest.fixture(scope="module")
def broken(spark):
    rows = [
        ("2024-01-01", "S1", "P1", 1, 1, 1, 1.0),
        ("2024-01-01", "S1", "P1", 2, 1, 1, 1.0),
        ("2024-01-02", "S9", "P1", None, 1, 1, 1.0),
        ("2024-01-02", None, "P9", 1, None, 1, 1.0),
        (None, "S1", "P8", 1, 1, None, None),
    ]
    stores = spark.createDataFrame([("S1",), ("S1",), (None,)], "store_id string")
    products = spark.createDataFrame([("P1",), ("P2",), ("P2",)], "product_id string")
    return spark.createDataFrame(rows, FACT), stores, products


def test_every_constraint(broken):
    found = {r.constraint_name: r.violating_rows for r in model.constraint_violations(*broken).collect()}
    assert found == {
        "not_null_date": 1, "not_null_store_id": 1, "not_null_product_id": 0, "not_null_inventory_level": 1,
        "not_null_units_sold": 1, "not_null_units_ordered": 1, "not_null_price": 1,
        "pk_stores": 3, "pk_products": 2, "pk_daily_operations": 4, "fk_store": 1, "fk_product": 2,
    }


def test_reports_without_rules_or_rows(broken):
    fact = broken[0]
    assert reconcile.rule_hit_counts(fact, []).collect() == []
    summary = profile.profile_numeric_summary(fact.limit(0), ["price", "units_sold"]).collect()
    assert [(r.column_name, r["count"], r["mean"]) for r in summary] == [("price", 0, None), ("units_sold", 0, None)]
