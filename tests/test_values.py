"""Checks, profiles and stored counts on one small source with answers worked out by hand."""

from __future__ import annotations

import pytest

from feedgate.operators import classify, profile
from feedgate.schema import SOURCE_PANEL_SCHEMA


@pytest.fixture(scope="module")
def source(spark):
    """(date, store, product, category, inventory, sold, forecast, price); the other columns are plain."""
    rows = [
        ("2024-01-02", "S1", "P1", "Toys", 5, 0, -0.001, 1.0),
        ("2024-01-01", "S2", "P1", "Toys", 0, 0, -3.0, 1.0),
        ("2024-01-01", "S1", "P2", None, 4, 5, -1.0, 1.0),
        ("2024-01-01", "S1", "P1", "Food", 9, 9, 0.0, -1.0),
        ("2024-01-02", "S1", "P1", "Food", 0, 1, None, 1.0),
        ("2024-01-03", "S1", "P3", "Food", -1, 2, -2.0, 1.0),
    ]
    full = [(d, s, p, c, "reg", i, n, 3, f, price, 0.0, "Sunny", 0, 2.1, "Winter") for d, s, p, c, i, n, f, price in rows]
    return spark.createDataFrame(full, SOURCE_PANEL_SCHEMA)


def rows(frame) -> list[tuple]:
    return [tuple(r) for r in frame.collect()]


def test_profiles(source):
    first = profile.preview_rows(source, 2).select("date", "store_id", "product_id")
    assert rows(first) == [("2024-01-01", "S1", "P1"), ("2024-01-01", "S1", "P2")]
    assert rows(profile.profile_shape(source)) == [(6, 15)]
    assert rows(profile.profile_cardinality(source)) == [("store_id", 2), ("product_id", 3), ("date", 3)]
    assert rows(profile.profile_date_range(source)) == [("2024-01-01", "2024-01-03")]
    assert rows(profile.profile_duplicate_count({"source": source})) == [("source", 1)]
    nulls = {r[0]: r[1] for r in rows(profile.profile_null_counts(source))}
    assert {c: n for c, n in nulls.items() if n} == {"category": 1, "demand_forecast": 1}


def test_negative_forecasts(source):
    assert sorted(r.demand_forecast for r in profile.negative_forecast_rows(source).collect()) == [-3.0, -2.0, -1.0, -0.001]
    assert rows(profile.negative_forecast_value_counts(source)) == [
        ("store_id", "S1", 3), ("store_id", "S2", 1), ("product_id", "P1", 2), ("product_id", "P2", 1),
        ("product_id", "P3", 1), ("category", "Toys", 2), ("category", "Food", 1),
    ]
