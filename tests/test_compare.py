"""The feed held against the source, on rows made up to hit every case."""

from __future__ import annotations

from datetime import date, datetime

from feedgate.operators import compare
from feedgate.schema import FEED_COLUMNS, SOURCE_PANEL_SCHEMA
from feedgate.sources.staging import stage_fields, staged_feed
from tests.conftest import landing_frame, source_frame

SOURCE = [("2024-01-01", "S1", "P1"), ("2024-01-05", "S1", "P1")]
FITTING = {"category": "cat", "region": "reg", "units_sold": "2", "units_ordered": "3.0", "demand_forecast": "1.5", "price": "2",
           "discount": "0", "weather_condition": "Sunny", "holiday_promotion": "0", "competitor_pricing": "2.1", "seasonality": "Winter"}


def test_value_drift(spark):
    landing = landing_frame(
        spark,
        [("f_1.csv", 2, "2024-01-01", "S1", "P1", "10", FITTING),
         ("f_1.csv", 3, "2024-01-06", "s1", "P1", " 10 ", FITTING | {"category": " cat ", "price": None}),
         ("f_1.csv", 4, "2024-1-3", "S1", None, "11", FITTING | {"discount": "ten"})],
    )
    got = {r[0]: tuple(r)[1:] for r in compare.feed_value_drift(stage_fields(landing), source_frame(spark, SOURCE)).collect()}
    assert list(got) == list(FEED_COLUMNS)
    assert got["date"] == (3, 2, 2 / 3)
    assert got["store_id"] == (3, 1, 1 / 3)
    assert got["product_id"] == (2, 0, 0.0)
    assert got["category"] == (3, 1, 1 / 3)
    assert got["inventory_level"] == (3, 1, 1 / 3)
    assert got["price"] == (2, 0, 0.0)
    assert got["discount"] == (3, 1, 1 / 3)


def test_value_drift_without_source_or_feed(spark):
    landing = landing_frame(spark, [("f_1.csv", 2, "2024-01-01", "S1", "P1", "10", FITTING)])
    nothing = spark.createDataFrame([], SOURCE_PANEL_SCHEMA)
    assert {tuple(r)[1:] for r in compare.feed_value_drift(stage_fields(landing), nothing).collect()} == {(1, 1, 1.0)}
    empty = compare.feed_value_drift(stage_fields(landing.limit(0)), source_frame(spark, SOURCE)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, None)} and len(empty) == 15


def test_differing_fields(spark):
    landing = landing_frame(
        spark,
        [("f_1.csv", 2, "2024-01-01", "S1", "P1", "10.0", FITTING),
         ("f_1.csv", 3, "2024-01-01", "S1", "P1", "12 units", FITTING | {"category": "Cat", "price": None}),
         ("f_1.csv", 4, None, "S1", "P1", "99", FITTING)],
    )
    got = compare.feed_target_value_diff(staged_feed(landing), source_frame(spark, SOURCE)).collect()
    assert sorted(tuple(r) for r in got) == [
        (2, "category", "Cat", "cat", None), (2, "inventory_level", "12 units", None, 10.0), (2, "price", None, None, 2.0)
    ]


def test_gaps_tell_held_back_from_missing(spark):
    days = [("2024-01-01", "ACCEPT"), ("2024-01-02", "QUARANTINE"), ("2024-01-02", "QUARANTINE"), ("2024-01-04", "ACCEPT"),
            ("2024-01-04", "QUARANTINE"), ("2024-01-05", "ACCEPT"), ("2024-01-07", "REJECT"), ("2024-1-6", "ACCEPT")]
    rows = [("S1", "P1", *d) for d in days] + [("S2", "P1", "2024-01-01", "QUARANTINE"), ("S2", None, "2024-01-01", "REJECT")]
    classified = spark.createDataFrame(rows, "store_id string, product_id string, date string, validation_status string")
    assert [tuple(r) for r in compare.accepted_feed_gaps(classified).collect()] == [
        ("S1", "P1", date(2024, 1, 2), date(2024, 1, 3), 2, 1)
    ]


def test_unmatched_ids_suggest_a_single_known_one(spark):
    landing = landing_frame(
        spark,
        [("f_1.csv", 2, "d", " s1", "P1", "1"), ("f_2.csv", 2, "d", " s1", "ｐ1", "1"), ("f_2.csv", 3, "d", "S1", "p2", "1"),
         ("f_2.csv", 4, "d", None, "P2", "1")],
    )
    source = source_frame(spark, [("d", "S1", "P1"), ("d", "S1", "P2"), ("d", "S1", "P2 ")])
    got = compare.unmatched_feed_ids(stage_fields(landing), source.select("store_id").distinct(), source.select("product_id").distinct())
    assert sorted(tuple(r) for r in got.collect()) == [
        ("product_id", "p2", 1, 1, datetime(2024, 1, 3), datetime(2024, 1, 3), None),
        ("product_id", "ｐ1", 1, 1, datetime(2024, 1, 3), datetime(2024, 1, 3), "P1"),
        ("store_id", " s1", 2, 2, datetime(2024, 1, 2), datetime(2024, 1, 3), "S1"),
    ]
