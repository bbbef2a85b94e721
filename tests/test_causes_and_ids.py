"""Searches over the feed and its source against plain Python on rows made for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations
from feedgate.operators.listings import feed_outside_listing
from feedgate.operators.misspelt import misspelt_ids
from feedgate.operators.segments import ATTRIBUTES, exception_causes, exception_cells
from feedgate.plans import running
from feedgate.plans.warehouse import Warehouse
from feedgate.schema import PRODUCT_LISTINGS_SCHEMA
from feedgate.sources.staging import stage_fields
from tests.conftest import landing_frame, source_frame


def test_exception_causes(spark):
    pick, feed = random.Random(3), []
    for i in range(3000):
        file, store, category = f"f{i % 4}", pick.choice(["S1", "S2", "S3", None]), pick.choice(["a", "b", None])
        day = pick.choice(["2024-01-05", "2024-02-30", "2024-02-03", None, "2024-2-3"])
        odds = 0.9 if (file, store) == ("f1", "S2") else 0.6 if category is None and day == "2024-01-05" else 0.05
        feed.append((file, store, category, day, "QUARANTINE" if pick.random() < odds else "ACCEPT"))
    classified = spark.createDataFrame(feed, "feed_file string, store_id string, category string, date string, validation_status string")
    senders = {"f0": "x", "f1": "y", "f2": "x"}
    manifest = spark.createDataFrame([*senders.items()], "feed_file string, sender_id string")
    total, held = Counter(), Counter()
    for file, store, category, day, status in feed:
        own = (senders.get(file), store, category, day[:7] if day in ("2024-01-05", "2024-02-03") else None)
        for size in range(5):
            for fixed in combinations(range(4), size):
                total[fixed, tuple(own[i] for i in fixed)] += 1
                held[fixed, tuple(own[i] for i in fixed)] += status != "ACCEPT"
    want = set()
    for (fixed, values), n in total.items():
        own = dict(zip(fixed, values, strict=True))
        around = [(f, tuple(own[i] for i in f)) for size in range(len(fixed)) for f in combinations(fixed, size)]
        e = held[fixed, values]
        if fixed and e >= 20 and all(e * total[a] >= 2 * held[a] * n for a in around):
            want.add((tuple(ATTRIBUTES[i] for i in fixed), *(own.get(i) for i in range(4)), e, n, e / n))
    got = {(tuple(r[0]), *tuple(r)[1:]) for r in exception_causes(exception_cells(classified, manifest)).collect()}
    assert want and got == want
    assert exception_causes(exception_cells(classified.limit(0), manifest)).isEmpty()


def _grid(spark):
    """Rows with a key of two columns, ``a`` and ``b``, and three columns of noise."""
    pick = random.Random(3)
    rows = [(a, b, *(pick.randrange(8) for _ in range(3))) for a in range(64) for b in range(64)]
    return spark.createDataFrame(rows, "a int, b int, c int, d int, e int")


def test_rows_outside_listings(spark):
    day = date.fromisoformat
    periods = [("S1", "P1", "2024-01-05", "2024-01-10"), ("S1", "P1", "2024-01-08", "2024-01-12"), ("S1", "P1", "2024-02-01", None),
               ("S1", "P2", "2024-01-05", "2024-01-06"), ("S1", "P3", "2024-01-05", "2024-01-01")]
    listings = spark.createDataFrame([(s, p, day(a), b and day(b)) for s, p, a, b in periods], PRODUCT_LISTINGS_SCHEMA)
    feed = [("2024-01-05", "P1"), ("2024-01-12", "P1"), ("2024-01-13", "P1"), ("2024-01-30", "P1"), ("2024-01-01", "P1"),
            ("2025-01-01", "P1"), ("2024-01-09", "P2"), ("2024-01-05", "P3"), ("2024-1-5", "P3"), (None, "P3"), ("2024-01-05", None)]
    staged = spark.createDataFrame([(i, d, "S1", p) for i, (d, p) in enumerate(feed)], "source_row_id long, date string, store_id string, product_id string")
    assert {r[0]: (r[2], r[3]) for r in feed_outside_listing(staged, listings).collect()} == {
        2: ("BETWEEN", 1), 3: ("BETWEEN", 2), 4: ("BEFORE", 4), 6: ("AFTER", 3), 7: ("NEVER_LISTED", None)
    }


def test_misspelt_ids(spark):
    staged = spark.createDataFrame([(v,) for v in ["S001", "S01", "s001", "001S", "0S01", "é001", "", "S0012345", None, "T999"]], "store_id string")
    known = spark.createDataFrame([("S001",), ("S002",), ("X0",)], "store_id string")
    got = {tuple(r)[1:] for r in misspelt_ids(staged, {"store_id": known}).collect()}
    assert got == {
        ("S01", "S001", 1), ("s001", "S001", 1), ("001S", "S001", 2), ("0S01", "S001", 2), ("é001", "S001", 1), ("", "X0", 2)
    }


FEED = [("f_1.csv", 2, "2024-01-01", "S1", "P1", "1"), ("f_1.csv", 3, "2024-01-02", "S1", None, "1"),
        ("f_2.csv", 2, "2024-01-01", "S1", "P1", "1"),  # repeats f_1
        ("f_3.csv", 2, "2024-01-03", "S1", "P1", "-5"), ("f_3.csv", 3, "2024-01-04", "S1", "P1", "5")]


def test_totals_follow_each_file(spark, scratch_dir):
    warehouse, staged = Warehouse(scratch_dir), stage_fields(landing_frame(spark, FEED))
    known = source_frame(spark, [("2024-01-01", "S1", "P1")])
    running.store_file_counts(staged, {"stores": known.select("store_id"), "products": known.select("product_id")}, warehouse)
    changes = running.file_changes(staged)
    running.apply_changes(spark, warehouse, changes.where("change_no <= 2"))
    for _ in range(2):  # what was applied before changes nothing
        running.apply_changes(spark, warehouse, changes)
        assert sorted(map(tuple, running.running_totals(spark, warehouse).collect())) == [
            (1, "ADD", "f_1.csv", 2, 1, 0, 1), (2, "ADD", "f_2.csv", 3, 0, 2, 1), (3, "ADD", "f_3.csv", 5, 1, 3, 1),
            (4, "WITHDRAW", "f_2.csv", 4, 2, 1, 1),
        ]
