"""File transfers and record versions against plain Python on feed lines made up for the tests."""

from __future__ import annotations

import random
import zlib
from datetime import datetime

from feedgate.operators.history import record_history
from feedgate.operators.transfer import STRETCH, file_transfer_check
from feedgate.schema import FEED_COLUMNS, FEED_CONTROL_SCHEMA, FEED_MANIFEST_SCHEMA
from feedgate.sources.staging import stage_fields
from tests.conftest import landing_frame


def test_file_transfer_check(spark):
    def lines(file, numbers):
        return [(file, n, "2024-01-01", "S1", None, str(n), {"region": "Süd"}) for n in numbers]

    def checksum(first, last):
        fields = {c: "x" for c in FEED_COLUMNS} | {"date": "2024-01-01", "store_id": "S1", "product_id": "", "region": "Süd"}
        return sum(zlib.crc32("|".join((fields | {"inventory_level": str(n)}).values()).encode()) for n in range(first, last + 1))

    far = 3 * STRETCH
    landed = {
        "intact_1": [*range(2, 12), 5, 5],
        "cut_1": range(2, 9),
        "altered_1": range(2, 12),
        "outside_1": range(2, 13),
        "declared_1": range(2, 12),
        "alone_1": range(2, 5),
        "void_1": range(2, 4),
        "wide_1": [*range(STRETCH - 3, STRETCH + 4), far],
        "endless_1": range(2, 5),
    }
    blocks = [(file, 2, 6, checksum(2, 6)) for file in ("intact_1", "cut_1", "outside_1", "declared_1", "lost_1")]
    blocks += [(file, 7, 11, checksum(7, 11)) for file in ("intact_1", "cut_1", "altered_1", "outside_1")]
    blocks += [("declared_1", 7, 11, None), ("altered_1", 2, 6, checksum(2, 6) + 1), ("void_1", 3, 2, 0), ("intact_1", 9, 8, 1)]
    blocks += [("wide_1", STRETCH - 3, STRETCH + 3, checksum(STRETCH - 3, STRETCH + 3)), ("wide_1", far, far, checksum(far, far))]
    blocks += [("endless_1", 2, 10**15, 7)]
    manifest = [("intact_1", None, None, 10), ("declared_1", None, None, 12), ("wide_1", None, None, None)]
    want = {
        "intact_1": (10, 10, 10, [], "INTACT"),
        "cut_1": (None, 10, 7, [7], "INCOMPLETE"),
        "altered_1": (None, 10, 10, [2], "ALTERED"),
        "outside_1": (None, 10, 11, [], "ALTERED"),
        "declared_1": (12, 10, 10, [], "MISDECLARED"),
        "lost_1": (None, 5, 0, [2], "NOT_LANDED"),
        "alone_1": (None, None, 3, [], "UNCHECKED"),
        "void_1": (None, None, 2, [], "UNCHECKED"),
        "wide_1": (None, 8, 8, [], "INTACT"),
        "endless_1": (None, 10**15 - 1, 3, [2], "INCOMPLETE"),
    }
    landing = landing_frame(spark, [row for file, numbers in landed.items() for row in lines(file, numbers)])
    control = spark.createDataFrame(blocks, FEED_CONTROL_SCHEMA)
    result = file_transfer_check(control, landing, spark.createDataFrame(manifest, FEED_MANIFEST_SCHEMA))
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == want


def test_record_history(spark):
    pick, rows = random.Random(8), []
    for line in range(400):
        file = f"{pick.choice('ab')}_{pick.randrange(9)}.csv"
        price = {"price": pick.choice(["1", "2", None])}
        rows.append((file, line, "2024-01-01", pick.choice(["S1", "S2", None]), pick.choice(["P1", "P2", "P3"]), "5", price))
    rows += rows[:50]
    states = {}
    for file, line, day, store, product, _, extra in sorted(rows, key=lambda r: r[:2]):
        if store:
            received = datetime(2024, 1, 1 + int(file[2]))
            states.setdefault((day, store, product), {})[received] = extra["price"]
    want = set()
    for key, by_time in states.items():
        begun = []
        for received in sorted(by_time):
            if not begun or by_time[received] != begun[-1][1]:
                begun.append((received, by_time[received]))
        ends = [received for received, _ in begun[1:]] + [None]
        want |= {(*key, n, start, end, price) for n, ((start, price), end) in enumerate(zip(begun, ends, strict=True), 1)}
    history = record_history(stage_fields(landing_frame(spark, rows)))
    got = history.select("date", "store_id", "product_id", "version_no", "valid_from", "valid_to", "price").collect()
    assert len(got) == len(want) > 12 and {tuple(r) for r in got} == want
    assert history.columns[6:] == list(FEED_COLUMNS[3:])
