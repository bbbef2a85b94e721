"""Stored outputs: replacement, routing, audits, failed writes and refused loads."""

from __future__ import annotations

import pytest

from feedgate.operators.model import ConstraintViolation
from feedgate.plans import load
from feedgate.plans.warehouse import Warehouse
from tests.conftest import landing_frame, source_frame

SOURCE = [("2024-01-01", "S1", "P1"), ("2024-01-01", "S1", "P2"), ("2024-01-02", "S1", "P1")]


def _dims(spark):
    src = source_frame(spark, SOURCE)
    return src.select("store_id").distinct(), src.select("product_id").distinct()


def test_load_refuses_a_target_that_breaks_constraints(spark, scratch_dir):
    wh = Warehouse(scratch_dir)
    duplicated = source_frame(spark, SOURCE + [SOURCE[0]])
    landing = landing_frame(spark, [("f_1.csv", 2, "2024-01-01", "S1", "P1", "1")])
    with pytest.raises(ConstraintViolation):
        load.load_database(duplicated, landing, wh)
    assert wh.latest_path(spark, "daily_operations") is None
    counts = dict(load.load_database(source_frame(spark, SOURCE), landing, wh).collect())
    assert counts == {"stores": 1, "products": 2, "daily_operations": 3, "customer_feed_raw": 1}
