"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from feedgate.schema import FEED_COLUMNS, FEED_LANDING_SCHEMA, SOURCE_PANEL_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedgate-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def landing_frame(spark, rows):
    """A landing table from (feed_file, line_no, date, store, product, inventory[, fields]) tuples.

    Other fields hold a plain placeholder; received_at is 2024-01-01 plus the
    number in the file name, in days. The rows are made up for the tests.
    """
    import re
    from datetime import datetime, timedelta

    base = datetime(2024, 1, 1)
    out = []
    for feed_file, line_no, date, store, product, inventory, *extra in rows:
        number = re.search(r"([0-9]+)", feed_file)
        received = base + timedelta(days=int(number.group(1)) if number else 0)
        fields = {c: "x" for c in FEED_COLUMNS}
        fields.update(date=date, store_id=store, product_id=product, inventory_level=inventory)
        if extra:
            fields.update(extra[0])
        out.append((feed_file, line_no, received, *[fields[c] for c in FEED_COLUMNS]))
    return spark.createDataFrame(out, FEED_LANDING_SCHEMA)


def source_frame(spark, rows):
    """A source panel from (date, store, product) tuples with plain measures."""
    full = [(d, s, p, "cat", "reg", 10, 2, 3, 1.5, 2.0, 0.0, "Sunny", 0, 2.1, "Winter") for d, s, p in rows]
    return spark.createDataFrame(full, SOURCE_PANEL_SCHEMA)
