"""Loading the target model and staging the feed, refusing a load that breaks constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators import checks, model
from feedgate.operators.model import ConstraintViolation
from feedgate.plans.warehouse import Warehouse
from feedgate.schema import (
    DAILY_OPERATIONS_SCHEMA,
    PRODUCTS_SCHEMA,
    STAGED_FEED_SCHEMA,
    STORES_SCHEMA,
)
from feedgate.sources.staging import staged_feed

TARGET_TABLES = (
    ("stores", STORES_SCHEMA),
    ("products", PRODUCTS_SCHEMA),
    ("daily_operations", DAILY_OPERATIONS_SCHEMA),
)


def stage_feed(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage the landed feed as customer_feed_raw (a new version) and read it back."""
    if landing.limit(1).count() == 0:
        raise ValueError("no feed is present: the landing table has no rows")
    path = warehouse.publish(staged_feed(landing), "customer_feed_raw")
    return landing.sparkSession.read.schema(STAGED_FEED_SCHEMA).parquet(path)


def _by_name(df: DataFrame, schema) -> DataFrame:
    """Columns selected and cast by name, in the target's declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_database(source: DataFrame, landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load stores, products and daily_operations from the source and stage the feed.

    The target is checked against its constraints first; on any violation the
    job raises and no target table changes. The three target tables are
    written as new versions and change together, in one commit.
    Returns (table_name, row_count) of the four tables as read back.
    """
    spark = source.sparkSession
    fact = model.fact_daily_operations(source)
    stores = model.dim_stores(source)
    products = model.dim_products(source)
    violations = [
        (r["constraint_name"], r["violating_rows"])
        for r in model.constraint_violations(fact, stores, products).collect()
        if r["violating_rows"]
    ]
    if violations:
        raise ConstraintViolation(f"load refused, constraints violated: {violations}")
    frames = {"stores": stores, "products": products, "daily_operations": fact}
    written = {name: warehouse.write_version(_by_name(frames[name], schema), name) for name, schema in TARGET_TABLES}
    warehouse.commit(spark, written)
    staged = stage_feed(landing, warehouse)
    tables = {name: warehouse.read(spark, name, schema) for name, schema in TARGET_TABLES}
    tables["customer_feed_raw"] = staged
    return checks.table_row_counts(tables)
