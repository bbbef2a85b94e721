"""Modelling the clean source into a star: stores, products and daily_operations.

The target model's constraints (NOT NULL columns, primary keys, foreign keys)
are checked as data before anything is written: Parquet tables do not enforce
them, so a load checks first and refuses to write on any violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.frames import side_by_side, stack_rows
from feedgate.operators.lookup import stored
from feedgate.schema import DAILY_OPERATIONS_SCHEMA, KEY_COLUMNS

# Fact columns declared NOT NULL by the target model.
NOT_NULL_COLUMNS = ("date", "store_id", "product_id", "inventory_level", "units_sold", "units_ordered", "price")


def dim_stores(source: DataFrame) -> DataFrame:
    """Each non-NULL store id of the source once, as exact text."""
    return source.select("store_id").where(F.col("store_id").isNotNull()).distinct()


def dim_products(source: DataFrame) -> DataFrame:
    """Each non-NULL product id of the source once, as exact text."""
    return source.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def normalize_date(c, fmt: str = "yyyy-MM-dd"):
    """Parse date text in ``fmt``; under ANSI mode a value that does not parse fails the job."""
    return F.to_date(c, fmt)


def fact_daily_operations(source: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """The fact: same names and order, a real date, int counts; no row dropped or merged."""
    cols = []
    for field in DAILY_OPERATIONS_SCHEMA.fields:
        if field.name == "date":
            cols.append(normalize_date(F.col("date"), date_format).alias("date"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return source.select(*cols)


def _key_sizes(dim: DataFrame, column: str) -> DataFrame:
    """Each id of a dimension with its number of rows, stored: it is both checked and looked up."""
    return stored(dim.groupBy(column).agg(F.count(F.lit(1)).alias("rows")), "dimension_keys")


def _total(value, name: str):
    return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)


def constraint_violations(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Twelve rows (constraint_name, violating_rows), zeros kept.

    not_null_<column> for the seven required fact columns; pk_stores,
    pk_products and pk_daily_operations count rows with a NULL key or a key
    shared with another row (every member counted); fk_store and fk_product
    count fact rows whose non-NULL id is missing from the dimension. The fact is
    read once and grouped by its key; all its checks use those groups.
    """
    rows = F.col("rows")
    measures = [c for c in NOT_NULL_COLUMNS if c not in KEY_COLUMNS]
    groups = fact.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in measures]
    )
    dimensions = (("store_id", _key_sizes(stores, "store_id"), "pk_stores", "fk_store"),
                  ("product_id", _key_sizes(products, "product_id"), "pk_products", "fk_product"))
    no_null = F.lit(True)
    for c in KEY_COLUMNS:
        no_null = no_null & F.col(c).isNotNull()
    checks = [_total(F.when(F.col(c).isNull(), rows), f"not_null_{c}") for c in KEY_COLUMNS]
    checks += [_total(F.col(f"null_{c}"), f"not_null_{c}") for c in measures]
    checks.append(_total(F.when((rows > 1) | ~no_null, rows), "pk_daily_operations"))
    key_checks = []
    for column, sizes, primary, foreign in dimensions:
        known = sizes.select(F.col(column).alias(f"known_{column}"))
        groups = groups.join(known, F.col(column) == F.col(f"known_{column}"), "left")
        checks.append(_total(F.when(F.col(column).isNotNull() & F.col(f"known_{column}").isNull(), rows), foreign))
        key_checks.append(sizes.agg(_total(F.when((rows > 1) | F.col(column).isNull(), rows), primary)))
    names = [f"not_null_{c}" for c in NOT_NULL_COLUMNS]
    names += ["pk_stores", "pk_products", "pk_daily_operations", "fk_store", "fk_product"]
    one_row = side_by_side(groups.agg(*checks), *key_checks)
    return stack_rows(one_row, "constraint_name", names, [[name] for name in names], ["violating_rows"])


class ConstraintViolation(Exception):
    """Raised when a load would break the target model's constraints."""
