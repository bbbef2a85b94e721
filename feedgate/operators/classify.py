"""Classification of staged feed rows with the standard five retail rules.

Rule table (first failure decides the reason):

1. missing_product_flag: product id is NULL -> REJECT, "Missing Product ID"
2. unknown_store_flag: store id not NULL and not a known store -> QUARANTINE, "Unknown Store"
3. unmapped_product_flag: product id not NULL and not a known product -> QUARANTINE, "Unmapped Product"
4. negative_inventory_flag: inventory, trimmed, reads as a number below 0 -> QUARANTINE, "Negative Inventory"
5. duplicate_key_flag: (date, store id, product id) held by 2+ rows, NULLs equal -> QUARANTINE,
   "Duplicate Business Key"; every member of the group is flagged.

Ids are compared as exact text: no trimming, case folding or date parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import severity_rank
from feedgate.operators.rules import (
    STANDARD_RULES,
    Rule,
    apply_rules,
    reason_column,
    status_column,
    total_failures_column,
)
from feedgate.schema import FEED_COLUMNS, FLAG_COLUMNS

_DUPLICATE_RULE = STANDARD_RULES[4]


def references(stores: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Reference sets of the standard rules, by the names rules refer to them."""
    return {"stores": stores, "products": products}


def flag_feed(staged: DataFrame, stores: DataFrame, products: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Staged rows with the five flags and ``key_occurrence_count``."""
    flagged = apply_rules(staged, rules, references(stores, products), keep_key_counts=True)
    return flagged.withColumnRenamed(_DUPLICATE_RULE.count_column, "key_occurrence_count")


def with_outcome(flagged: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Add ``validation_status`` and ``primary_validation_reason``."""
    status = status_column(rules)
    return flagged.withColumn("validation_status", status).withColumn(
        "primary_validation_reason", reason_column(rules, F.col("validation_status"))
    )


def classify(staged: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged row with flags, key count, status and reason (all staged columns kept)."""
    return with_outcome(flag_feed(staged, stores, products))


def classify_feed(staged: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """One row per staged row: id, key, inventory text, five flags, status and reason."""
    return classify(staged, stores, products).select(
        "source_row_id",
        "date",
        "store_id",
        "product_id",
        "inventory_level",
        *FLAG_COLUMNS,
        "validation_status",
        "primary_validation_reason",
    )


def classified_table(staged: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The stored form: row id, the 15 fields as staged, flags, key count and status."""
    return classify(staged, stores, products).select(
        "source_row_id",
        *FEED_COLUMNS,
        "missing_product_flag",
        "unknown_store_flag",
        "unmapped_product_flag",
        "negative_inventory_flag",
        "key_occurrence_count",
        "duplicate_key_flag",
        "validation_status",
    )


def classified_feed(classified: DataFrame) -> DataFrame:
    """Every row with flags, status and reason: rejected first, then quarantined, then accepted, by row id."""
    return classified.select(
        "source_row_id",
        "date",
        "store_id",
        "product_id",
        "inventory_level",
        *FLAG_COLUMNS,
        "validation_status",
        "primary_validation_reason",
    ).orderBy(severity_rank("validation_status"), "source_row_id")


def failing_rows(classified: DataFrame) -> DataFrame:
    """Rows failing at least one rule, most failures first, then by row id."""
    total = total_failures_column(STANDARD_RULES).alias("total_validation_failures")
    return (
        classified.select(
            "source_row_id", "date", "store_id", "product_id", "inventory_level", *FLAG_COLUMNS, total
        )
        .where(F.col("total_validation_failures") > 0)
        .orderBy(F.col("total_validation_failures").desc(), F.col("source_row_id"))
    )


def exception_report(classified: DataFrame) -> DataFrame:
    """Quarantined and rejected rows with file and line, for the sender to fix."""
    total = total_failures_column(STANDARD_RULES).alias("total_validation_failures")
    return (
        classified.where(F.col("validation_status") != "ACCEPT")
        .select(
            "source_row_id",
            "feed_file",
            "line_no",
            "date",
            "store_id",
            "product_id",
            "validation_status",
            "primary_validation_reason",
            total,
        )
        .orderBy("feed_file", "line_no", "source_row_id")
    )
