"""Which text columns draw their values from which others."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Percentage of a column's rows whose values the other column must hold.
LEAST_PERCENT = 95


def _column_values(name: str, table: DataFrame) -> DataFrame:
    """Each value of each text column of ``table``, with its number of rows."""
    texts = [c for c, kind in table.dtypes if kind == "string"]
    cells = F.array(*(F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.col(c).alias("value")) for c in texts))
    rows = table.select(F.explode(cells).alias("cell")).select("cell.*").where("value is not null")
    return rows.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("rows"))


def column_references(tables: Mapping[str, DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Ordered pairs of text columns where the second holds the values of nearly all rows of the first.

    Values compare as exact text; NULLs are left out, and a column without values is in no pair.

    Columns aren't joined pair by pair. Each distinct value is brought together
    with the set of columns that hold it, and values with the same set are
    added up. Pairs are formed from these few sums, so their number depends on the
    columns, not on the data.
    """
    values = reduce(DataFrame.union, (_column_values(name, table) for name, table in tables.items()))
    column = F.struct("table", "column")
    holders = values.groupBy("value").agg(F.collect_list(F.struct(column.alias("holder"), "rows")).alias("held"))
    holder_set = F.array_sort(F.col("held.holder")).alias("holders")
    sums = (
        holders.select(holder_set, F.explode("held").alias("own"))
        .groupBy("holders", F.col("own.holder").alias("from"))
        .agg(F.sum("own.rows").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    )
    pairs = sums.select("from", "rows", "distinct", F.explode("holders").alias("to"))
    matched = pairs.groupBy("from", "to").agg(F.sum("rows").alias("matched_rows"), F.sum("distinct").alias("matched_values"))
    # Every value of a column is in that column: its pair with itself holds the totals.
    totals = matched.where(F.col("from") == F.col("to")).select(
        F.col("from").alias("whole"), F.col("matched_rows").alias("value_rows"), F.col("matched_values").alias("all_values")
    )
    return (
        matched.where(F.col("from") != F.col("to"))
        .join(totals, F.col("from") == F.col("whole"))
        .where(F.col("matched_rows") * 100 >= F.col("value_rows") * least_percent)
        .select(
            F.col("from.table").alias("from_table"),
            F.col("from.column").alias("from_column"),
            F.col("to.table").alias("to_table"),
            F.col("to.column").alias("to_column"),
            "value_rows",
            "matched_rows",
            (F.col("matched_rows") / F.col("value_rows")).alias("coverage"),
            (F.col("all_values") - F.col("matched_values")).alias("unmatched_values"),
        )
    )
