"""Joins against reference sets that are stored first, so that the planner knows their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.session import work_dir


# Rows that one task sorts or groups; wide feed rows of this number take about 100 MB.
ROWS_PER_TASK = 200_000
# Short tables are worked on in parallel too.
FEWEST_TASKS = 8


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` are shuffled to, so that none needs more memory when there are more rows."""
    return max(FEWEST_TASKS, -(-rows // ROWS_PER_TASK))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Joins with it need no hint: the planner knows its size in bytes and picks
    the join from that, and what built it isn't run again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_by_row(df: DataFrame) -> DataFrame:
    """``df``, about as long as what it is joined with, so that both are shuffled and neither is broadcast.

    A few columns of a stored table look small to the planner: it goes by the size
    of files, in which ids and statuses take a fraction of the memory they need.
    """
    return df.hint("merge")


def reference_values(ref: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` as a one-column frame ``alias``."""
    return ref.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def reference_sets(references, pairs) -> dict:
    """Distinct values of each (table, column) pair, computed together and stored once.

    All sets are written to the shared folder together (they are small next to
    the feed), so every later join reads the stored copy instead of the source.
    Returns {(table, column): frame with one string column ``_ref``}.
    """
    pairs = list(dict.fromkeys(pairs))
    if not pairs:
        return {}
    parts = [
        references[table].select(F.lit(i).alias("_set"), F.col(column).cast("string").alias("_ref"))
        for i, (table, column) in enumerate(pairs)
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    sets = stored(union.where(F.col("_ref").isNotNull()).distinct(), "reference_sets")
    return {pair: sets.where(F.col("_set") == i).select("_ref") for i, pair in enumerate(pairs)}


def mark_hits(df: DataFrame, target: str, values: DataFrame, hit_col: str) -> DataFrame:
    """Add boolean ``hit_col``: True where ``target`` equals a value of a distinct ``_ref`` set."""
    key = f"{hit_col}_value"
    marked = values.select(F.col("_ref").alias(key), F.lit(True).alias(hit_col))
    joined = df.join(marked, F.col(target) == F.col(key), "left")
    return joined.drop(key).withColumn(hit_col, F.coalesce(F.col(hit_col), F.lit(False)))
