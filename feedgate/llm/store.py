"""Results that later steps read more than once, and the rows that a decision leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.lookup import stored
from feedgate.session import shared_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def staying_rows(docs: DataFrame, mark: Column, stay: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``stay``, all columns as they are.

    ``stay`` has the ``doc_id`` and ``mark`` of rows, and how many (``copies``) of
    ``docs`` have both; ``mark`` is the expression for it. Null ids equal each
    other. Of several copies the one with the longest text stays.
    """
    # Stored, so that the planner knows its size and shuffles the texts only if it has to.
    stay = stored(stay.select(F.col("doc_id").alias("stay_id"), F.col("mark").alias("stay_mark"), "copies"), "staying")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), mark.alias("own_mark"))
    same = rows["own_id"].eqNullSafe(stay["stay_id"]) & (rows["own_mark"] == stay["stay_mark"])
    if stay.where("copies > 1").isEmpty():
        return rows.join(stay, same, "left_semi").select("row.*")
    once = rows.join(stay.where("copies = 1"), same, "left_semi").select("row.*")
    several = rows.join(stay.where("copies > 1"), same, "left_semi").groupBy("own_id", "own_mark")
    longest = F.max_by("row", F.struct(F.length("row.text"), "row.text"))
    return once.union(several.agg(longest.alias("row")).select("row.*"))
