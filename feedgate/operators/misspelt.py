"""Known ids that are one or two typing errors away from unknown ones.

Two texts that are at most two edits apart have a common remainder once up to two characters are deleted from
each. So ids are looked up by their remainders, and only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.operators.lookup import reference_values, stored

EDITS = 2


def _one_less(text: Column) -> Column:
    """All texts that are left when one character is deleted."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def remainders(text: Column) -> Column:
    """``text`` and all that is left of it when up to EDITS characters are deleted."""
    found = F.array(text)
    for _ in range(EDITS):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, _one_less))))
    return found


def misspelt_ids(staged: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """The nearest known ids of each unknown one: ``id_column``, ``feed_value``, ``known_id``, ``edit_distance``.

    ``known`` maps an id column to the frame that holds its known values. Distance counts characters inserted, deleted
    or replaced. All known ids at the smallest distance are listed; an id without one within two edits has no row.
    """
    found = None
    for column, frame in known.items():
        right = stored(reference_values(frame, column, "known_id"), "known_ids")
        longest = right.agg(F.coalesce(F.max(F.length("known_id")), F.lit(0))).first()[0]
        # A longer text can't be near any known id.
        used = staged.select(F.col(column).alias("feed_value")).where(F.length("feed_value") <= longest + EDITS).distinct()
        unknown = used.join(right, used.feed_value == right.known_id, "left_anti")
        left = unknown.withColumn("remainder", F.explode(remainders(F.col("feed_value"))))
        pairs = left.join(right.withColumn("remainder", F.explode(remainders(F.col("known_id")))), "remainder")
        near = pairs.select(F.lit(column).alias("id_column"), "feed_value", "known_id").distinct()
        found = near if found is None else found.union(near)
    distance = F.levenshtein("feed_value", "known_id")
    nearest = F.min("edit_distance").over(Window.partitionBy("id_column", "feed_value"))
    close = found.withColumn("edit_distance", distance).where(F.col("edit_distance") <= EDITS).withColumn("nearest", nearest)
    return close.where("edit_distance = nearest").drop("nearest")
