"""Lasting shifts in how many rows a store sends each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.columns import iso_date_value

#: Days before a break, and from it on, whose levels are compared.
SPAN = 28


def _median(ordered: Column, size: int) -> Column:
    """The mean of the two middle values of an ordered array with an even ``size``."""
    return (F.get(ordered, F.lit(size // 2 - 1)) + F.get(ordered, F.lit(size // 2))) / 2


def _distance(values: Column, level: Column) -> Column:
    """The sum of the values' distances from ``level``."""
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + F.abs(v - level))


def daily_volume(staged: DataFrame) -> DataFrame:
    """Rows per store and ``day`` (days since 1970), from rows with a store and a valid date."""
    day = F.unix_date(iso_date_value("date")).alias("day")
    rows = staged.select("store_id", day).where(F.col("store_id").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("volume"))


def _days_around(volumes: DataFrame, span: int) -> DataFrame:
    """``volumes`` with its missing days (volume 0) as far as one with rows is within ``span`` days.

    A misdated row can lie centuries off. The days between need no row of their
    own: nothing changes where all days are empty.
    """
    by_day = Window.partitionBy("store_id").orderBy("day")
    after = F.lead("day").over(by_day)
    day, following = F.col("day"), F.col("following")
    head_end = F.least(day + span, following - 1)
    tail_start = F.greatest(head_end + 1, following - span)

    def days(start: Column, end: Column) -> Column:
        return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))

    gaps = volumes.select("store_id", "day", after.alias("following")).where("following > day + 1")
    empty = gaps.select(
        "store_id", F.explode(F.concat(days(day + 1, head_end), days(tail_start, following - 1))).alias("day")
    )
    return volumes.unionByName(empty.withColumn("volume", F.lit(0).cast("long")))


def volume_breaks(volumes: DataFrame, span: int = SPAN) -> DataFrame:
    """The dates on which a store's daily volume moves to another level and stays there.

    A day's levels are the medians of the ``span`` days before it and of the
    ``span`` days from it on; days without rows count as 0. It is a candidate
    if the levels differ by half the larger one or more. Of candidates less than ``span``
    days apart, the one whose two levels describe the days best stays: it
    lowers the sum of distances from the median most. The earlier one wins a tie.

    ``volumes`` has one row per store and day, so a store's windows span its days, however
    many rows it sent. Days closer than ``span`` to a store's first or last one are no candidates.
    """
    store = Window.partitionBy("store_id")
    by_day = store.orderBy("day")

    def volumes_between(first: int, last: int) -> Column:
        """The volumes of these days in rising order; absent days are empty ones."""
        present = F.collect_list("volume").over(by_day.rangeBetween(first, last))
        absent = F.array_repeat(F.lit(0).cast("long"), F.lit(last - first + 1) - F.size(present))
        return F.array_sort(F.concat(present, absent))

    levels = (
        _days_around(volumes, span)
        .withColumns({"first_day": F.min("day").over(store), "last_day": F.max("day").over(store)})
        .withColumns({"before": volumes_between(-span, -1), "after": volumes_between(0, span - 1)})
        .where((F.col("day") >= F.col("first_day") + span) & (F.col("day") + (span - 1) <= F.col("last_day")))
        .withColumns({"level_before": _median(F.col("before"), span), "level_after": _median(F.col("after"), span)})
    )
    shift = F.abs(F.col("level_after") - F.col("level_before"))
    candidates = levels.where((shift > 0) & (2 * shift >= F.greatest("level_before", "level_after")))
    both = F.array_sort(F.concat("before", "after"))
    gain = (
        _distance(both, _median(both, 2 * span))
        - _distance(F.col("before"), F.col("level_before"))
        - _distance(F.col("after"), F.col("level_after"))
    )
    rank = F.struct(gain.alias("gain"), (-F.col("day")).alias("earlier"))
    ranked = candidates.select("store_id", "day", "level_before", "level_after", rank.alias("rank"))
    best = F.max("rank").over(by_day.rangeBetween(1 - span, span - 1))
    return (
        ranked.withColumn("best", best)
        .where("rank = best")
        .select("store_id", F.date_from_unix_date("day").alias("break_date"), "level_before", "level_after")
    )
