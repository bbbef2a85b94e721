"""Where exceptions pile up: segments of the feed with far more of them than all around.

Segments are combinations of values in a few attributes. Rows are counted once for each full
combination; broader segments are added up from these counts. A narrower segment
never has more exceptions than a broader one, so combinations with a rare value aren't built at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import iso_date_value
from feedgate.operators.lookup import stored

ATTRIBUTES = ("sender_id", "store_id", "category", "month")


def exception_cells(classified: DataFrame, manifest: DataFrame) -> DataFrame:
    """``exception_rows`` and ``total_rows`` for each combination of sender, store, category and month.

    The sender is looked up for counts by file, not for each row.
    """
    month = F.when(iso_date_value("date").isNotNull(), F.substring("date", 1, 7)).alias("month")
    held = F.count_if(F.col("validation_status") != "ACCEPT").alias("exception_rows")
    by_file = classified.groupBy("feed_file", "store_id", "category", month).agg(held, F.count("*").alias("total_rows"))
    senders = manifest.select(F.col("feed_file").alias("listed_file"), "sender_id")
    sent = by_file.join(senders, by_file.feed_file == senders.listed_file, "left")
    return sent.groupBy(*ATTRIBUTES).agg(*(F.sum(c).alias(c) for c in ("exception_rows", "total_rows")))


def _chosen(mask: str) -> list:
    """The value of each attribute whose bit ``mask`` has, else NULL."""
    return [F.when(F.col(mask).bitwiseAND(1 << i) > 0, F.col(name)).alias(name) for i, name in enumerate(ATTRIBUTES)]


def exception_causes(cells: DataFrame, least_rows: int = 20, times: int = 2) -> DataFrame:
    """Segments with ``least_rows`` exceptions whose share is ``times`` that of every broader segment.

    ``cells`` comes from ``exception_cells``. A segment fixes the values of one to four
    attributes, NULL being a value too; the others are NULL in its row. The whole feed is the
    broadest segment.
    """
    cells = stored(cells, "exception_cells")
    everything = (1 << len(ATTRIBUTES)) - 1
    frequent = []
    for i, name in enumerate(ATTRIBUTES):
        often = cells.groupBy(F.col(name).alias(f"often_{name}")).agg(F.sum("exception_rows").alias("rows"))
        often = stored(often.where(F.col("rows") >= least_rows).drop("rows"), "frequent_values")
        cells = cells.join(often.withColumn(f"bit_{i}", F.lit(1 << i)), F.col(name).eqNullSafe(F.col(f"often_{name}")), "left")
        frequent.append(F.coalesce(f"bit_{i}", F.lit(0)))
    allowed = reduce(lambda a, b: a + b, frequent)
    masks = F.filter(F.sequence(F.lit(0), F.lit(everything)), lambda m: m.bitwiseAND(F.bitwise_not(allowed)) == 0)
    segments = (
        cells.withColumn("fixed", F.explode(masks))
        .groupBy("fixed", *_chosen("fixed"))
        .agg(*(F.sum(c).alias(c) for c in ("exception_rows", "total_rows")))
        .where(F.col("exception_rows") >= least_rows)
    )
    segments = stored(segments, "exception_segments")

    narrower = segments.where("fixed > 0").withColumn("fewer", F.explode(F.sequence(F.lit(0), F.col("fixed") - 1)))
    narrower = narrower.where(F.col("fewer").bitwiseAND(F.bitwise_not("fixed")) == 0)
    key = F.struct("fixed", *ATTRIBUTES)
    broader = segments.select(
        key.alias("around"), F.col("exception_rows").alias("around_exceptions"), F.col("total_rows").alias("around_total")
    )
    pairs = narrower.join(broader, F.struct(F.col("fewer").alias("fixed"), *_chosen("fewer")) == F.col("around"))
    stands_out = F.col("exception_rows") * F.col("around_total") >= times * F.col("around_exceptions") * F.col("total_rows")
    found = pairs.groupBy("fixed", *ATTRIBUTES, "exception_rows", "total_rows").agg(F.every(stands_out).alias("stands_out"))
    names = F.array(*(F.when(F.col("fixed").bitwiseAND(1 << i) > 0, F.lit(n)) for i, n in enumerate(ATTRIBUTES)))
    return found.where("stands_out").select(
        F.array_compact(names).alias("attributes"), *ATTRIBUTES, "exception_rows", "total_rows",
        (F.col("exception_rows") / F.col("total_rows")).alias("exception_share"),
    )
