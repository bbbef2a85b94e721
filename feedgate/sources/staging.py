"""Staging the landed feed: missing-value tokens, arrival positions, storage.

Staging keeps every landed line, including lines that landed twice, keeps the
text exactly as sent, and reads the usual spreadsheet missing-value tokens as
NULL. Each row gets ``source_row_id``, its 1-based position in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.operators.lookup import stored, tasks_for
from feedgate.schema import ARRIVAL_ORDER, FEED_COLUMNS
from feedgate.session import work_dir

# Field texts read as missing, matched exactly (case-sensitive, untrimmed):
# the default missing-value markers of common CSV readers.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Lines of one file that are numbered together.
LINES_PER_BLOCK = 50_000

_POINTER = "_row_pointer"
_PART = "_row_part"


def missing_as_null(c: str, tokens=MISSING_VALUE_TOKENS) -> Column:
    """The field, or NULL when it is NULL or one of the missing-value tokens."""
    return F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c)


def stage_fields(landing: DataFrame, tokens=MISSING_VALUE_TOKENS) -> DataFrame:
    """Landed lines with missing tokens read as NULL; lineage columns kept.

    Lazy and narrow: no shuffle, so reports that need no row position read the
    feed in one pass.
    """
    lineage = [c for c in ("feed_file", "line_no", "received_at") if c in landing.columns]
    return landing.select(*lineage, *[missing_as_null(c, tokens) for c in FEED_COLUMNS])


def sort_spreading_ties(df: DataFrame, order_cols) -> DataFrame:
    """A global sort by ``order_cols`` in which rows equal in every order column keep input order.

    The input order acts as a last sort key, so the range partitioner can cut
    a very large group of identical rows (a line landed many times) into
    several tasks instead of sending it whole to one.
    """
    tiebreak = "_input_order"
    return df.withColumn(tiebreak, F.monotonically_increasing_id()).orderBy(*order_cols, tiebreak).drop(tiebreak)


def number_rows(df: DataFrame, order_cols, id_col: str = "source_row_id", start: int = 0) -> DataFrame:
    """Add ``id_col``: the 1-based position of each row in ``order_cols`` order, plus ``start``.

    Rows are range-partitioned and sorted (a distributed sort, so no task holds
    more than its range) and tagged with their partition and place in it. The
    tagged rows are written once as Parquet below the shared folder, which
    cuts the lineage: every later read sees exactly the same tags, even after
    an executor is lost. Per-partition row counts (one row per partition, so
    bounded by the partition count) become running offsets, broadcast back.
    Rows equal in every order column take adjacent positions, in input
    order: a per-row tiebreaker from the input lets the range partitioner
    split even a very large group of identical rows across tasks.
    """
    spark = df.sparkSession
    tagged = sort_spreading_ties(df, order_cols).withColumn(_POINTER, F.monotonically_increasing_id())
    path = work_dir(spark, "row_numbers")
    tagged.write.mode("errorifexists").parquet(path)
    frozen = spark.read.schema(tagged.schema).parquet(path)
    part = F.shiftright(F.col(_POINTER), 33)
    counts = frozen.groupBy(part.alias(_PART)).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(_POINTER).alias("_first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, "_first", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + F.lit(start)).alias("_offset")
    )
    numbered = frozen.join(F.broadcast(offsets), part == F.col(_PART))
    row_id = F.col("_offset") + F.col(_POINTER) - F.col("_first") + F.lit(1)
    return numbered.select(row_id.cast("long").alias(id_col), *df.columns)


def _number_lines(lines: DataFrame, start: int) -> DataFrame:
    """Add ``source_row_id``: the 1-based position of each landed line in arrival order, plus ``start``.

    Lines are counted in blocks, each a part of one file, so that the blocks before it
    tell where a block's positions start. Only the lines of a block are then sorted, and a task
    gets about as many lines however long the feed is. Copies of a line keep input order.
    """
    received_at, feed_file, line_no = ARRIVAL_ORDER
    part = F.floor(F.col(line_no) / LINES_PER_BLOCK).alias("part")
    placed = lines.withColumn("_block", F.struct(received_at, feed_file, part))
    # One row for each file, or for each part of a long one.
    counts = stored(placed.groupBy("_block").agg(F.count(F.lit(1)).alias("_lines")), "feed_blocks")
    total = counts.agg(F.sum("_lines")).first()[0] or 0
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) + F.lit(start)).alias("_start"))
    in_block = Window.partitionBy("_block").orderBy(line_no, "_input_order")
    return (
        placed.withColumn("_input_order", F.monotonically_increasing_id())
        .repartition(tasks_for(total), "_block")
        .join(starts, "_block")
        .select((F.col("_start") + F.row_number().over(in_block)).cast("long").alias("source_row_id"), *lines.columns)
    )


def staged_feed(landing: DataFrame, start: int = 0, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """The staged feed with ``source_row_id`` in arrival order, not yet stored.

    Reports that need some of the fields name them, and only those are sorted. Callers
    that read the result more than once store it, or it is numbered each time.
    """
    fields = stage_fields(landing).select(*ARRIVAL_ORDER, *columns)
    return _number_lines(fields, start).select("source_row_id", "feed_file", "line_no", *columns)
