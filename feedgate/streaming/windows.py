"""Feed volume per business-date window, with a lateness bound.

Event time is the row's business date (strict ``yyyy-MM-dd``; other spellings
have no event time and are not windowed), taken as midnight in UTC. Rows dated in
the future aren't windowed either: one wrong year would close all windows for
good. The watermark trails the newest
business date seen by the lateness bound; a row whose window has already been
closed by the watermark is dropped rather than reopening it. Exceptions here
are rows failing a row-level rule, which is final when the row arrives; the
duplicate rule depends on later rows and is left to the classification stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.columns import iso_date_value
from feedgate.operators.classify import references
from feedgate.operators.rules import STANDARD_RULES, apply_rules
from feedgate.streaming import sink
from feedgate.streaming.classify_stream import staged_stream

ROW_RULES = [r for r in STANDARD_RULES if r.kind != "unique"]

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("received_rows", T.LongType()),
        T.StructField("exception_rows", T.LongType()),
    ]
)


def _utc_date(time: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def windowed_volume(
    staged: DataFrame, stores: DataFrame, products: DataFrame, window: str = "1 day", lateness: str = "7 days"
) -> DataFrame:
    """Rows and row-level exceptions per business-date window (a streaming aggregation)."""
    flagged = apply_rules(staged, ROW_RULES, references(stores, products))
    failed = F.greatest(*[F.col(r.flag_name) for r in ROW_RULES])
    event_time = F.timestamp_seconds(F.unix_date(iso_date_value("date")) * 86400)
    dated = flagged.select(event_time.alias("event_time"), failed.alias("failed")).where(
        F.col("event_time") <= F.current_timestamp()
    )
    counts = (
        dated.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window))
        .agg(F.count(F.lit(1)).alias("received_rows"), F.sum("failed").cast("long").alias("exception_rows"))
    )
    return counts.select(
        _utc_date(F.col("window.start")).alias("window_start"),
        _utc_date(F.col("window.end")).alias("window_end"),
        "received_rows",
        "exception_rows",
    )


def start_windowed_volume(
    spark: SparkSession, staged_data_glob: str, stores: DataFrame, products: DataFrame, out_root: str,
    checkpoint: str, window: str = "1 day", lateness: str = "7 days",
):
    """Start the windowed count in update mode; each batch commits the windows it changed."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch, batch_id, out_root)

    counts = windowed_volume(staged_stream(spark, staged_data_glob), stores, products, window, lateness)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Newest counts of every window emitted so far."""
    records = sink.read_rows(spark, out_root, WINDOW_SCHEMA)
    newest = records.groupBy("window_start", "window_end").agg(
        F.max_by(F.struct("received_rows", "exception_rows"), "batch_id").alias("r")
    )
    return newest.select("window_start", "window_end", "r.received_rows", "r.exception_rows").orderBy("window_start")
