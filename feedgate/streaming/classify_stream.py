"""Classifying the staged feed continuously as increments land.

The stream reads the staged increments (customer_feed_raw, written by
incremental staging, ids increasing with arrival). Row-level rules (missing
product, unknown store, unmapped product, negative inventory) are evaluated
per row with stream-static joins against the dimensions. The duplicate-key
rule needs history, kept by a native streaming aggregation per business key:
rows seen, the first row (id, inventory text, row-level flags) and the largest
id. The state lives in the state store under the query's checkpoint and is
partially aggregated before its shuffle, so a hot key costs no more than any.

Each micro-batch receives the keys it touched. It reads its own rows back by
id range (ids grow with arrival), joins them with the keys that have several rows and
re-emits a key's first row when the key just stopped being unique. The output
is a change log; the newest record per row is that row's classification on the
prefix received so far. Running status totals are committed with every batch,
so they always equal the reconciliation report on the prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.columns import business_key
from feedgate.operators.classify import references
from feedgate.operators.lookup import stored
from feedgate.operators.rules import (
    STANDARD_RULES,
    apply_rules,
    reason_column,
    reference_values_for,
    status_column,
)
from feedgate.schema import KEY_COLUMNS, STAGED_FEED_SCHEMA
from feedgate.streaming import sink

ROW_RULES = [r for r in STANDARD_RULES if r.kind != "unique"]
ROW_FLAGS = [r.flag_name for r in ROW_RULES]
STATUSES = ("ACCEPT", "QUARANTINE", "REJECT")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ZERO_TOTALS = {"received": 0, "ACCEPT": 0, "QUARANTINE": 0, "REJECT": 0, "max_id": 0}

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("inventory_level", T.StringType()),
        T.StructField("missing_product_flag", T.IntegerType()),
        T.StructField("unknown_store_flag", T.IntegerType()),
        T.StructField("unmapped_product_flag", T.IntegerType()),
        T.StructField("negative_inventory_flag", T.IntegerType()),
        T.StructField("duplicate_key_flag", T.IntegerType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("primary_validation_reason", T.StringType()),
        T.StructField("previous_status", T.StringType()),
    ]
)
OUTPUT_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields if f.name != "previous_status"]


def staged_stream(spark: SparkSession, staged_data_glob: str) -> DataFrame:
    """The staged feed increments as a file stream."""
    return spark.readStream.schema(STAGED_FEED_SCHEMA).parquet(staged_data_glob)


def row_flags(staged: DataFrame, value_sets: dict) -> DataFrame:
    """Staged rows with the row-level flags and their key as one struct."""
    flagged = apply_rules(staged, ROW_RULES, value_sets=value_sets)
    return flagged.select(
        "source_row_id", *KEY_COLUMNS, "inventory_level", *ROW_FLAGS, business_key(*KEY_COLUMNS).alias("_key")
    )


def key_state(flagged_stream: DataFrame) -> DataFrame:
    """Per business key: rows seen, the first row and the largest id (streaming aggregation)."""
    first = F.struct("source_row_id", "inventory_level", *ROW_FLAGS)
    return flagged_stream.groupBy("_key").agg(
        F.count(F.lit(1)).alias("key_rows"),
        F.min_by(first, "source_row_id").alias("first_row"),
        F.max("source_row_id").alias("max_id"),
    )


def _with_outcome(df: DataFrame) -> DataFrame:
    status = status_column(STANDARD_RULES)
    return df.withColumn("validation_status", status).withColumn(
        "primary_validation_reason", reason_column(STANDARD_RULES, F.col("validation_status"))
    )


def batch_changes(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Change records of one batch: its own rows, plus first rows that became duplicates.

    ``repeated`` holds the updated keys that have several rows by now; a row of any other key is its only one.
    """
    new = rows.join(repeated.select("_key", "key_rows"), "_key", "left").withColumn(
        "duplicate_key_flag", F.when(F.col("key_rows") > 1, 1).otherwise(0)
    )
    new = _with_outcome(new).withColumn("previous_status", F.lit(None).cast("string"))
    per_key = (
        rows.select("_key").join(repeated.select("_key"), "_key", "left_semi")
        .groupBy("_key").agg(F.count(F.lit(1)).alias("batch_rows"))
    )
    turned = repeated.join(per_key, "_key").where(F.col("key_rows") - F.col("batch_rows") == 1)
    first = turned.select(
        F.col("first_row.source_row_id").alias("source_row_id"),
        *[F.col(f"_key.{c}").alias(c) for c in KEY_COLUMNS],
        F.col("first_row.inventory_level").alias("inventory_level"),
        *[F.col(f"first_row.{c}").alias(c) for c in ROW_FLAGS],
    )
    before = _with_outcome(first.withColumn("duplicate_key_flag", F.lit(0)))
    again = _with_outcome(
        before.select(*[c for c in before.columns if c not in ("validation_status", "primary_validation_reason")],
                      F.col("validation_status").alias("previous_status"))
        .withColumn("duplicate_key_flag", F.lit(1))
    )
    cols = [f.name for f in CHANGE_SCHEMA.fields]
    return new.select(*cols).unionByName(again.select(*cols))


def status_deltas(changes: DataFrame) -> dict:
    """How a batch of change records moves the received and per-status totals."""
    prev = F.col("previous_status")
    aggs = [F.count_if(prev.isNull()).alias("received")]
    for s in STATUSES:
        aggs.append((F.count_if(F.col("validation_status") == s) - F.count_if(prev == s)).alias(s))
    row = changes.agg(*aggs).first()
    return {k: int(row[k] or 0) for k in ("received", *STATUSES)}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, unless the session names a state store.

    There is one entry for each business key ever received, which the default store would hold in memory.
    A stream that goes on from a checkpoint keeps the store it began with.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def start_classification(
    spark: SparkSession, staged_data_glob: str, stores: DataFrame, products: DataFrame, out_root: str,
    checkpoint: str, available_now: bool = True,
):
    """Start the streaming classification; returns the StreamingQuery.

    Offsets and per-key state live in ``checkpoint``; change records and
    running totals are committed per batch under ``out_root``. The stream must
    see whole increments, as incremental staging writes them.
    """

    # Reference sets are built and size-checked once per start, not per batch.
    value_sets = reference_values_for(ROW_RULES, references(stores, products))
    # Totals of the last batch this query committed; the log is read only after a (re)start.
    last = {}

    def commit(updates: DataFrame, batch_id: int) -> None:
        # Most keys have one row, of which only the id is kept here.
        several = F.when(F.col("key_rows") > 1, F.struct("_key", "key_rows", "first_row"))
        updates = updates.select("max_id", several.alias("repeated")).persist()
        try:
            if last.get("batch_id") == batch_id - 1:
                previous = last["totals"]
            else:
                previous = sink.latest_totals(spark, out_root, before_batch=batch_id) or dict(ZERO_TOTALS)
            new_max = updates.agg(F.max("max_id")).first()[0]
            if new_max is None:
                return
            staged = spark.read.schema(STAGED_FEED_SCHEMA).parquet(staged_data_glob)
            mine = staged.where((F.col("source_row_id") > previous["max_id"]) & (F.col("source_row_id") <= new_max))
            repeated = stored(updates.where("repeated IS NOT NULL").select("repeated.*"), "repeated_stream_keys")
            path = sink.write_rows(batch_changes(row_flags(mine, value_sets), repeated), batch_id, out_root)
            delta = status_deltas(spark.read.schema(CHANGE_SCHEMA).parquet(path))
            totals = {k: previous[k] + delta[k] for k in ("received", *STATUSES)}
            totals["max_id"] = int(new_max)
            sink.commit_batch(spark, path, batch_id, out_root, totals)
            last.update(batch_id=batch_id, totals=totals)
        finally:
            updates.unpersist()

    flagged = row_flags(staged_stream(spark, staged_data_glob), value_sets)
    writer = key_state(flagged).writeStream.outputMode("update").foreachBatch(commit)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def current_classification(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row received so far with its newest classification.

    A row has one record, and a second one if a later batch repeated its key. Only the second ones
    are matched, so the others are read without being shuffled or sorted by all their fields.
    """
    records = sink.read_rows(spark, out_root, CHANGE_SCHEMA)
    changed = records.where(F.col("previous_status").isNotNull())
    unchanged = records.where(F.col("previous_status").isNull()).join(changed.select("source_row_id"), "source_row_id", "left_anti")
    return unchanged.select("source_row_id", *OUTPUT_COLUMNS[1:]).unionByName(changed.select("source_row_id", *OUTPUT_COLUMNS[1:]))


def current_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The running reconciliation totals after the newest committed batch."""
    totals = sink.latest_totals(spark, out_root) or dict(ZERO_TOTALS)
    received = totals["received"]
    values = [totals["ACCEPT"], totals["QUARANTINE"], totals["REJECT"]]
    row = (0, None, None, None, None) if received == 0 else (received, *values, received - sum(values))
    return spark.createDataFrame(
        [row],
        "total_received bigint, accepted_rows bigint, quarantined_rows bigint, rejected_rows bigint, "
        "unreconciled_rows bigint",
    )
