"""Reconciliation totals that follow the feed file by file.

Each file's rows are judged and counted by business key once. From then on, adding or withdrawing
the file only adds or subtracts its counts: per key they say how many rows are there now, and so whether
its rows are repeated. Key counts and totals change in one commit, which also says how far
the changes were applied; a run that stopped goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.operators.delivery import resent_files
from feedgate.operators.lookup import stored
from feedgate.operators.reconcile import key_rollup
from feedgate.plans.warehouse import Warehouse
from feedgate.schema import KEY_COLUMNS
from feedgate.sources.staging import number_rows

_COUNTS = ("key_rows", "rows_any", "rows_reject")
_KEY = T.StructField("_key", T.StructType([T.StructField(c, T.StringType()) for c in KEY_COLUMNS]))
FILE_COUNTS_SCHEMA = T.StructType([T.StructField("feed_file", T.StringType()), _KEY, *(T.StructField(c, T.LongType()) for c in _COUNTS)])
KEY_COUNTS_SCHEMA = T.StructType(FILE_COUNTS_SCHEMA.fields[1:])
STATUS_TOTALS = ("total_received", "accepted_rows", "quarantined_rows", "rejected_rows")
TOTALS_SCHEMA = T.StructType(
    [T.StructField("change_no", T.LongType()), T.StructField("action", T.StringType()), T.StructField("feed_file", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in STATUS_TOTALS]
)


def file_changes(staged: DataFrame) -> DataFrame:
    """``change_no``, ``action`` and ``feed_file``: every file is added as it arrived, then resent ones are withdrawn."""
    order = ["arrived_at", "feed_file"]
    files = stored(staged.groupBy("feed_file").agg(F.min("received_at").alias("arrived_at")), "arrived_files")
    added = number_rows(files, order, "change_no").withColumn("action", F.lit("ADD"))
    resent = files.join(resent_files(staged).select("feed_file").distinct(), "feed_file", "left_semi")
    withdrawn = number_rows(resent, order, "change_no", start=files.count()).withColumn("action", F.lit("WITHDRAW"))
    return stored(added.union(withdrawn).select("change_no", "action", "feed_file"), "file_changes")


def store_file_counts(staged: DataFrame, references: dict[str, DataFrame], warehouse: Warehouse) -> None:
    """Judge each row by the rules that need no other row, and keep the counts of every file by key."""
    counts = key_rollup(staged, references, by=("feed_file",))
    warehouse.publish(counts.select(*(F.col(f.name).cast(f.dataType) for f in FILE_COUNTS_SCHEMA.fields)), "running_file_counts")


def _status_totals() -> dict:
    """What a key's counts add to each total: all its rows are quarantined once there are several, but for rejected ones."""
    rows, failing, rejected = (F.col(c) for c in _COUNTS)
    accepted = F.when(rows == 1, rows - failing).otherwise(0)
    return dict(zip(STATUS_TOTALS, (rows, accepted, rows - accepted - rejected, rejected), strict=True))


def _current(spark: SparkSession, warehouse: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    if warehouse.latest_path(spark, name) is None:
        return spark.createDataFrame([], schema)
    return warehouse.read(spark, name, schema)


def running_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The totals after every change applied so far."""
    return _current(spark, warehouse, "running_totals", TOTALS_SCHEMA)


def apply_changes(spark: SparkSession, warehouse: Warehouse, changes: DataFrame) -> None:
    """Bring the stored totals up to date with those of ``changes`` that weren't applied before.

    A key's counts are added up in the order of the changes, each of which brings at most one row
    for a key. Only keys of the changed files are looked at.
    """
    totals = running_totals(spark, warehouse)
    last = totals.agg(F.max(F.struct(*TOTALS_SCHEMA.names))).first()[0]
    done, before = (last.change_no, last) if last else (0, dict.fromkeys(STATUS_TOTALS, 0))
    new = changes.where(F.col("change_no") > done)
    if new.isEmpty():
        return
    sign = F.when(F.col("action") == "ADD", 1).otherwise(-1)
    counts = warehouse.read(spark, "running_file_counts", FILE_COUNTS_SCHEMA)
    moved = stored(
        new.join(counts, "feed_file").select("change_no", "_key", *((sign * F.col(c)).cast("long").alias(c) for c in _COUNTS)),
        "changed_counts",
    )
    state = _current(spark, warehouse, "running_key_counts", KEY_COUNTS_SCHEMA)
    touched = state.join(moved.select("_key").distinct(), "_key", "left_semi")
    steps = touched.select(F.lit(done).cast("long").alias("change_no"), "_key", *_COUNTS).union(moved)

    by_key = Window.partitionBy("_key").orderBy("change_no")
    steps = steps.select("change_no", "_key", *(F.sum(c).over(by_key).alias(c) for c in _COUNTS))
    steps = steps.select("change_no", "_key", *(value.alias(name) for name, value in _status_totals().items()))
    steps = steps.select("change_no", *((F.col(c) - F.coalesce(F.lag(c).over(by_key), F.lit(0))).alias(c) for c in STATUS_TOTALS))
    changed = steps.where(F.col("change_no") > done).groupBy("change_no").agg(*(F.sum(c).alias(c) for c in STATUS_TOTALS))
    # One row for each changed file.
    so_far = Window.orderBy("change_no")
    after = new.join(changed, "change_no").select(
        *new.columns, *((F.sum(c).over(so_far) + before[c]).cast("long").alias(c) for c in STATUS_TOTALS)
    )
    left = state.union(moved.drop("change_no")).groupBy("_key").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    paths = {
        "running_key_counts": warehouse.write_version(left.where(F.col("key_rows") > 0), "running_key_counts"),
        "running_totals": warehouse.write_version(totals.union(after.select(*totals.columns)), "running_totals"),
    }
    warehouse.commit(spark, paths)
