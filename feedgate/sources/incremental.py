"""Incremental staging: stage landed feed files as they arrive, each once and whole.

Each run picks the landed files not yet staged, in (received_at, feed_file)
order, numbers their lines after the largest id staged so far, writes them as
a new increment together with the list of files it holds, appends one commit
record, and moves the increment to where readers and streams look. A run stopped
before its commit leaves nothing visible, so the next run starts again from the
first unstaged file with the same ids; one stopped after it is finished then.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.operators.lookup import stored
from feedgate.schema import STAGED_FEED_SCHEMA
from feedgate.session import new_version_id
from feedgate.sources.staging import staged_feed

INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("increment", T.StringType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("files_path", T.StringType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
    ]
)


def _move_in(spark: SparkSession, increment: str, root: str) -> None:
    """Move a finished increment to where readers and streams look; nothing to do if it is there."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source, target = paths(f"{root}/writing/{increment}"), paths(f"{root}/data/{increment}")
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) or not files.exists(source):
        return
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def _record(spark: SparkSession, root: str, record: tuple) -> None:
    """Add one increment to the log; from then on its files count as staged."""
    spark.createDataFrame([record], INCREMENT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_increments")


def increments(spark: SparkSession, root: str) -> list:
    """Committed increments, oldest first (one small record per run).

    If the last run died after its record was written, its data is moved in now.
    """
    try:
        log = spark.read.schema(INCREMENT_SCHEMA).json(f"{root}/_increments")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    done = log.orderBy("last_id").collect()
    if done:
        _move_in(spark, done[-1]["data_path"].rsplit("/", 1)[-1], root)
    return done


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Every staged file with its rows and id range."""
    done = increments(spark, root)
    if not done:
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(*[r["files_path"] for r in done])


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """customer_feed_raw as staged so far (committed increments only)."""
    done = increments(spark, root)
    if not done:
        return spark.createDataFrame([], STAGED_FEED_SCHEMA)
    return spark.read.schema(STAGED_FEED_SCHEMA).parquet(*[r["data_path"] for r in done])


def pending_files(landing: DataFrame, root: str) -> DataFrame:
    """Landed files not yet staged, with their arrival time."""
    spark = landing.sparkSession
    files = landing.groupBy("feed_file").agg(F.min("received_at").alias("received_at"))
    return files.join(staged_files(spark, root).select("feed_file"), "feed_file", "left_anti")


def stage_new_files(landing: DataFrame, root: str, max_files: int | None = None) -> int:
    """Stage the next unstaged files (all, or the first ``max_files``); returns how many."""
    spark = landing.sparkSession
    done = increments(spark, root)
    last_id = max((r["last_id"] for r in done), default=0)
    pending = pending_files(landing, root).where(F.col("feed_file").isNotNull())
    if max_files is not None:
        pending = pending.orderBy("received_at", "feed_file").limit(max_files)
    # Stored, or every read of the new rows would look through all landed lines for them again.
    pending = stored(pending.select("feed_file"), "pending_files")
    if pending.isEmpty():
        return 0
    rows = landing.join(pending, "feed_file", "left_semi")
    increment = new_version_id()
    data_path = f"{root}/data/{increment}"
    files_path = f"{root}/files/{increment}"
    # Streams list the data folder, so an increment only appears there once it is recorded, and whole.
    writing_path = f"{root}/writing/{increment}"
    staged_feed(rows, start=last_id).write.mode("errorifexists").parquet(writing_path)
    written = spark.read.schema(STAGED_FEED_SCHEMA).parquet(writing_path)
    files = written.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("source_row_id").alias("first_id"), F.max("source_row_id").alias("last_id")
    )
    files.write.mode("errorifexists").parquet(files_path)
    summary = spark.read.schema(FILES_SCHEMA).parquet(files_path).agg(
        F.count(F.lit(1)).alias("n"), F.max("last_id").alias("last_id")
    ).first()
    _record(spark, root, (increment, data_path, files_path, int(summary["last_id"]), time.time_ns()))
    _move_in(spark, increment, root)
    return int(summary["n"])


def incremental_stage_files(landing: DataFrame, root: str, files_per_run: int | None = None) -> DataFrame:
    """Run staging until every landed file is staged; return customer_feed_raw."""
    while stage_new_files(landing, root, files_per_run) > 0:
        pass
    return read_staged(landing.sparkSession, root)
