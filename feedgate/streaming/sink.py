"""An exactly-once batch sink for ``foreachBatch``: one commit record per batch id.

Each micro-batch writes its rows to a new folder, then appends a commit record
carrying its batch id and any running totals. A batch replayed after a failure
writes a new folder and a new record for the same batch id; readers keep the
newest record per batch id, so nothing is counted twice and nothing written
earlier has to be deleted.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.session import new_version_id

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("totals", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)


def _log(root: str) -> str:
    return f"{root}/_batches"


def batches(spark: SparkSession, root: str) -> DataFrame:
    """The newest commit record of every batch id."""
    try:
        log = spark.read.schema(BATCH_SCHEMA).json(_log(root))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], BATCH_SCHEMA)
        raise
    newest = log.groupBy("batch_id").agg(F.max_by(F.struct("path", "totals", "committed_ns"), "committed_ns").alias("b"))
    return newest.select("batch_id", "b.path", "b.totals", "b.committed_ns")


def write_rows(batch: DataFrame, batch_id: int, root: str) -> str:
    """Write one micro-batch's rows to a new folder, seen by no reader until it is committed."""
    path = f"{root}/rows/{batch_id:012d}-{new_version_id()}"
    batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("errorifexists").parquet(path)
    return path


def commit_batch(spark: SparkSession, path: str, batch_id: int, root: str, totals: dict | None = None) -> None:
    """Make the rows in ``path`` those of ``batch_id``, together with the running totals."""
    record = [(int(batch_id), path, json.dumps(totals) if totals is not None else None, time.time_ns())]
    spark.createDataFrame(record, BATCH_SCHEMA).coalesce(1).write.mode("append").json(_log(root))


def write_batch(batch: DataFrame, batch_id: int, root: str, totals: dict | None = None) -> str:
    """Store one micro-batch's rows and commit them under ``batch_id``."""
    path = write_rows(batch, batch_id, root)
    commit_batch(batch.sparkSession, path, batch_id, root, totals)
    return path


def read_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every committed batch, with their batch id."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    paths = [r["path"] for r in batches(spark, root).select("path").collect()]  # one small record per batch
    if not paths:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(*paths)


def latest_totals(spark: SparkSession, root: str, before_batch: int | None = None) -> dict | None:
    """Running totals of the newest committed batch (optionally before a batch id)."""
    log = batches(spark, root).where(F.col("totals").isNotNull())
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    row = log.orderBy(F.col("batch_id").desc()).select("totals").first()
    return None if row is None else json.loads(row["totals"])
