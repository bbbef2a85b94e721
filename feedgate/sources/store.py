"""Published tables: write new versions, then record them in one commit log.

A warehouse folder holds one subfolder per table, with one folder per written
version, and a ``_commits`` log for all tables. A commit names the new version of
one or more tables in a single log file, so tables that belong together change
together for every reader. A write that fails part way is never seen, and nothing
that an earlier run wrote has to be deleted. Stale versions can be removed by
retention tooling.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.session import new_version_id

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)


def write_version(df: DataFrame, root: str, table: str, partition_by=None) -> str:
    """Write ``df`` as a new, not yet visible version of ``table``; returns its folder."""
    path = f"{root}/{table}/versions/{new_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, paths: Mapping[str, str]) -> None:
    """Make the given versions (table name to folder) current, all at once."""
    now = time.time_ns()
    records = [(table, path, now) for table, path in paths.items()]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_commits")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a warehouse folder (empty when nothing was committed)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")
    except Exception as err:  # a folder without commits has no log
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def latest_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the current version of ``table``, or None if it was never committed."""
    log = commits(spark, root).where(F.col("table_name") == table)
    row = log.orderBy(F.col("committed_ns").desc(), F.col("path").desc()).select("path").first()
    return None if row is None else row["path"]
