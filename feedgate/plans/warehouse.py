"""Where jobs keep their tables: a folder of published tables.

Each table is a folder of written versions; one commit log says which version of
each table is current (see ``feedgate.sources.store``). Replacing tables writes
new versions and commits them together.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedgate.session import shared_dir
from feedgate.sources import store


@dataclass(frozen=True)
class Warehouse:
    root: str

    @classmethod
    def default(cls, spark: SparkSession) -> Warehouse:
        """The warehouse below the cluster's shared folder."""
        return cls(f"{shared_dir(spark)}/feedgate/warehouse")

    def write_version(self, df: DataFrame, name: str, partition_by=None) -> str:
        """Write a new version of a table, visible to no reader until it is committed."""
        return store.write_version(df, self.root, name, partition_by)

    def commit(self, spark: SparkSession, paths: Mapping[str, str]) -> None:
        """Make written versions (table name to folder) current, all or none."""
        store.commit(spark, self.root, paths)

    def publish(self, df: DataFrame, name: str, partition_by=None) -> str:
        """Write a new version of one table and make it current; returns its folder."""
        path = self.write_version(df, name, partition_by)
        self.commit(df.sparkSession, {name: path})
        return path

    def latest_path(self, spark: SparkSession, name: str) -> str | None:
        return store.latest_path(spark, self.root, name)

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """The current version of a table.

        The schema is explicit, since a version written from no rows has no data
        file to infer one from.
        """
        path = self.latest_path(spark, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} in {self.root}")
        return spark.read.schema(schema).parquet(path).select(*schema.names)
