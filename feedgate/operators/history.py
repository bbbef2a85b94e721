"""Every version of a business record that the feed has delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.schema import FEED_COLUMNS, KEY_COLUMNS


def record_history(fields: DataFrame) -> DataFrame:
    """Each version of a record with the time from which, and until which, it was in force.

    ``fields`` is the staged feed with ``feed_file``, ``line_no`` and ``received_at``; rows that lack a part
    of the key are left out. A delivery that changes nothing adds no version; an older
    version sent again after a correction is a new one. The current version has no ``valid_to``.

    Of a record's rows received at the same time, the last in order of arrival counts. They are
    settled before the shuffle, so a record's window holds one row per delivery, however often it was sent.
    """
    values = [c for c in FEED_COLUMNS if c not in KEY_COLUMNS]
    whole = fields.dropna(subset=list(KEY_COLUMNS))
    last = F.max(F.struct("feed_file", "line_no", F.struct(*values).alias("fields"))).alias("last")
    deliveries = whole.groupBy(*KEY_COLUMNS, "received_at").agg(last)
    by_time = Window.partitionBy(*KEY_COLUMNS).orderBy("received_at")
    versions = (
        deliveries.select(*KEY_COLUMNS, "received_at", "last.fields")
        .withColumn("earlier", F.lag("fields").over(by_time))
        .where(~F.col("fields").eqNullSafe(F.col("earlier")))
    )
    return versions.select(
        *KEY_COLUMNS,
        F.row_number().over(by_time).cast("long").alias("version_no"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_time).alias("valid_to"),
        "fields.*",
    )
