"""Whether files arrived as they were sent, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.schema import FEED_COLUMNS

#: Lines that share a join key: small enough to spread a large file over many tasks.
STRETCH = 4096


def _landed(landing: DataFrame) -> DataFrame:
    """Each landed line once, with the checksum of its fields as they landed."""
    text = F.concat_ws("|", *(F.coalesce(F.col(c), F.lit("")) for c in FEED_COLUMNS))
    lines = landing.select("feed_file", "line_no", F.crc32(text).alias("crc"))
    return lines.groupBy("feed_file", "line_no").agg(F.max("crc").alias("crc"))


def _lines_by_block(lines: DataFrame, blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Lines and checksums that landed for each block; those outside all blocks have ``first_line`` NULL.

    Lines and blocks meet by file and stretch of line numbers. A block is laid over
    the stretches between the file's first and last landed line only, however long it claims to be.
    """
    begin = F.greatest("first_line", "lowest")
    end = F.least("last_line", "highest")
    stretches = (
        blocks.join(files, "feed_file")
        .where(begin <= end)
        .select(
            F.col("feed_file").alias("block_file"),
            "first_line",
            "last_line",
            F.explode(F.sequence(F.floor(begin / STRETCH), F.floor(end / STRETCH))).alias("block_stretch"),
        )
    )
    within = (
        (F.col("feed_file") == F.col("block_file"))
        & (F.col("stretch") == F.col("block_stretch"))
        & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    )
    placed = lines.withColumn("stretch", F.floor(F.col("line_no") / STRETCH)).join(stretches, within, "left")
    return placed.groupBy("feed_file", "first_line").agg(F.count(F.lit(1)).alias("landed"), F.sum("crc").alias("landed_sum"))


def file_transfer_check(control: DataFrame, landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file: whether it was cut short, altered or merely declared wrongly, and what to send again.

    ``control`` lists the blocks of lines that were sent, with the sum of their lines' checksums. A block
    is short if a line is missing, and altered if all are there but add up to another sum. Blocks
    that end before they begin don't count. ``resend_from`` holds the first lines of short and altered blocks.
    """
    blocks = control.where("last_line >= first_line").distinct()
    lines = _landed(landing)
    files = lines.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("landed_lines"), F.min("line_no").alias("lowest"), F.max("line_no").alias("highest")
    )
    found = _lines_by_block(lines, blocks, files)
    outside = found.where("first_line is null").select("feed_file", F.col("landed").alias("outside_lines"))

    sent = F.col("last_line") - F.col("first_line") + 1
    short = F.coalesce("landed", F.lit(0)) < sent
    altered = ~short & F.coalesce(F.col("checksum") != F.col("landed_sum"), F.lit(False))
    judged = (
        blocks.join(found, ["feed_file", "first_line"], "left")
        .select("feed_file", "first_line", sent.alias("sent"), short.alias("short"), altered.alias("altered"))
        .groupBy("feed_file")
        .agg(
            F.sum("sent").alias("sent_lines"),
            F.max("short").alias("short"),
            F.max("altered").alias("altered"),
            F.array_sort(F.collect_list(F.when(F.col("short") | F.col("altered"), F.col("first_line")))).alias("resend"),
        )
    )
    landed_lines = F.coalesce("landed_lines", F.lit(0).cast("long"))
    status = (
        F.when(F.col("sent_lines").isNull(), "UNCHECKED")
        .when(landed_lines == 0, "NOT_LANDED")
        .when(F.col("short"), "INCOMPLETE")
        .when(F.col("altered") | F.col("outside_lines").isNotNull(), "ALTERED")
        .when(F.col("declared_rows") != F.col("sent_lines"), "MISDECLARED")
        .otherwise("INTACT")
    )
    return (
        control.select("feed_file").union(files.select("feed_file")).distinct()
        .join(files, "feed_file", "left")
        .join(judged, "feed_file", "left")
        .join(outside, "feed_file", "left")
        .join(manifest.select("feed_file", "declared_rows"), "feed_file", "left")
        .select(
            "feed_file",
            "declared_rows",
            "sent_lines",
            landed_lines.alias("landed_lines"),
            F.coalesce("resend", F.array().cast("array<bigint>")).alias("resend_from"),
            status.alias("transfer_status"),
        )
    )
