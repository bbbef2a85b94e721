"""The feed held against the clean source: drifting values, differing fields, unmatched ids, gaps."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.columns import decimal_value, iso_date_value
from feedgate.operators.frames import stack_rows
from feedgate.schema import FEED_COLUMNS, KEY_COLUMNS, NUMERIC_COLUMNS

TEXT_COLUMNS = tuple(c for c in FEED_COLUMNS if c not in NUMERIC_COLUMNS and c != "date")


def _number(c: str):
    """A numeric source column as double, with NaN read as NULL."""
    value = F.col(c).cast("double")
    return F.when(~F.isnan(value), value)


def feed_value_drift(staged: DataFrame, source: DataFrame) -> DataFrame:
    """Per feed column: present fields and those outside what the source holds in that column.

    Numbers and dates are outside beyond the source's smallest and largest value,
    or when they can't be read as such; other text is outside when it equals no
    source value. Text is counted by value before it meets the source's values, so
    a frequent value costs one row. Where the source holds no value, all are outside.
    """
    ordered = ["date", *NUMERIC_COLUMNS]
    as_source = {c: _number(c) for c in NUMERIC_COLUMNS} | {"date": iso_date_value("date")}
    as_feed = {c: decimal_value(c) for c in NUMERIC_COLUMNS} | {"date": iso_date_value("date")}
    bounds = source.agg(
        *[F.min(as_source[c]).alias(f"{c}__low") for c in ordered], *[F.max(as_source[c]).alias(f"{c}__high") for c in ordered]
    ).first()
    counts = []
    for c in ordered:
        inside = as_feed[c].between(F.lit(bounds[f"{c}__low"]), F.lit(bounds[f"{c}__high"]))
        present = F.col(c).isNotNull()
        counts.append(F.count_if(present).alias(f"{c}__present"))
        counts.append(F.count_if(present & ~F.coalesce(inside, F.lit(False))).alias(f"{c}__outside"))
    names = ["present_count", "outside_count"]
    ranged = stack_rows(
        staged.agg(*counts), "column_name", ordered, [[f"{c}__present", f"{c}__outside"] for c in ordered], names, keep_ordinal=True
    ).drop("_ordinal")

    def by_value(df: DataFrame) -> DataFrame:
        values = df.select(*TEXT_COLUMNS).unpivot([], list(TEXT_COLUMNS), "column_name", "value")
        return values.where(F.col("value").isNotNull()).groupBy("column_name", "value")

    known = by_value(source).agg(F.lit(True).alias("known"))
    text = (
        by_value(staged).agg(F.count(F.lit(1)).alias("rows"))
        .join(known, ["column_name", "value"], "left")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("present_count"), F.sum(F.when(F.col("known").isNull(), F.col("rows"))).alias("outside_count"))
    )
    every = staged.sparkSession.createDataFrame([(i, c) for i, c in enumerate(FEED_COLUMNS)], "position int, column_name string")
    present, outside = [F.coalesce(F.col(c), F.lit(0)).cast("long") for c in names]
    return (
        every.join(ranged.unionByName(text), "column_name", "left")
        .orderBy("position")
        .select("column_name", present.alias("present_count"), outside.alias("outside_count"),
                F.when(present > 0, outside / present).alias("outside_share"))
    )


def feed_target_value_diff(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Every non-key field whose value differs from the target row of the same business key.

    Numbers are compared as numbers ('15.0' equals 15), text exactly, and NULL
    equals NULL only. Rows without a target row, or with a NULL in their key, are left out.
    """
    compared = [c for c in FEED_COLUMNS if c not in KEY_COLUMNS]
    clean = target.select(
        *KEY_COLUMNS, *[(_number(c) if c in NUMERIC_COLUMNS else F.col(c)).alias(f"target_{c}") for c in compared]
    )
    fields = []
    for c in compared:
        value = F.col(f"target_{c}")
        if c in NUMERIC_COLUMNS:
            same = F.when(F.col(c).isNull(), value.isNull()).otherwise(F.coalesce(decimal_value(c) == value, F.lit(False)))
            text, number = F.lit(None).cast("string"), value
        else:
            same = F.col(c).eqNullSafe(value)
            text, number = value, F.lit(None).cast("double")
        row = F.struct(F.lit(c).alias("column_name"), F.col(c).alias("feed_value"), text.alias("target_text"), number.alias("target_number"))
        fields.append(F.when(~same, row))
    differing = F.filter(F.array(*fields), lambda field: field.isNotNull())
    return staged.join(clean, list(KEY_COLUMNS)).select("source_row_id", F.inline(differing))


def accepted_feed_gaps(classified: DataFrame) -> DataFrame:
    """Runs of missing days between the first and last accepted day of each store and product.

    ``held_back_days`` are those days of a gap for which the feed has rows, none of
    them accepted. Rows are reduced to one a day first, so a series is never longer
    than its calendar.
    """
    series = ["store_id", "product_id"]
    days = (
        classified.select(*series, iso_date_value("date").alias("day"), (F.col("validation_status") == "ACCEPT").alias("accepted"))
        .where(F.col("day").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*series, "day")
        .agg(F.max("accepted").alias("accepted"))
    )
    in_order = Window.partitionBy(*series).orderBy("day")
    held_so_far = F.sum(F.when(F.col("accepted"), 0).otherwise(1)).over(in_order)
    accepted = days.withColumn("held", held_so_far).where("accepted")
    steps = accepted.select(
        *series, "day", "held", F.lag("day").over(in_order).alias("last_day"), F.lag("held").over(in_order).alias("last_held")
    )
    missing = F.datediff("day", "last_day") - 1
    return steps.where(missing > 0).select(
        *series,
        F.date_add("last_day", 1).alias("first_missing_date"),
        F.date_sub("day", 1).alias("last_missing_date"),
        missing.cast("long").alias("missing_days"),
        (F.col("held") - F.col("last_held")).cast("long").alias("held_back_days"),
    )


_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@F.pandas_udf(T.StringType())
def _plain_id(ids: pd.Series) -> pd.Series:
    """Ids in Unicode form NFKC, without outer spaces, A-Z in lower case."""
    return ids.map(lambda text: unicodedata.normalize("NFKC", text).strip(" ").translate(_LOWER))


def unmatched_feed_ids(staged: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store and product ids of the feed that the target lacks, with the known id each probably means.

    An id is suggested when it is the only known one that equals the feed's apart
    from letter case, outer spaces and Unicode form.
    """
    ids = ["id_column", "feed_value"]
    known = stores.select(F.lit("store_id").alias("id_column"), F.col("store_id").alias("feed_value")).unionByName(
        products.select(F.lit("product_id").alias("id_column"), F.col("product_id").alias("feed_value"))
    )
    per_file = (
        staged.select("feed_file", "received_at", "store_id", "product_id")
        .unpivot(["feed_file", "received_at"], ["store_id", "product_id"], *ids)
        .where(F.col("feed_value").isNotNull())
        .groupBy(*ids, "feed_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    unmatched = (
        per_file.groupBy(*ids)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count(F.lit(1)).alias("file_count"),
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
        )
        .join(known, ids, "left_anti")
    )
    plain = _plain_id("feed_value").alias("plain")
    meant = (
        known.select("id_column", plain, "feed_value")
        .groupBy("id_column", "plain")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("feed_value").alias("suggested_id"))
        .where("candidates = 1")
        .drop("candidates")
    )
    return unmatched.withColumn("plain", plain).join(meant, ["id_column", "plain"], "left").drop("plain")
