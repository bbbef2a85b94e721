"""Feed rows held against the periods in which a store lists a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import iso_date_value
from feedgate.operators.lookup import stored


def feed_outside_listing(staged: DataFrame, listings: DataFrame) -> DataFrame:
    """Rows dated outside every period of their store and product, and by how many days.

    Both days of a period belong to it; without ``listed_to`` it has no end. Periods that end before
    they begin don't count. Rows without ids or a valid date are left out.

    The periods of a store and product are gathered in one row before the join, so that each feed row
    meets one partner at most, and all dates are compared within it.
    """
    period = F.struct("listed_from", F.coalesce("listed_to", F.lit("9999-12-31").cast("date")).alias("listed_to"))
    sound = listings.where(F.col("listed_to").isNull() | (F.col("listed_to") >= F.col("listed_from")))
    periods = sound.groupBy(F.col("store_id").alias("listed_store"), F.col("product_id").alias("listed_product")).agg(
        F.collect_set(period).alias("periods")
    )
    periods = stored(periods, "listing_periods")
    day = F.col("business_date")
    rows = staged.select("source_row_id", "store_id", "product_id", iso_date_value("date").alias("business_date")).where(
        day.isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    )
    same = (F.col("store_id") == F.col("listed_store")) & (F.col("product_id") == F.col("listed_product"))
    away = F.transform(
        "periods", lambda p: F.greatest(F.datediff(p.listed_from, day), F.datediff(day, p.listed_to), F.lit(0))
    )
    status = (
        F.when(F.col("periods").isNull(), "NEVER_LISTED")
        .when(F.forall("periods", lambda p: p.listed_from > day), "BEFORE")
        .when(F.forall("periods", lambda p: p.listed_to < day), "AFTER")
        .otherwise("BETWEEN")
    )
    return (
        rows.join(periods, same, "left")
        .select("source_row_id", "business_date", status.alias("listing_status"), F.array_min(away).alias("days_off"))
        .where(F.col("days_off").isNull() | (F.col("days_off") > 0))
    )
