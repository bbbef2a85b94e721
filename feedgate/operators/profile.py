"""Profiles of the clean source and of the staged feed's text.

Exact statistics come from built-in aggregates that combine partially on every
executor before one small shuffle, and quartiles from sorted value counts;
the approximate variants (HyperLogLog++ distinct counts, Greenwald-Khanna
quantile sketches) keep every aggregation buffer a fixed size, for tables too
large for exact answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.columns import business_key, is_bigint_text, is_decimal_text, trim_blanks
from feedgate.operators.frames import stack_rows
from feedgate.operators.lookup import stored
from feedgate.schema import FEED_COLUMNS, KEY_COLUMNS, NUMERIC_COLUMNS, SOURCE_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)


def preview_rows(df: DataFrame, n: int = 5, order=KEY_COLUMNS) -> DataFrame:
    """The ``n`` first rows in key order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def profile_shape(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Rows and columns of a table."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        "row_count", F.lit(len(columns)).cast("int").alias("column_count")
    )


def profile_cardinality(df: DataFrame, columns: Sequence[str] = ("store_id", "product_id", "date")) -> DataFrame:
    """Exact distinct non-NULL values per column, one row per column."""
    one_row = df.agg(*[F.count_distinct(c).cast("long").alias(c) for c in columns])
    return stack_rows(one_row, "column_name", columns, [[c] for c in columns], ["distinct_count"])


def profile_date_range(df: DataFrame, column: str = "date") -> DataFrame:
    """Smallest and largest date text, compared as text."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def duplicate_rows(df: DataFrame, key=KEY_COLUMNS) -> DataFrame:
    """One-row frame: rows minus distinct keys (NULL parts equal)."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(business_key(*key))).cast("long").alias("duplicate_rows")
    )


def profile_duplicate_count(tables: dict[str, DataFrame], key=KEY_COLUMNS) -> DataFrame:
    """Per named table: rows after the first of each business key."""
    frames = [duplicate_rows(df, key).select(F.lit(name).alias("table_name"), "duplicate_rows", F.lit(i).alias("_o"))
              for i, (name, df) in enumerate(tables.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("_o").drop("_o")


def _summary(value: str, stat_type) -> list:
    v = F.col(value)
    pct = F.percentile(v, list(QUARTILES))
    return [
        F.count(v).cast("long").alias("count"),
        F.avg(v).cast("double").alias("mean"),
        F.stddev_samp(v).cast("double").alias("std"),
        F.min(v).cast(stat_type).alias("min"),
        pct.alias("_q"),
        F.max(v).cast(stat_type).alias("max"),
    ]


def _spread_quartiles(df: DataFrame) -> DataFrame:
    q = F.col("_q")
    return df.select(
        *[c for c in df.columns if c not in ("_q", "max")],
        q[0].cast("double").alias("p25"),
        q[1].cast("double").alias("p50"),
        q[2].cast("double").alias("p75"),
        "max",
    )


def profile_group_sizes(df: DataFrame, by: str = "date") -> DataFrame:
    """Statistics of the number of rows per non-NULL value of ``by``.

    Quartiles interpolate linearly between ordered counts at q*(count-1).
    """
    sizes = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    stats = sizes.agg(*_summary("rows", T.LongType()))
    return _spread_quartiles(stats)


def exact_quartiles(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column, ``_q``: its three quartiles, interpolated between neighbours.

    Values are counted, sorted over many tasks and stored; running totals then say
    which values lie at a quartile's place. No task holds more than its range of a
    column's values. A column without values has NULL quartiles.
    """
    counted = (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranges = stored(counted.orderBy("column_name", "value").withColumn("part", F.spark_partition_id()), "value_counts")
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("column_name", "part")
        .agg(F.sum("rows").alias("in_part"))
        .select("column_name", "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"),
                F.sum("in_part").over(column).alias("total"))
    )
    so_far = F.sum("rows").over(Window.partitionBy("column_name", "part").orderBy("value"))
    placed = ranges.join(offsets, ["column_name", "part"]).withColumn("end", F.col("before") + so_far)

    def value_at(place):
        return F.max(F.when((place < F.col("end")) & (place >= F.col("end") - F.col("rows")), F.col("value")))

    quartiles = []
    for q in QUARTILES:
        place = (F.col("total") - 1) * q
        share = F.max(place - F.floor(place))
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        quartiles.append(F.when(share == 0, low).otherwise(low * (1 - share) + high * share))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(placed.groupBy("column_name").agg(F.array(*quartiles).alias("_q")), "column_name", "left")


def profile_numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    The columns are unpivoted into (column_name, value) and aggregated by
    column name, so one scan feeds every column's statistics but the quartiles. A
    column without values has count 0 and no other figures.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    value = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"),
    )
    stats = (
        exact_quartiles(df, columns).join(stats, "column_name", "left").fillna(0, ["count"])
        .select("column_name", "count", "mean", "std", "min", "_q", "max")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return _spread_quartiles(stats).orderBy(order)


def approx_numeric_quantiles(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, accuracy: int = 10000
) -> DataFrame:
    """Quartiles from fixed-size quantile sketches; rank error about 1/accuracy of the count."""
    one_row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c) for c in columns]
    )
    wide = one_row.select(
        *[F.col(c)[i].alias(f"{c}__{i}") for c in columns for i in range(len(QUARTILES))]
    )
    return stack_rows(
        wide, "column_name", columns, [[f"{c}__{i}" for i in range(len(QUARTILES))] for c in columns],
        ["p25", "p50", "p75"],
    )


def profile_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column: NULL, or NaN in a floating-point column."""
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def missing(c):
        cond = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).cast("long").alias(c)

    one_row = df.agg(*[missing(c) for c in columns])
    return stack_rows(one_row, "column_name", columns, [[c] for c in columns], ["null_count"])


def feed_null_counts(staged: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Missing fields per feed column, after missing tokens were read as NULL."""
    one_row = staged.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return stack_rows(one_row, "column_name", columns, [[c] for c in columns], ["missing_count"])


def feed_numeric_parse_failures(staged: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric feed column: present fields, and those whose trimmed text is not a number."""
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).cast("long").alias(f"{c}__present"))
        aggs.append(F.count_if(present & ~is_decimal_text(trim_blanks(c))).cast("long").alias(f"{c}__bad"))
    one_row = staged.agg(*aggs)
    return stack_rows(
        one_row, "column_name", columns, [[f"{c}__present", f"{c}__bad"] for c in columns],
        ["present_count", "unparsable_count"],
    )


def profile_column_types(staged: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Type of each text column from its values: bigint, else double, else string.

    A column whose values are all NULL is double; one odd value makes a column string.
    """
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(f"{c}__n"))
        aggs.append(F.count_if(present & ~is_bigint_text(c)).alias(f"{c}__not_int"))
        aggs.append(F.count_if(present & ~is_decimal_text(c)).alias(f"{c}__not_num"))
    one_row = staged.agg(*aggs)
    typed = one_row.select(
        *[
            F.when(F.col(f"{c}__n") == 0, F.lit("double"))
            .when(F.col(f"{c}__not_int") == 0, F.lit("bigint"))
            .when(F.col(f"{c}__not_num") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
            .alias(c)
            for c in columns
        ]
    )
    return stack_rows(typed, "column_name", columns, [[c] for c in columns], ["inferred_type"])


def negative_forecast_rows(df: DataFrame, column: str = "demand_forecast") -> DataFrame:
    """Whole rows whose forecast is below zero, compared exactly (NULL left out)."""
    return df.where(F.col(column) < 0)


def negative_forecast_value_counts(
    df: DataFrame, by: Sequence[str] = ("store_id", "product_id", "category"), column: str = "demand_forecast"
) -> DataFrame:
    """How negative-forecast rows spread over the values of each ``by`` column."""
    rows = df.where(F.col(column) < 0).select(*[F.col(c).cast("string").alias(c) for c in by])
    long = rows.unpivot([], list(by), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    order = F.array_position(F.array(*[F.lit(c) for c in by]), F.col("column_name"))
    return counts.orderBy(order, F.col("row_count").desc(), "value")


def approx_profile_cardinality(
    tables: dict[str, DataFrame], columns: Sequence[str] = ("store_id", "product_id", "date"),
    key=KEY_COLUMNS, rsd: float = 0.01,
) -> DataFrame:
    """Estimated distinct values per table and column, plus whole business keys.

    HyperLogLog++ with relative standard deviation ``rsd``: a fixed-size sketch
    per task, merged in one small shuffle. Keys with a NULL part are left out.
    """
    labels = [*columns, "business key"]
    frames = []
    for i, (name, df) in enumerate(tables.items()):
        complete = F.lit(True)
        for c in key:
            complete = complete & F.col(c).isNotNull()
        one_row = df.agg(
            *[F.approx_count_distinct(c, rsd).cast("double").alias(c) for c in columns],
            F.approx_count_distinct(F.when(complete, business_key(*key)), rsd).cast("double").alias("_key"),
        )
        stacked = stack_rows(
            one_row, "column_name", labels, [[c] for c in columns] + [["_key"]], ["approx_distinct"], keep_ordinal=True
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "approx_distinct",
                                     F.lit(i).alias("_o"), "_ordinal"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("_o", "_ordinal").drop("_o", "_ordinal")
