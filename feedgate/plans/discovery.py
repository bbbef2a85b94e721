"""Discovery and source-to-target validation, each as one report.

Both return long-format rows (section, item, metric, value) so that one frame
carries every measure however many columns the source has. The measures are
computed in as few passes as the statistics allow: one aggregate over the
table for everything row-wise, one pass for quartiles, one for per-date volumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.columns import business_key
from feedgate.operators import checks
from feedgate.operators.frames import side_by_side
from feedgate.operators.profile import QUARTILES, exact_quartiles
from feedgate.schema import KEY_COLUMNS, NUMERIC_COLUMNS, SOURCE_COLUMNS


def _long(one_row: DataFrame, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """(section, item, metric, value column) entries of a one-row frame as rows."""
    parts = ", ".join(
        f"{i}, '{sec}', '{item}', '{metric}', CAST(`{col}` AS DOUBLE)" for i, (sec, item, metric, col) in enumerate(entries)
    )
    out = one_row.selectExpr(f"stack({len(entries)}, {parts}) AS (_o, section, item, metric, value)")
    return out


def source_discovery(source: DataFrame) -> DataFrame:
    """Shape, cardinality, grain, date range, completeness, types, distributions, forecast anomalies."""
    types = dict(source.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = [("shape", "table", "row_count", "rows")]
    aggs.append(F.lit(len(SOURCE_COLUMNS)).alias("cols"))
    entries.append(("shape", "table", "column_count", "cols"))
    # Each distinct count reads its own columns; next to the others, every row would be copied for each of them.
    distinct = []
    for c in ("store_id", "product_id", "date"):
        distinct.append(source.agg(F.count_distinct(c).alias(f"d_{c}")))
        entries.append(("cardinality", c, "distinct_count", f"d_{c}"))
    distinct.append(source.agg((F.count(F.lit(1)) - F.count_distinct(business_key(*KEY_COLUMNS))).alias("dups")))
    entries.append(("grain", "date, store_id, product_id", "duplicate_rows", "dups"))
    aggs += [F.unix_date(F.to_date(F.min("date"))).alias("dmin"), F.unix_date(F.to_date(F.max("date"))).alias("dmax")]
    entries += [("date_range", "date", "min_unix_date", "dmin"), ("date_range", "date", "max_unix_date", "dmax")]
    for c in SOURCE_COLUMNS:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"n_{c}"))
        entries.append(("completeness", c, "null_count", f"n_{c}"))
    for c in NUMERIC_COLUMNS:
        v = F.col(c).cast("double")
        stats = {
            "count": F.count(v), "mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v),
        }
        for name, expr in stats.items():
            aggs.append(expr.alias(f"{name}_{c}"))
            entries.append(("distribution", c, name, f"{name}_{c}"))
    aggs.append(F.count_if(F.col("demand_forecast") < 0).alias("neg"))
    entries.append(("anomalies", "demand_forecast", "negative_count", "neg"))
    one_row = side_by_side(source.agg(*aggs), *distinct)
    metrics = F.array(*[F.lit(f"p{int(q * 100)}") for q in QUARTILES])
    column_order = F.array_position(F.array(*[F.lit(c) for c in NUMERIC_COLUMNS]), F.col("column_name"))
    quartiles = exact_quartiles(source).select(
        (column_order * len(QUARTILES) + 500).cast("int").alias("_o"), "column_name", F.posexplode(metrics).alias("i", "metric"), "_q"
    ).select((F.col("_o") + F.col("i")).alias("_o"), F.lit("distribution").alias("section"), F.col("column_name").alias("item"),
             "metric", F.get("_q", F.col("i")).alias("value"))
    type_rows = [
        ("types", f.name, "is_numeric", 1.0 if isinstance(f.dataType, T.NumericType) else 0.0)
        for f in source.schema.fields
    ]
    sizes = source.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    size_stats = sizes.agg(
        F.count("n").alias("dates"), F.avg("n").alias("mean"), F.min("n").alias("min"), F.max("n").alias("max")
    )
    size_entries = [("rows_per_date", "date", m, m) for m in ("dates", "mean", "min", "max")]
    spark = source.sparkSession
    typed = spark.createDataFrame(
        [(1000 + i, *r) for i, r in enumerate(type_rows)], "_o int, section string, item string, metric string, value double"
    )
    out = _long(one_row, entries).unionByName(quartiles).unionByName(typed).unionByName(
        _long(size_stats, size_entries).withColumn("_o", F.col("_o") + 2000)
    )
    return out.orderBy("_o").drop("_o")


def source_to_target_validation(source: DataFrame, fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Stored target against the source: counts, duplicate keys, orphans and daily volume.

    One row per check and item with the value expected from the source, the
    value found in the target and whether they agree.
    """
    expected = source.agg(
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("daily_operations"),
    )
    both = side_by_side(
        expected.select(*[F.col(c).alias(f"e_{c}") for c in expected.columns]),
        stores.agg(F.count(F.lit(1)).alias("stores")),
        products.agg(F.count(F.lit(1)).alias("products")),
        fact.agg(F.count(F.lit(1)).alias("daily_operations")),
        checks.target_duplicate_keys(fact).agg(F.count(F.lit(1)).alias("duplicate_keys")),
        checks.target_unknown_stores(fact, stores),
        checks.target_unknown_products(fact, products),
    )
    rows = [
        ("table_row_count", "stores", "e_stores", "stores"),
        ("table_row_count", "products", "e_products", "products"),
        ("table_row_count", "daily_operations", "e_daily_operations", "daily_operations"),
        ("duplicate_keys", "daily_operations", None, "duplicate_keys"),
        ("orphan_stores", "daily_operations", None, "unknown_store_records"),
        ("orphan_products", "daily_operations", None, "unknown_product_records"),
    ]
    parts = ", ".join(
        f"{i}, '{check}', '{item}', CAST({e or '0'} AS BIGINT), CAST(`{f}` AS BIGINT)"
        for i, (check, item, e, f) in enumerate(rows)
    )
    summary = both.selectExpr(f"stack({len(rows)}, {parts}) AS (_o, check_name, item, source_value, target_value)")
    src_days = source.groupBy(F.to_date("date").alias("d")).agg(F.count(F.lit(1)).alias("source_value"))
    tgt_days = fact.groupBy(F.col("date").alias("d")).agg(F.count(F.lit(1)).alias("target_value"))
    days = src_days.join(tgt_days, "d", "full_outer").select(
        F.lit(100).alias("_o"),
        F.lit("records_per_date").alias("check_name"),
        F.date_format("d", "yyyy-MM-dd").alias("item"),
        F.coalesce("source_value", F.lit(0)).cast("long").alias("source_value"),
        F.coalesce("target_value", F.lit(0)).cast("long").alias("target_value"),
    )
    out = summary.unionByName(days)
    return out.withColumn("passed", F.col("source_value") == F.col("target_value")).orderBy("_o", "item").drop("_o")
