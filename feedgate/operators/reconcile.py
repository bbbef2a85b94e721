"""Reconciliation reports: how many rows each status and each rule accounts for.

The count reports never need a row's position, so they are computed from a
per-key rollup: the row-level rules are evaluated in the scan, rows are grouped
by business key with map-side partial aggregation, and the duplicate rule is
resolved from each key's row count. That is one shuffle of pre-aggregated
counters, and a key held by a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import business_key, severity_rank
from feedgate.operators.frames import side_by_side
from feedgate.operators.rules import STANDARD_RULES, Rule, apply_rules
from feedgate.schema import FLAG_COLUMNS, KEY_COLUMNS

REASON_BY_FLAG = tuple((rule.flag_name, rule.reason_label) for rule in STANDARD_RULES)


def _any(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def key_rollup(
    staged: DataFrame, references: dict[str, DataFrame], rules: Sequence[Rule] = STANDARD_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Per business key, and per value of the columns ``by``: row count and, per outcome, rows settled by row-level rules.

    Output columns: ``_key`` (the key as a struct), ``key_rows``,
    ``rows_<flag>`` for each row-level rule, ``rows_any`` (rows failing any
    row-level rule) and ``rows_reject`` (rows a row-level REJECT rule settles).
    """
    unique = [r for r in rules if r.kind == "unique"]
    if len(unique) != 1:
        raise ValueError("a key rollup needs exactly one unique rule")
    key = business_key(*unique[0].columns).alias("_key")
    row_rules = [r for r in rules if r.kind != "unique"]
    flagged = apply_rules(staged, row_rules, references)
    hit = {r.flag_name: F.col(r.flag_name) == 1 for r in row_rules}
    reject = _any([hit[r.flag_name] for r in row_rules if r.outcome_status == "REJECT"])
    aggs = [F.count(F.lit(1)).alias("key_rows")]
    aggs += [F.sum(F.col(r.flag_name)).alias(f"rows_{r.flag_name}") for r in row_rules]
    aggs += [
        F.count_if(_any(list(hit.values()))).alias("rows_any"),
        F.count_if(reject).alias("rows_reject"),
    ]
    return flagged.groupBy(*by, key).agg(*aggs)


def _outcome_sums(rollup: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> dict[str, Column]:
    """Aggregate expressions over a key rollup, NULL on an empty feed like SQL sums."""
    unique = [r for r in rules if r.kind == "unique"][0]
    n = F.col("key_rows")
    dup = n > 1
    if unique.outcome_status == "REJECT":
        rejected = F.when(dup, n).otherwise(F.col("rows_reject"))
    else:
        rejected = F.col("rows_reject")
    accepted = F.when(dup, F.lit(0)).otherwise(n - F.col("rows_any"))
    affected = F.when(dup, n).otherwise(F.col("rows_any"))
    sums = {
        "total": F.coalesce(F.sum(n), F.lit(0)).cast("long"),
        "accepted": F.sum(accepted).cast("long"),
        "rejected": F.sum(rejected).cast("long"),
        "quarantined": F.sum(n - accepted - rejected).cast("long"),
        "affected": F.sum(affected).cast("long"),
        unique.flag_name: F.sum(F.when(dup, n).otherwise(0)).cast("long"),
        "excess_duplicates": F.sum(F.when(dup, n - 1)).cast("long"),
    }
    for r in rules:
        if r.kind != "unique":
            sums[r.flag_name] = F.sum(F.col(f"rows_{r.flag_name}")).cast("long")
    return sums


def reconciliation_report(rollup: DataFrame) -> DataFrame:
    """One row: received, accepted, quarantined, rejected and unaccounted rows."""
    s = _outcome_sums(rollup)
    out = rollup.agg(
        s["total"].alias("total_received"),
        s["accepted"].alias("accepted_rows"),
        s["quarantined"].alias("quarantined_rows"),
        s["rejected"].alias("rejected_rows"),
    )
    unreconciled = F.col("total_received") - (
        F.col("accepted_rows") + F.col("quarantined_rows") + F.col("rejected_rows")
    )
    return out.withColumn("unreconciled_rows", unreconciled.cast("long"))


def reconciliation_summary(rollup: DataFrame) -> DataFrame:
    """One row: received, affected and clean rows beside each rule's row count."""
    s = _outcome_sums(rollup)
    out = rollup.agg(
        s["total"].alias("total_received"),
        s["affected"].alias("unique_affected_rows"),
        s["missing_product_flag"].alias("missing_product_rows"),
        s["unknown_store_flag"].alias("unknown_store_rows"),
        s["unmapped_product_flag"].alias("unmapped_product_rows"),
        s["negative_inventory_flag"].alias("negative_inventory_rows"),
        s["duplicate_key_flag"].alias("rows_in_duplicate_key_groups"),
    )
    clean = (F.col("total_received") - F.col("unique_affected_rows")).cast("long").alias("clean_rows")
    return out.select(
        "total_received",
        "unique_affected_rows",
        clean,
        "missing_product_rows",
        "unknown_store_rows",
        "unmapped_product_rows",
        "negative_inventory_rows",
        "rows_in_duplicate_key_groups",
    )


def exception_summary(rollup: DataFrame) -> DataFrame:
    """Five rows, one per rule in priority order, with the rows it hits (counts overlap)."""
    s = _outcome_sums(rollup)
    one_row = rollup.agg(*[s[f].alias(f) for f in FLAG_COLUMNS])
    pairs = ", ".join(f"{i}, '{label}', `{f}`" for i, (f, label) in enumerate(REASON_BY_FLAG))
    stacked = one_row.selectExpr(f"stack({len(REASON_BY_FLAG)}, {pairs}) AS (ordinal, exception_reason, row_count)")
    return stacked.orderBy("ordinal").select("exception_reason", F.col("row_count").cast("long"))


def classification_summary(rollup: DataFrame) -> DataFrame:
    """Rows per status that occurs, most severe first."""
    s = _outcome_sums(rollup)
    one_row = rollup.agg(
        s["rejected"].alias("REJECT"), s["quarantined"].alias("QUARANTINE"), s["accepted"].alias("ACCEPT")
    )
    stacked = one_row.selectExpr(
        "stack(3, 'REJECT', REJECT, 'QUARANTINE', QUARANTINE, 'ACCEPT', ACCEPT) AS (validation_status, row_count)"
    )
    return (
        stacked.where(F.col("row_count") > 0)
        .orderBy(severity_rank("validation_status"))
        .select("validation_status", F.col("row_count").cast("long"))
    )


def feed_validation_counts(rollup: DataFrame, target: DataFrame) -> DataFrame:
    """One row of feed-level checks, with the clean target's volume beside the feed's."""
    s = _outcome_sums(rollup)
    missing_store = F.sum(F.when(F.col("_key.store_id").isNull(), F.col("key_rows")).otherwise(0))
    feed = rollup.agg(
        s["total"].alias("records_received"),
        F.coalesce(missing_store, F.lit(0)).cast("long").alias("missing_store_ids"),
        F.coalesce(s["missing_product_flag"], F.lit(0)).alias("missing_product_ids"),
        F.coalesce(s["unknown_store_flag"], F.lit(0)).alias("unknown_store_records"),
        F.coalesce(s["unmapped_product_flag"], F.lit(0)).alias("unmapped_product_records"),
        F.coalesce(s["negative_inventory_flag"], F.lit(0)).alias("negative_inventory_records"),
        s["excess_duplicates"].alias("excess_duplicate_records"),
    )
    clean = target.agg(F.count(F.lit(1)).alias("clean_target_records"))
    return side_by_side(feed, clean).withColumn(
        "row_difference", (F.col("records_received") - F.col("clean_target_records")).cast("long")
    )


def feed_vs_target_volume(staged: DataFrame, target: DataFrame) -> DataFrame:
    """One row: feed rows, clean target rows and the signed difference."""
    feed = staged.agg(F.count(F.lit(1)).alias("customer_records"))
    clean = target.agg(F.count(F.lit(1)).alias("clean_target_records"))
    return side_by_side(feed, clean).withColumn(
        "row_difference", (F.col("customer_records") - F.col("clean_target_records")).cast("long")
    )


def flag_pattern_counts(flagged: DataFrame) -> DataFrame:
    """Rows per combination of the five flags that occurs."""
    return flagged.groupBy(*FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("row_count")).orderBy(*FLAG_COLUMNS)


def exceptions_by_store_reason(classified: DataFrame) -> DataFrame:
    """Exception rows per staged store id and primary reason."""
    return (
        classified.where(F.col("validation_status").isin("QUARANTINE", "REJECT"))
        .groupBy("store_id", "primary_validation_reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("store_id").asc_nulls_first(), "primary_validation_reason")
    )


def feed_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Repeated business keys with their sizes, largest first (NULL parts group together)."""
    return (
        staged.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), *[F.col(c).asc_nulls_first() for c in KEY_COLUMNS])
    )


def rule_hit_counts(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing each rule, zeros kept, one row per rule (none without rules)."""
    if not rules:
        return flagged.sparkSession.createDataFrame(
            [], "rule_id bigint, flag_name string, reason_label string, outcome_status string, failed_rows bigint"
        )
    one_row = flagged.agg(*[F.count_if(F.col(r.flag_name) == 1).alias(r.flag_name) for r in rules])
    meta = flagged.sparkSession.createDataFrame(
        [(r.rule_id, r.flag_name, r.reason_label, r.outcome_status, i) for i, r in enumerate(rules)],
        "rule_id bigint, flag_name string, reason_label string, outcome_status string, ordinal int",
    )
    pairs = ", ".join(f"'{r.flag_name}', `{r.flag_name}`" for r in rules)
    stacked = one_row.selectExpr(f"stack({len(rules)}, {pairs}) AS (flag_name, failed_rows)")
    return (
        meta.join(stacked, "flag_name", "left")
        .orderBy("ordinal")
        .select("rule_id", "flag_name", "reason_label", "outcome_status",
                F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows"))
    )
