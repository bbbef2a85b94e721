"""What switching a validation rule on or off would do to the feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.rules import ACCEPT, Rule, apply_rules, status_column


def rule_change_preview(
    staged: DataFrame, enabled: Sequence[Rule], disabled: Sequence[Rule], references: Mapping[str, DataFrame]
) -> DataFrame:
    """Per rule: how many rows change status if it alone is switched.

    Enabled rules are switched off, disabled ones on. ``failing_rows`` counts the rows that
    fail the rule either way. Counts are 0 where nothing changes, for an empty feed too.

    The feed is judged once, by all rules. Rows that fail the same rules
    share their status under any choice of rules, so they are counted together first.
    """
    rules = [*enabled, *disabled]
    flags = [rule.flag_name for rule in rules]
    patterns = apply_rules(staged, rules, references).groupBy(*flags).agg(F.count(F.lit(1)).alias("rows"))
    now = status_column(enabled)

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0).cast("long"))

    previews = []
    for rule in rules:
        off = rule in enabled
        then = status_column([r for r in enabled if r != rule] if off else [*enabled, rule])
        previews.append(
            F.struct(
                F.lit(rule.rule_id).cast("long").alias("rule_id"),
                F.lit(rule.flag_name).alias("flag_name"),
                F.lit("DISABLE" if off else "ENABLE").alias("change"),
                rows_where(F.col(rule.flag_name) == 1).alias("failing_rows"),
                rows_where((now == ACCEPT) & (then != ACCEPT)).alias("newly_held_rows"),
                rows_where((now != ACCEPT) & (then == ACCEPT)).alias("newly_accepted_rows"),
                rows_where((now != ACCEPT) & (then != ACCEPT) & (now != then)).alias("regraded_rows"),
            )
        )
    return patterns.agg(F.array(*previews).alias("previews")).select(F.inline("previews"))
