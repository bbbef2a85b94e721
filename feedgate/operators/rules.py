"""Validation rules as data, and the engine that applies them.

A rule has a kind:

* ``required``: fails when its column is NULL;
* ``reference``: fails when its non-NULL value equals no value of a reference set;
* ``range``: fails when its value, read as a number, satisfies ``value <op> threshold``;
* ``unique``: fails when two or more rows share the values of its columns (NULLs equal).

Each rule yields a 0/1 flag column. The status of a row is the most severe
outcome among the rules it fails (REJECT, then QUARANTINE, else ACCEPT); the
reason is the label of the first failed rule, by priority, with that outcome.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import business_key, decimal_value, flag
from feedgate.operators.lookup import mark_hits, reference_sets, stored, tasks_for

OUTCOMES = ("REJECT", "QUARANTINE")
ACCEPT = "ACCEPT"

_COMPARISONS = {
    "<": lambda v, t: v < t,
    "<=": lambda v, t: v <= t,
    ">": lambda v, t: v > t,
    ">=": lambda v, t: v >= t,
    "=": lambda v, t: v == t,
    "==": lambda v, t: v == t,
    "!=": lambda v, t: v != t,
    "<>": lambda v, t: v != t,
}


@dataclass(frozen=True)
class Rule:
    flag_name: str
    kind: str
    columns: tuple[str, ...]
    outcome_status: str
    reason_label: str
    priority: int
    rule_id: int | None = None
    reference_table: str | None = None
    reference_column: str | None = None
    comparison: str | None = None
    threshold: float | None = None

    def __post_init__(self):
        if self.kind not in ("required", "reference", "range", "unique"):
            raise ValueError(f"unknown rule kind {self.kind!r}")
        if self.outcome_status not in OUTCOMES:
            raise ValueError(f"unknown outcome {self.outcome_status!r}")
        if self.kind == "range" and self.comparison not in _COMPARISONS:
            raise ValueError(f"unknown comparison {self.comparison!r}")

    @property
    def count_column(self) -> str:
        """For a unique rule: the column holding the size of the row's key group."""
        return f"{self.flag_name}_key_rows"


# The five standard retail rules, in priority order.
STANDARD_RULES = (
    Rule("missing_product_flag", "required", ("product_id",), "REJECT", "Missing Product ID", 1, 1),
    Rule(
        "unknown_store_flag", "reference", ("store_id",), "QUARANTINE", "Unknown Store", 2, 2,
        reference_table="stores", reference_column="store_id",
    ),
    Rule(
        "unmapped_product_flag", "reference", ("product_id",), "QUARANTINE", "Unmapped Product", 3, 3,
        reference_table="products", reference_column="product_id",
    ),
    Rule(
        "negative_inventory_flag", "range", ("inventory_level",), "QUARANTINE", "Negative Inventory", 4, 4,
        comparison="<", threshold=0.0,
    ),
    Rule(
        "duplicate_key_flag", "unique", ("date", "store_id", "product_id"), "QUARANTINE",
        "Duplicate Business Key", 5, 5,
    ),
)


def rules_from_rule_book(rule_book: DataFrame) -> list[Rule]:
    """The enabled rules of a rule-book table, by priority.

    The rule book is configuration (a handful of rows), so it is read on the
    driver to build the plan; the data itself never leaves the executors.
    """
    rows = rule_book.where(F.col("enabled")).orderBy("priority").collect()
    return [
        Rule(
            flag_name=r["flag_name"],
            kind=r["rule_kind"],
            columns=tuple(r["target_columns"]),
            outcome_status=r["outcome_status"],
            reason_label=r["reason_label"],
            priority=int(r["priority"]),
            rule_id=r["rule_id"],
            reference_table=r["reference_table"],
            reference_column=r["reference_column"],
            comparison=r["comparison"],
            threshold=r["threshold"],
        )
        for r in rows
    ]


def _ordered(rules: Sequence[Rule]) -> list[Rule]:
    return sorted(rules, key=lambda r: r.priority)


def with_key_counts(df: DataFrame, columns: Sequence[str], count_col: str, rows: int | None = None) -> DataFrame:
    """Add ``count_col``: how many rows share this row's values of ``columns`` (NULLs equal).

    Keys are counted from the key columns alone. Only repeated keys are stored and
    joined back; every other row's count is 1. Few repeated keys are broadcast by the
    planner; many are joined by a shuffle whose skewed partitions adaptive execution
    can split (a window by key could not be split). The number of tasks follows from
    ``rows``, the length of ``df``, which is counted if the caller doesn't know it.
    """
    key = f"{count_col}_key"
    keyed = df.withColumn(key, business_key(*columns))
    tasks = tasks_for(df.count() if rows is None else rows)
    # Most keys are unique, so grouping them before the shuffle would only fill memory.
    repeated = (
        keyed.select(key).repartition(tasks, key)
        .groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    )
    # If the planner shuffles the rows, they go to as many tasks as the keys.
    joined = keyed.join(stored(repeated, "repeated_keys").repartition(tasks, key), key, "left")
    return joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(1).cast("long"))).drop(key)


def rule_predicate(rule: Rule, df_columns: Sequence[str] = ()) -> Column:
    """The failure predicate of a row-level rule (all kinds but ``reference`` joins)."""
    target = F.col(rule.columns[0])
    if rule.kind == "required":
        return target.isNull()
    if rule.kind == "range":
        return _COMPARISONS[rule.comparison](decimal_value(target), F.lit(float(rule.threshold)))
    if rule.kind == "unique":
        return F.col(rule.count_column) > 1
    hit = f"{rule.flag_name}_hit"
    return target.isNotNull() & ~F.col(hit)


def reference_values_for(rules: Sequence[Rule], references: Mapping[str, DataFrame]) -> dict:
    """The stored value sets the reference rules of ``rules`` need."""
    lookups = [r for r in rules if r.kind == "reference"]
    for rule in lookups:
        if rule.reference_table not in references:
            raise KeyError(f"rule {rule.flag_name} needs reference table {rule.reference_table!r}")
    return reference_sets(references, [(r.reference_table, r.reference_column) for r in lookups])


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    references: Mapping[str, DataFrame] | None = None,
    keep_key_counts: bool = False,
    unique_rules: bool = True,
    value_sets: Mapping | None = None,
) -> DataFrame:
    """Add one 0/1 flag column per rule, in priority order.

    ``references`` maps a rule's ``reference_table`` to a frame holding its
    ``reference_column``; ``value_sets`` may carry sets already built by
    ``reference_values_for`` so that repeated calls (one per micro-batch)
    reuse them. With ``unique_rules=False`` the unique rules are left out, for
    callers that resolve key groups by aggregation instead.
    """
    if value_sets is None:
        value_sets = reference_values_for(rules, references or {})
    out = df
    helper_cols = []
    for rule in _ordered(rules):
        if rule.kind == "reference":
            hit = f"{rule.flag_name}_hit"
            out = mark_hits(out, rule.columns[0], value_sets[(rule.reference_table, rule.reference_column)], hit)
            helper_cols.append(hit)
        elif rule.kind == "unique":
            if not unique_rules:
                continue
            out = with_key_counts(out, rule.columns, rule.count_column, rows=df.count())
            if not keep_key_counts:
                helper_cols.append(rule.count_column)
        out = out.withColumn(rule.flag_name, flag(rule_predicate(rule)))
    return out.drop(*helper_cols)


def status_column(rules: Sequence[Rule]) -> Column:
    """Most severe outcome among the failed rules, else ACCEPT."""
    status = F.lit(ACCEPT)
    for outcome in reversed(OUTCOMES):
        failed = [F.col(r.flag_name) == 1 for r in rules if r.outcome_status == outcome]
        if failed:
            any_failed = failed[0]
            for p in failed[1:]:
                any_failed = any_failed | p
            status = F.when(any_failed, F.lit(outcome)).otherwise(status)
    return status


def reason_column(rules: Sequence[Rule], status: Column) -> Column:
    """Label of the first failed rule, by priority, whose outcome is the row's status."""
    labels = [
        F.when((status == r.outcome_status) & (F.col(r.flag_name) == 1), F.lit(r.reason_label))
        for r in _ordered(rules)
    ]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def failed_rules_column(rules: Sequence[Rule]) -> Column:
    """Flag names of the failed rules, by priority; empty when none failed."""
    names = F.array(*[F.when(F.col(r.flag_name) == 1, F.lit(r.flag_name)) for r in _ordered(rules)])
    return F.filter(names, lambda x: x.isNotNull())


def total_failures_column(rules: Sequence[Rule]) -> Column:
    total = F.lit(0)
    for r in rules:
        total = total + F.col(r.flag_name)
    return total.cast("int")


def classify_with_rules(
    staged: DataFrame, rules: Sequence[Rule], references: Mapping[str, DataFrame], id_col: str = "source_row_id"
) -> DataFrame:
    """Per row: the failed rules by priority, the most severe outcome and its reason."""
    flagged = apply_rules(staged, rules, references)
    status = status_column(rules)
    return flagged.select(
        id_col,
        failed_rules_column(rules).alias("failed_rules"),
        status.alias("validation_status"),
        reason_column(rules, status).alias("primary_validation_reason"),
    )
