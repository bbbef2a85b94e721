"""Rules kept as data: the engine agrees with a plain Python evaluation of the same rules."""

from __future__ import annotations

import re
from collections import Counter

from feedgate.operators.reconcile import rule_hit_counts
from feedgate.operators.rules import Rule, apply_rules, classify_with_rules, rules_from_rule_book
from feedgate.schema import RULE_BOOK_SCHEMA
from feedgate.sources.staging import staged_feed
from tests.conftest import landing_frame

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Made-up feed lines with odd values: NULLs, blanks, text numbers, repeated keys.
ROWS = [
    ("f_1.csv", 2, "2024-01-01", "S1", "P1", "5", {"units_sold": "-2"}),
    ("f_1.csv", 3, "2024-01-01", "S1", "P1", "-1", {"units_sold": "3"}),
    ("f_1.csv", 4, "2024-01-02", None, "P2", " 7 ", {"units_sold": "12 units"}),
    ("f_1.csv", 5, "2024-01-02", "S2", None, "x", {"units_sold": None}),
    ("f_2.csv", 2, None, None, None, None, {"units_sold": "1e1"}),
    ("f_2.csv", 3, None, None, None, None, {"units_sold": "-0.5"}),
    ("f_2.csv", 4, "2024-01-03", "s1", "P9", "10.0", {"units_sold": "0"}),
]

RULES = [
    Rule("needs_product", "required", ("product_id",), "REJECT", "No product", 10, 1),
    Rule("known_store", "reference", ("store_id",), "QUARANTINE", "Store?", 20, 2, "stores", "store_id"),
    Rule("big_sale", "range", ("units_sold",), "QUARANTINE", "Big sale", 30, 3, comparison=">=", threshold=10.0),
    Rule("same_day_store", "unique", ("date", "store_id"), "REJECT", "Repeat day", 40, 4),
    Rule("neg_inventory", "range", ("inventory_level",), "QUARANTINE", "Negative", 50, 5, comparison="<", threshold=0.0),
]

OPS = {">=": lambda v, t: v >= t, "<": lambda v, t: v < t}


def _number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    return float(t) if DECIMAL.fullmatch(t) else None


def _brute(rows, rules, stores):
    fields = []
    for f, line, date, store, product, inv, extra in rows:
        fields.append({"date": date, "store_id": store, "product_id": product, "inventory_level": inv, **extra})
    out = []
    for i, r in enumerate(fields):
        failed = []
        for rule in sorted(rules, key=lambda x: x.priority):
            v = r.get(rule.columns[0])
            if rule.kind == "required":
                bad = v is None
            elif rule.kind == "reference":
                bad = v is not None and v not in stores
            elif rule.kind == "range":
                n = _number(v)
                bad = n is not None and OPS[rule.comparison](n, rule.threshold)
            else:
                key = tuple(r.get(c) for c in rule.columns)
                bad = sum(1 for o in fields if tuple(o.get(c) for c in rule.columns) == key) > 1
            if bad:
                failed.append(rule)
        if any(x.outcome_status == "REJECT" for x in failed):
            status = "REJECT"
        elif failed:
            status = "QUARANTINE"
        else:
            status = "ACCEPT"
        reason = next((x.reason_label for x in failed if x.outcome_status == status), None)
        out.append((i + 1, [x.flag_name for x in failed], status, reason))
    return out


def test_rule_engine_matches_brute_force(spark):
    landing = landing_frame(spark, ROWS)
    stores = spark.createDataFrame([("S1",), ("S2",)], "store_id string")
    got = sorted(
        (r["source_row_id"], list(r["failed_rules"]), r["validation_status"], r["primary_validation_reason"])
        for r in classify_with_rules(staged_feed(landing), RULES, {"stores": stores}).collect()
    )
    assert got == _brute(ROWS, RULES, {"S1", "S2"})


def test_hit_counts_keep_zeros(spark):
    landing = landing_frame(spark, ROWS)
    stores = spark.createDataFrame([("S1",), ("S2",)], "store_id string")
    never = Rule("never", "range", ("units_sold",), "QUARANTINE", "Never", 60, 6, comparison="<", threshold=-1e9)
    rules = RULES + [never]
    counts = {r["flag_name"]: r["failed_rows"] for r in rule_hit_counts(
        apply_rules(staged_feed(landing), rules, {"stores": stores}), rules).collect()}
    expected = Counter(name for _, failed, _, _ in _brute(ROWS, rules, {"S1", "S2"}) for name in failed)
    assert counts == {r.flag_name: expected.get(r.flag_name, 0) for r in rules}


def test_rule_book_rows_become_rules_in_priority_order(spark):
    book = spark.createDataFrame(
        [
            (2, 20, "b_flag", "range", ["units_sold"], None, None, "<", 0.0, "QUARANTINE", "B", True),
            (1, 10, "a_flag", "required", ["product_id"], None, None, None, None, "REJECT", "A", True),
            (3, 30, "c_flag", "required", ["store_id"], None, None, None, None, "QUARANTINE", "C", False),
        ],
        RULE_BOOK_SCHEMA,
    )
    rules = rules_from_rule_book(book)
    assert [r.flag_name for r in rules] == ["a_flag", "b_flag"]
    assert rules[1].comparison == "<" and rules[1].threshold == 0.0
