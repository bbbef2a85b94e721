"""Vector search and ranked lexical search against plain Python on small tables made for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedgate.llm import ranking, vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, best=10) -> dict:
    """(item, rank) -> (document, score); ``docs`` are (id, text) rows, ``items`` maps ids to Counters."""
    counted = [(i, terms(t)) for i, t in docs]
    filled = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = {}
    for name, asked in items.items():
        scores = []
        for i, own in counted:
            damping = 100 - 75 + 75 * own.total() * filled // max(1, length)
            score = 0
            for term, repeats in asked.items():
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                score += repeats * weight * (10**9 * own[term] // (1000 * own[term] + 8 * damping))
            if score > 0:
                scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1):
            out[name, rank] = (i, -score)
    return out


WORDS = ["the", "The", "of", "éa", "Éa", "x1", "42", "naïve", "end", "friend", "a", "b-c", "q"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    joined = [pick.choice([" ", ", ", "\n", "_", "—"]).join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(80)]
    return [*enumerate([*joined, *joined[:30], None, "", "...", "friend " * 9000, "the end"]), (None, joined[0]), (5, joined[5])]


@pytest.mark.parametrize("item_bytes", [1 << 20, 20])
def test_ranked_documents(spark, monkeypatch, texts, item_bytes):
    monkeypatch.setattr(ranking, "ITEM_BYTES", item_bytes)
    items = [(1, "The end of the friend"), (2, "q"), (2, "naïve q"), (2, "q"), (3, None), (4, ""), (5, "absent"), (None, "42 x1")]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in texts], "doc_id long, text string, score int, term string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in ranking.rank_documents(docs.repartition(4), asked).collect()}
    assert got == ranked(texts, {1: terms(items[0][1]), 2: terms("q naïve q"), None: terms("42 x1")})


def test_ranking_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("one", "b")], "item_id string, text string")
    assert [(r.item_id, r.doc_id) for r in ranking.rank_documents(docs, items).collect()] == [("one", 1)]
    assert ranking.rank_documents(docs.limit(0), items).isEmpty()
    assert ranking.rank_documents(docs, items.limit(0)).isEmpty()


def nearest(rows, best=10) -> set:
    """(query, rank, id, score) of whole-number vectors in a dict."""
    out = set()
    for q in (i for i in rows if i % 100 == 0):
        scores = [(-sum(x * y for x, y in zip(rows[q], v)), i) for i, v in rows.items() if i != q]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)}
    return out


@pytest.mark.parametrize("query_bytes", [1 << 20, 500])
def test_nearest_vectors(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(vectors, "QUERY_BYTES", query_bytes)
    pick = random.Random(8)
    rows = {i: [pick.uniform(-1, 1) for _ in range(6)] for i in range(0, 900, 3)}
    # A vector that a third of the rows have, whole and short vectors, and values too large for exact floating point.
    rows |= {i: [0.5, -0.25, 0.75, 0.0, 0.5, 0.5] for i in range(1, 450, 3)}
    rows |= {1000: [0.5], 1001: [], 1100: [3e9, -3e9, 1.0]}
    bad = [(None, [1.0] * 6), (2000, None), (2100, [None, 1.0]), (2200, [math.nan]), (2300, [math.inf, 0.0])]
    table = spark.createDataFrame(
        [(i, v, 1, 2) for i, v in [*rows.items(), *bad, (300, rows[300]), (300, [9.0])]],
        "vec_id long, embedding array<double>, score int, vector int",
    )
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    found = vectors.nearest_vectors(table.repartition(5), F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in found.collect()} == nearest(whole)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    found = vectors.nearest_vectors(table, F.col("vec_id") == 0, scale=1)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 2), (0, 2, 2, -1)]
    assert vectors.nearest_vectors(table.limit(0), F.col("vec_id") == 0).isEmpty()
