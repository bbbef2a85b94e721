"""Exact, near and passage duplicates against plain Python on small texts made for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from feedgate.llm import near
from feedgate.llm.components import components
from feedgate.llm.exact import drop_exact_duplicates, exact_groups
from feedgate.llm.near import BRANCHES, LEVELS, RECALL, TOKENS, drop_near_duplicates, near_groups, trees_needed
from feedgate.llm.substrings import repeated_passages, window_levels

SCHEMA = "doc_id long, text string, kept string, component long"


def texts(seed: int = 3) -> list[tuple[int, str | None]]:
    """Random word texts with exact copies, near copies, shared passages, blanks and nulls."""
    pick = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Éx", "tu") for b in ("ra", "ne", "so", "zz", "p,")]

    def words(n):
        return [pick.choice(vocabulary) for _ in range(n)]

    passage, base = words(40), words(200)
    out = [" ".join(words(pick.randint(1, 300))) for _ in range(25)]
    out += [" ".join(base)] * 4 + ["  ".join(base), " ".join(base).upper()]
    for changes in (1, 2, 3, 4, 5, 6, 8, 12, 20):
        near = list(base)
        for _ in range(changes):
            near[pick.randrange(len(near))] = "changed"
        out.append("\n".join(near))
    out += [" ".join(words(30) + passage + words(9)) for _ in range(8)]
    out += ["", " \t\n", None, "one", "One", "one two three four", "é" * 300, "x " * 5000]
    pick.shuffle(out)
    return list(enumerate(out, 1))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_groups(docs):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts()}
    length = {i: len(t or "") for i, t in texts()}
    want = {}
    for i, own in bare.items():
        group = [j for j in bare if bare[j] == own]
        best = min(group, key=lambda j: (-length[j], j))
        want[i] = (best, len(group), best == i, hashlib.sha256(own.encode()).hexdigest())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in exact_groups(docs, digest_all=True).collect()}
    assert got == want
    sparse = exact_groups(docs).where("group_size > 1 and digest is null")
    assert sparse.isEmpty()
    stay = drop_exact_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(i for i, w in want.items() if w[2])


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_groups(docs):
    sets = {i: shingles(t) for i, t in texts()}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    stay = drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted({c for c in component.values()})


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_trees_that_share_their_tokens_find_enough_pairs(similarity):
    missed = 0.0
    for agree in range(TOKENS + 1):
        together = 1.0
        for _ in range(LEVELS):
            together = 1 - (1 - agree / TOKENS * together) ** BRANCHES
        odds = math.comb(TOKENS, agree) * similarity**agree * (1 - similarity) ** (TOKENS - agree)
        missed += odds * (1 - together) ** trees_needed(similarity)
    assert missed <= 1 - RECALL


@pytest.mark.parametrize("window", [13, 5, 30])
def test_repeated_passages(docs, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts()}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k : k + window]), i)
    want = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages(docs, window).collect()}
    assert got == want


def test_window_levels_double():
    assert window_levels(13) == [7, 13]
    assert window_levels(50) == [7, 13, 25, 50]


def test_components_of_a_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(101, 100), (101, 102), (102, 100), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_empty_tables_and_missing_ids(spark, docs):
    empty = docs.limit(0)
    assert exact_groups(empty).isEmpty() and near_groups(empty).isEmpty() and repeated_passages(empty).isEmpty()
    odd = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    assert exact_groups(odd).count() == near_groups(odd).count() == repeated_passages(odd).count() == 4
    assert exact_groups(odd).where(F.col("doc_id").isNull()).first().keep_id == 1
    assert near_groups(odd).where(F.col("doc_id").isNull()).first().component_id == 1


def test_repeated_rows_and_rows_without_id_are_dropped(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "a  b c"), (None, "a b c"), (None, "d e"), (None, "d e"), (None, "f"), (2, "f"), (2, "g")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, kept int")
    exact = drop_exact_duplicates(docs)
    assert exact.columns == docs.columns
    want = [(1, "a  b c"), (2, "f"), (2, "g"), (None, "d e")]
    assert sorted(((r.doc_id, r.text) for r in exact.collect()), key=str) == want
    near = [(r.doc_id, " ".join(r.text.split())) for r in drop_near_duplicates(docs).collect()]
    assert sorted(near, key=str) == [(1, "a b c"), *want[1:]]


@pytest.fixture
def narrow_nodes(monkeypatch):
    """Limits at which a few documents split nodes and fill blocks."""
    for name, value in {"SMALL_NODE": 5, "LARGE_LEAF": 20, "LARGE_GROUP": 3000}.items():
        monkeypatch.setattr(near, name, value)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_groups_over_split_nodes_and_blocks(spark, narrow_nodes, percent):
    pick = random.Random(6)
    bases = [[f"{b}w{k}" for k in range(100)] for b in range(2)]
    rows = []
    for i in range(260):
        words = list(bases[i % 2])
        for _ in range(pick.choice([0, 1, 2, 3, 4, 6, 30])):
            words[pick.randrange(100)] = f"n{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if component[i] != component[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in near_groups(docs, percent).collect()} == component


def test_columns_of_any_name_stay(spark):
    names = ["doc_id", "text", "own_mark", "own_id", "stay_id", "row", "copies", "node", "group"]
    docs = spark.createDataFrame([(i, t, *range(7)) for i, t in [(1, "a b"), (2, "a b"), (2, "a b"), (3, "c")]], names)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        stay = drop(docs)
        assert stay.columns == names
        assert sorted(map(tuple, stay.collect())) == [(1, "a b", *range(7)), (3, "c", *range(7))]
