"""The dataset manifest against plain hashing on rows made for the tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from feedgate.llm.manifest import RUN, folded, leaf_digest, proof_digest, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, size int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings on every level."""
    proofs: list[list[str]] = [[] for _ in nodes]
    width = 1
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            at = i // width
            run = range(at // RUN * RUN, min(len(nodes), at // RUN * RUN + RUN))
            proof += [nodes[k] for k in run if k != at]
        nodes, width = [digest(*nodes[k : k + RUN]) for k in range(0, len(nodes), RUN)], width * RUN
    return nodes[0], proofs


def prove(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return prove_rows(docs.select("doc_id", "source", leaf_digest().alias("leaf"), "node", "size"))


def test_proofs(spark):
    sizes = {None: 3, "": 1, "a": 16, "big": 289, "é": 17, "z": 33} | {f"s{i}": 1 for i in range(14)}
    rows = [
        (i, source, None if i % 3 else "en", i, None if i % 5 == 0 else f"Texte é {i}", "clash", 0)
        for k, (source, n) in enumerate(sizes.items())
        for i in range(1000 * k, 1000 * k + n)
    ]
    rows[2] = (None, *rows[2][1:])
    rows += [rows[40]] * 2
    subroots, want = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0]))
        subroot, proofs = tree([leaf(r) for r in own])
        want += [(r[0], leaf(r), subroot, len(subroots), p) for r, p in zip(own, proofs, strict=True)]
        subroots.append(subroot)
    root, above = tree(subroots)
    want = [(i, own, subroot, root, digest(*p, *above[k]), root) for i, own, subroot, k, p in want]
    steps = F.col("steps")
    got = prove(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(steps), folded(F.col("leaf"), steps))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_changed_row_does_not_fit(spark):
    rows = [(i, "a", "en", 4, f"Text {i}", "", 0) for i in range(40)]
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    fits = prove(spark, rows).where(folded(changed, F.col("steps")) == F.col("root"))
    assert {r.doc_id for r in fits.collect()} == set(range(40)) - {7}


def test_one_row_and_none(spark):
    rows = [(1, "a", None, None, "x", "", 0)]
    only = prove(spark, rows).first()
    assert only.leaf == only.subroot == only.root == leaf(rows[0]) and only.steps == []
    assert prove(spark, []).isEmpty()
