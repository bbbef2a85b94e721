"""Near duplicates by word shingles: a chosen-path similarity join.

Each distinct set of shingles is boiled down to minwise tokens; two sets agree
in each token with the probability of their similarity. Trees then split the
sets: every node picks two of the tokens by a hash of its path, and a set goes
on to the child that its own token names, so that similar sets keep meeting and
others part. Nodes with few sets, or at the last level, are compared. One tree
can part a similar pair by chance; several independent ones make that as rare
as asked for. Whether two sets are linked is always decided on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.llm.components import components
from feedgate.llm.store import kept, staying_rows
from feedgate.llm.words import FOLDED_WORDS, find_words, hash_words, mix, slices, window_hashes

SHINGLE = 5
PERCENT = 85
#: Share of linked pairs that meet in at least one node.
RECALL = 0.999999
TOKENS = 64
BRANCHES = 2
LEVELS = 4
SMALL_NODE = 50
#: Members of a leaf, and shingles of a group, that one task compares; larger ones are cut into blocks.
LARGE_LEAF = 10_000
LARGE_GROUP = 4_000_000
#: Pairs whose tokens agree in this much less than the limit aren't compared in full: about six standard errors.
MARGIN = 0.3

_SET = ["n_shingles", "set_one", "set_two"]
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def document_shingles(part: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """The set of each row's shingle hashes, in rising order.

    A text with fewer words than a shingle has its whole word sequence as the
    only one; a text without words has none.
    """
    words = find_words(part.column("text"), FOLDED_WORDS)
    hashes = hash_words(words)
    windows = window_hashes(hashes, shingle)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= shingle:
            own = np.sort(windows[begin : end - shingle + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif end > begin:
            yield window_hashes(hashes[begin:end], end - begin)
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, a hash of the text, set size, a 128-bit hash of the set and its minwise tokens."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for own in document_shingles(part, shingle):
                    tokens = np.empty(TOKENS, np.uint32)
                    for k, factor in enumerate(_FACTORS) if len(own) else ():
                        tokens[k] = (own * factor).min() >> np.uint64(32)
                    more = mix(own + np.uint64(1))
                    rows.append((len(own), own.sum().astype(np.int64), more.sum().astype(np.int64), tokens.tobytes()))
                size, one, two, tokens = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("mark"), pa.array(size, pa.int64())]
                    + [pa.array(one), pa.array(two), pa.array(tokens)],
                    ["doc_id", "mark", "n_shingles", "set_one", "set_two", "tokens"],
                )

    columns = "doc_id long, mark long, n_shingles long, set_one long, set_two long, tokens binary"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(sets, columns)


def trees_needed(similarity: float, recall: float = RECALL) -> int:
    """How many trees keep a pair of this similarity together in at least one, as often as asked for.

    All trees draw on the same tokens: a pair that agrees in few of them by chance
    is parted more often in every tree. So the trees are counted over all numbers of
    tokens that a pair can agree in; one that agrees in none can't be found.
    """
    agree = np.arange(1, TOKENS + 1)
    odds = np.array([math.comb(TOKENS, k) * similarity**k * (1 - similarity) ** (TOKENS - k) for k in agree.tolist()])
    together = np.ones(TOKENS)
    for _ in range(LEVELS):
        together = 1 - (1 - agree / TOKENS * together) ** BRANCHES
    trees = 1
    while odds @ (1 - together) ** trees > 1 - recall:
        trees += 1
    return trees


def _children(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The BRANCHES children of each node that the set with these tokens goes on to."""
    paths = mix(nodes[:, None] * np.uint64(BRANCHES) + np.arange(1, BRANCHES + 1, dtype=np.uint64))
    return mix(paths + tokens[paths % np.uint64(TOKENS)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).ravel()


def _split(sets: DataFrame) -> DataFrame:
    """One level down: (``node``, ``doc_id``) of the children of each row's ``nodes``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, children = [], []
            columns = (batch.column(name).to_pylist() for name in ("doc_id", "nodes", "tokens"))
            for doc_id, nodes, tokens in zip(*columns, strict=True):
                own = np.unique(_children(np.array(nodes, np.int64).view(np.uint64), np.frombuffer(tokens, np.uint32)))
                children.append(own.view(np.int64))
                ids.append(np.full(len(own), doc_id))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(children)), pa.array(np.concatenate(ids))], ["node", "doc_id"]
                )

    return sets.select("doc_id", "nodes", "tokens").mapInArrow(split, "node long, doc_id long")


@F.pandas_udf(T.DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of equal tokens."""
    a, b = (np.frombuffer(b"".join(x), np.uint32).reshape(-1, TOKENS) for x in (left, right))
    return pd.Series((a == b).mean(axis=1))


def leader_pairs(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Each node's first member paired with those of other groups, as far as their tokens agree enough."""
    leaders = members.groupBy("node").agg(F.min(F.struct("group", "doc_id")).alias("leader"))
    others = members.join(leaders, "node").where("group > leader.group")
    pairs = others.select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("left_tokens"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("right_tokens"))
    return pairs.join(left, "a").join(right, "b").where(_agreement("left_tokens", "right_tokens") >= least).select("a", "b")


def _ties(ids: np.ndarray, groups: np.ndarray, similar: Callable[[int], np.ndarray]) -> pa.Table:
    """Pairs that tie together all groups between which there is a similar pair.

    ``similar`` compares one member with all. Members are compared until only
    the largest group has some left that weren't, so no pair of different groups
    is missed, while those that are in one group already cost nothing. Each pair
    is a group's first member and that of all it is tied to.
    """
    before, groups = groups, groups.copy()
    waiting = np.ones(len(ids), bool)
    while True:
        names, sizes = np.unique(groups, return_counts=True)
        largest = names[sizes.argmax()] if sizes.max() > 1 else None
        left = np.flatnonzero(waiting & (groups != largest) if largest is not None else waiting)
        if len(names) == 1 or not len(left):
            break
        for one in left:
            waiting[one] = False
            others = similar(one) & (groups != groups[one])
            if others.any():
                groups[np.isin(groups, groups[others])] = groups[one]
                break
    order = np.argsort(ids, kind="stable")
    _, own = np.unique(before[order], return_index=True)
    _, first, whole = np.unique(groups[order], return_index=True, return_inverse=True)
    a, b = ids[order][first[whole[own]]], ids[order][own]
    return pa.table({"a": a[a != b], "b": b[a != b]}, pa.schema(_TIES))


_TIES = [("a", pa.int64()), ("b", pa.int64())]


def _in_blocks(members: DataFrame, key: str, weight: Column, limit: int) -> DataFrame:
    """``members`` with the tasks (``i``, ``j``) that compare them with the others of their ``key``.

    Where the weights of a key add up to more than ``limit``, its members are dealt
    over blocks, and there is a task for every two blocks.
    """
    blocks = members.groupBy(key).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    return (
        members.join(blocks, key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own <> other")
        .withColumns({"i": F.least("own", other), "j": F.greatest("own", other)})
        .drop("own", "other", "blocks")
    )


def _labels(pairs: DataFrame) -> DataFrame:
    """A ``label`` for each member (``labelled``) of ``pairs`` but the smallest ones: one that pairs lead to.

    Each takes its smallest partner's label, twice over. That isn't always the smallest of all it is tied to,
    but members with the same label are tied together.
    """
    labels = pairs.groupBy(F.col("b").alias("labelled")).agg(F.min("a").alias("label"))
    for _ in range(2):
        onward = labels.select(F.col("labelled").alias("label"), F.col("label").alias("onward"))
        labels = labels.join(onward, "label", "left").select("labelled", F.coalesce("onward", "label").alias("label"))
    return kept(labels)


def _grouped(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of all nodes with their ``group`` so far."""
    return members.join(labels, members.doc_id == labels.labelled, "left").select(
        "node", "doc_id", F.coalesce("label", "doc_id").alias("group")
    )


def _mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members, with their ``group`` so far, of those nodes that hold more than one.

    ``others`` counts the members of a node that aren't in its largest group.
    """
    members = _grouped(members, labels)
    groups = members.groupBy("node", "group").count().groupBy("node")
    others = groups.agg((F.sum("count") - F.max("count")).alias("others")).where("others > 0")
    return members.join(others, "node")


def leaf_pairs(leaves: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs that tie together all members of ``leaves`` whose tokens agree enough, by comparing them exhaustively."""

    def compare(rows: pa.Table) -> pa.Table:
        tokens = np.frombuffer(b"".join(rows.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
        ids, groups = np.asarray(rows.column("doc_id")), np.asarray(rows.column("group"))
        return _ties(ids, groups, lambda one: (tokens == tokens[one]).mean(axis=1) >= least)

    tasks = _in_blocks(leaves, "node", F.lit(1), LARGE_LEAF).join(sets.select("doc_id", "tokens"), "doc_id")
    return tasks.groupBy("node", "i", "j").applyInArrow(compare, "a long, b long")


def token_pairs(sets: DataFrame, trees: int, least: float) -> DataFrame:
    """Pairs that tie together all sets that may be linked, by their tokens.

    On each level, the members of a node are compared with its first one, which ties
    most near copies together. A node whose members are all in one group has nothing left to
    find. Of the rest, those with more than SMALL_NODE members outside their largest group are split
    again, up to LEVELS times. In the others, these members are compared with all.
    """
    roots = F.array(*(F.lit(t) for t in range(1, trees + 1))).cast("array<long>")
    frontier, leaves, pairs, labels = sets.withColumn("nodes", roots), [], [], None
    for level in range(1, LEVELS + 1):
        members = _split(frontier)
        members = kept(members.join(members.groupBy("node").count().where("count > 1"), "node", "left_semi"))
        if labels is None:
            sets = kept(sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
        apart = _grouped(members, labels) if labels else members.withColumn("group", F.col("doc_id"))
        pairs.append(kept(leader_pairs(apart, sets, least)))
        labels = _labels(reduce(DataFrame.union, pairs))
        members = kept(_mixed(members, labels))
        small = F.lit(level == LEVELS) | (F.col("others") <= SMALL_NODE)
        leaves.append(members.where(small).select("node", "doc_id"))
        large = members.where(~small).groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
        if large.isEmpty():
            break
        frontier = sets.join(large, "doc_id")
    leaves = _mixed(reduce(DataFrame.union, leaves), labels)
    return reduce(DataFrame.union, [*pairs, leaf_pairs(leaves, sets, least)])


def full_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets (``shingles``, an array) of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                own = list(document_shingles(part, shingle))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
                values = pa.array(np.concatenate(own).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), values)], ["doc_id", "shingles"]
                )

    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return texts.mapInArrow(sets, "doc_id long, shingles array<long>")


def linked(full: DataFrame, percent: int) -> DataFrame:
    """Pairs that tie together all documents of each ``component`` that links lead to.

    ``full`` has their ``doc_id`` and ``shingles``. Two documents are linked if
    ``percent`` of the union of their sets is in both.
    """

    def compare(rows: pa.Table) -> pa.Table:
        ids = np.asarray(rows.column("doc_id"))
        lists = rows.column("shingles").combine_chunks()
        sizes = np.asarray(lists.value_lengths())
        begins = np.cumsum(sizes) - sizes
        _, shingles = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        mine = np.zeros(shingles.max() + 1, bool)

        def similar(one: int) -> np.ndarray:
            own = shingles[begins[one] : begins[one] + sizes[one]]
            mine[own] = True
            common = np.add.reduceat(mine[shingles].astype(np.int64), begins)
            mine[own] = False
            return 100 * common >= percent * (sizes + sizes[one] - common)

        return _ties(ids, np.arange(len(ids)), similar)

    tasks = _in_blocks(full, "component", F.size("shingles"), LARGE_GROUP)
    return tasks.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words are runs without white space, A-Z lower-cased; two documents are linked
    if their sets of ``shingle``-word sequences have ``percent`` of the union in
    common. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (if that is its own).

    Null texts and texts without words are linked with nothing. A row without id
    is only linked with rows of the same set; rows that repeat an id are one
    document.
    """
    return _grouped_rows(docs, percent, shingle).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped_rows(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The result of near_groups, with the hashes of each row's text and set."""
    least = percent / 100 - MARGIN
    rows = kept(shingle_sets(docs, shingle))
    classes = kept(
        rows.where("n_shingles > 0")
        .groupBy(_SET)
        .agg(F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens"))
    )
    sets = classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "tokens")

    # Tokens tell which documents may be linked at all; only their texts are read again.
    guess = kept(components(token_pairs(sets, trees_needed(percent / 100), least)))
    full = full_sets(docs, guess.select(F.col("node").alias("doc_id")), shingle)
    full = full.join(guess, full.doc_id == guess.node).select("component", "doc_id", "shingles")
    found = components(linked(full, percent))

    grouped = classes.join(found, classes.first_id == found.node, "left").select(
        *_SET, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return (
        rows.drop("tokens")
        .join(grouped, _SET, "left")
        .select("doc_id", "mark", *_SET, component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are.

    Of rows that share id and set, one stays.
    """
    texts = _grouped_rows(docs, percent, shingle).where("kept").groupBy("doc_id", *_SET, "mark").agg(F.count("*").alias("copies"))
    stay = texts.groupBy("doc_id", *_SET).agg(F.min(F.struct("mark", "copies")).alias("one")).select("doc_id", "one.*")
    return staying_rows(docs, F.xxhash64("text"), stay)
