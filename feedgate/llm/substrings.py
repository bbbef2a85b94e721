"""Passages that repeat across documents, found by doubling the window length.

A window of many words can only repeat where its shorter windows do. So windows
of about half the length are looked up first, and only where these repeat are
they extended to twice that length, level by level up to the length asked for
or until nothing repeats any more. At the lower levels one short window stands
for each longer one: of those inside, the one with the smallest hash, which is
the same wherever the longer window occurs.

Documents are dealt over blocks. A block sends each hash once, however often it
has it, to the bucket of that hash; the bucket answers with the ones that other
blocks have too. So a passage in a third of all documents costs one entry a
block, and no task sees more than its blocks and buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.words import RAW_WORDS, Words, find_words, hash_words, whole_windows, window_hashes

WINDOW = 13
SHORTEST = 7
BLOCK_BYTES = 4 << 20
_NO_ID = np.iinfo(np.int64).max

_SENT = "bucket long, block long, level int, hashes binary, docs binary, counts binary"
_ANSWERS = "block long, level int, bucket long, hashes binary"


def window_levels(window: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths, each at most twice the one before, that end with ``window``."""
    levels = [window]
    while levels[0] > shortest:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


class Block:
    """The documents of one block, and which of their windows still repeat at each level."""

    def __init__(self, texts: pa.Table, levels: list[int], answers: pa.Table):
        texts = texts.combine_chunks()
        column = texts.column("text")
        self.texts = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
        self.doc_ids = texts.column("doc_id").to_pylist()
        self.order = np.array([_NO_ID if i is None else i for i in self.doc_ids], np.int64)
        self.levels = levels
        self.words: Words = find_words(self.texts, RAW_WORDS)
        self.hashes = hash_words(self.words)
        self.owner = self.order[self.words.owners()]
        self.answers: dict[int, dict[int, bytes]] = {}
        for row in answers.to_pylist():
            self.answers.setdefault(row["level"], {})[row["bucket"]] = row["hashes"]

    def keys(self, level: int) -> np.ndarray:
        """What is looked up at a level for each window of the next (at the last: of this) length."""
        own = window_hashes(self.hashes, self.levels[level])
        if level + 1 == len(self.levels):
            return own
        left = self.levels[level + 1] - self.levels[level] + 1
        least, width = own, 1
        while width < left:
            step = min(width, left - width)
            least = np.minimum(least[: max(0, len(least) - step)], least[step:])
            width += step
        return least

    def candidates(self, level: int) -> np.ndarray:
        """First words of the windows whose shorter windows repeat as far as is known."""
        at = np.flatnonzero(whole_windows(self.words, self.levels[min(level + 1, len(self.levels) - 1)]))
        if level == 0:
            return at
        before, number, distinct, first, last = self.own_hashes(level - 1)
        elsewhere = np.sort(np.frombuffer(b"".join(self.answers.get(level - 1, {}).values()), np.uint64))
        repeated = (first < last) | _among(distinct, elsewhere)
        return np.intersect1d(before[repeated[number]], at, assume_unique=True)

    def own_hashes(self, level: int) -> tuple[np.ndarray, ...]:
        """Candidates, their hashes' numbers, the distinct hashes, and the first and last document with each."""
        at = self.candidates(level)
        keys = self.keys(level)[at]
        distinct, number = np.unique(keys, return_inverse=True)
        order = np.lexsort((self.owner[at], number))
        ends = np.cumsum(np.bincount(number, minlength=len(distinct)))
        owner = self.owner[at][order]
        return at, number, distinct, owner[np.append(0, ends[:-1])[: len(ends)]], owner[ends - 1]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _send(levels: list[int], level: int, buckets: int) -> Callable:
    """A block's task at one level: each distinct hash to its bucket, grouped by first document."""

    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        number = texts.column("block")[0].as_py() if texts.num_rows else 0
        _, _, distinct, first, _ = Block(texts, levels, answers).own_hashes(level)
        bucket = (distinct % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((distinct, first, bucket))
        distinct, first, bucket = distinct[order], first[order], bucket[order]
        rows = []
        for b in np.unique(bucket).tolist():
            a, z = np.searchsorted(bucket, [b, b + 1])
            docs, counts = np.unique(first[a:z], return_counts=True)
            rows.append((b, number, level, distinct[a:z].tobytes(), docs.tobytes(), counts.tobytes()))
        return _rows(rows, ["bucket", "block", "level", "hashes", "docs", "counts"])

    return send


def _answer(last: bool) -> Callable:
    """A bucket's task: which hashes of a block are in another one (``last``: in an earlier document)."""

    def answer(sent: pa.Table) -> pa.Table:
        rows = sent.to_pylist()
        hashes = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
        firsts = [np.repeat(*(np.frombuffer(r[k], np.int64) for k in ("docs", "counts"))) for r in rows]
        every, first = np.concatenate(hashes), np.concatenate(firsts)
        order = np.lexsort((first, every))
        opens = np.append(True, every[order][1:] != every[order][:-1])
        group = np.cumsum(opens) - 1
        found = np.empty(len(every), bool)
        if last:
            found[order] = first[order] > first[order][opens][group]
        else:
            found[order] = np.bincount(group)[group] > 1
        out, at = [], 0
        for row, own, docs in zip(rows, hashes, firsts, strict=True):
            mine = found[at : at + len(own)]
            at += len(own)
            if last:
                mine = np.packbits(mine[np.argsort(own)])
            else:
                mine = own[mine]
            if len(mine):
                out.append((row["block"], row["level"], row["bucket"], mine.tobytes()))
        return _rows(out, ["block", "level", "bucket", "hashes"])

    return answer


def _rows(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"level": pa.int32(), "hashes": pa.binary(), "docs": pa.binary(), "counts": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({n: pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)})


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the passages that an earlier one has.

    Words are runs without white space. A word is removed if any window of
    ``window`` words over it also stands in a document with a smaller ``doc_id``.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    other words, joined by one space).

    Null texts have no words. A null id counts as larger than all others; rows
    that repeat an id are one document and remove nothing from each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / BLOCK_BYTES))
    levels = window_levels(window)
    last = len(levels) - 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block")
    blocks = docs.select("doc_id", "text", block)

    answers = docs.sparkSession.createDataFrame([], _ANSWERS)
    for level in range(len(levels)):
        sent = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_send(levels, level, count), _SENT)
        answers = answers.union(sent.groupBy("bucket").applyInArrow(_answer(level == last), _ANSWERS))

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(texts, levels, answers)
        at, number, distinct, first, _ = own.own_hashes(last)
        earlier = np.zeros(len(distinct), bool)
        bucket = (distinct % np.uint64(count)).astype(np.int64)
        for b, bits in own.answers.get(last, {}).items():
            mine = np.flatnonzero(bucket == b)
            earlier[mine] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(mine)).astype(bool)
        gone = at[earlier[number] | (own.owner[at] > first[number])]
        change = np.zeros(len(own.words.starts) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
        stays = np.cumsum(change)[:-1] == 0
        rows = []
        for i, (doc_id, text) in enumerate(zip(own.doc_ids, own.texts, strict=True)):
            keep = stays[own.words.first[i] : own.words.first[i + 1]]
            words = (text.as_py() or "").encode().split()
            rows.append((doc_id, len(keep), int(len(keep) - keep.sum()), b" ".join(compress(words, keep.tolist())).decode()))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
        return pa.table({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns, strict=True)})

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
    )
