"""Ranked lexical search: documents for each item, by the words that they share.

An Aho-Corasick automaton of all item terms reads the texts as they are, so
that no index of the documents is needed. Its patterns have a blank on either side,
and so have the words of a text: a term never matches inside a longer word. The
first reading counts how many documents hold each term, the second one scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.words import PLAIN_WORDS, find_words, slices

BEST = 10
#: Item text that one automaton is built from; more items are searched for in several readings.
ITEM_BYTES = 16 << 20
#: Scores of documents by items that a task holds at once.
SCORES_AT_ONCE = 4 << 20
_BLANKED = bytes(int(b) if keep else 0x20 for b, keep in zip(PLAIN_WORDS.fold, PLAIN_WORDS.keep, strict=True))
#: Stands for a missing document id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def blanked(text: str) -> str:
    """``text`` with A-Z lower-cased, all that isn't part of a term as blanks, and a blank at either end."""
    return f" {text.encode().translate(_BLANKED).decode()} "


class ItemTerms:
    """The terms of some items: an automaton that finds them, and which items ask for each how often."""

    def __init__(self, items: list[tuple[object, str]]):
        self.names = list(dict.fromkeys(name for name, _ in items))
        number = {name: i for i, name in enumerate(self.names)}
        asked: dict[str, Counter] = {}
        for name, text in items:
            for term in blanked(text).split():
                asked.setdefault(term, Counter())[number[name]] += 1
        self.finder = ahocorasick.Automaton()
        for i, term in enumerate(asked):
            self.finder.add_word(f" {term} ", i)
        self.finder.make_automaton()
        sizes = [len(items) for items in asked.values()]
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.items = np.array([i for items in asked.values() for i in items], np.int64)
        self.repeats = np.array([n for items in asked.values() for n in items.values()], np.int64)

    def __len__(self) -> int:
        return len(self.first) - 1

    def count(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the terms that it holds, and how often."""
        for text in texts:
            found = Counter(map(itemgetter(1), self.finder.iter(blanked(text.as_py() or "")))) if len(self) else {}
            yield np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def _document_counts(docs: DataFrame, terms: Broadcast) -> tuple[int, int, np.ndarray]:
    """How many documents have terms at all, how many terms those are, and how many documents hold each item term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, length = np.zeros(len(terms.value), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch):
                sizes = find_words(part.column("text"), PLAIN_WORDS).counts
                filled, length = filled + int((sizes > 0).sum()), length + int(sizes.sum())
                for found, _ in terms.value.count(part.column("text")):
                    holding[found] += 1
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict(
            {"term": np.append([-2, -1], seen), "documents": np.append([filled, length], holding[seen])}
        )

    found = docs.select("text").mapInArrow(count, "term long, documents long")
    # One number for each term of the automaton at most.
    total = {r.term: r.documents for r in found.groupBy("term").agg(F.sum("documents").alias("documents")).collect()}
    return total.get(-2, 0), total.get(-1, 0), np.array([total.get(t, 0) for t in range(len(terms.value))], np.int64)


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each term's rarity."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


class _Best:
    """The highest scores of each item so far; among equal ones the smallest document ids."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.least = np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores`` (documents by items) of the documents ``ids``."""
        doc, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, np.stack([item, -scores[doc, item], ids[doc]])], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        self.rows = rows[:, rank < self.best]
        full = rows[:, rank == self.best - 1]
        self.least[full[0]] = -full[1]


def _block_ranking(docs: DataFrame, items: list[tuple[object, str]], kind: pa.DataType, best: int) -> DataFrame:
    """Candidates for the ``best`` documents of each item: at least those, from every task its own."""
    context = docs.sparkSession.sparkContext
    terms = context.broadcast(ItemTerms(items))
    documents, length, holding = _document_counts(docs, terms)
    weights = context.broadcast(term_weights(documents, holding))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = terms.value, weights.value
        top, at_once = _Best(len(known.names), best), max(1, SCORES_AT_ONCE // max(1, len(known.names)))
        for batch in batches:
            for part in (p for whole in slices(batch) for p in _runs(whole, at_once)):
                sizes = find_words(part.column("text"), PLAIN_WORDS).counts
                scores = np.zeros((part.num_rows, len(known.names)), np.int64)
                for row, (found, times) in enumerate(known.count(part.column("text"))):
                    if len(found):
                        damping = 8 * (25 + 75 * int(sizes[row]) * documents // length)
                        value = weight[found] * (1_000_000_000 * times // (1000 * times + damping))
                        begin, asked = known.first[found], known.first[found + 1] - known.first[found]
                        at = np.repeat(begin - np.cumsum(asked) + asked, asked) + np.arange(asked.sum())
                        np.add.at(scores[row], known.items[at], known.repeats[at] * np.repeat(value, asked))
                top.add(np.asarray(part.column("doc_id").fill_null(_NO_ID)), scores)
        item, score, ids = top.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.names, kind).take(pa.array(item)), pa.array(ids, mask=ids == _NO_ID), pa.array(-score)],
            ["item_id", "doc_id", "score"],
        )

    name = "string" if kind == pa.string() else "long"
    return docs.select("doc_id", "text").mapInArrow(score, f"item_id {name}, doc_id long, score long")


def _runs(part: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (part.slice(at, rows) for at in range(0, part.num_rows, rows))


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters and digits, A-Z lower-cased. A term counts for more the
    fewer documents hold it, and less with every repetition and in long documents
    (BM25 in whole numbers). Only scores above 0 are listed; of equal ones the
    smaller ``doc_id`` comes first, a missing one last.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` (text or whole
    numbers) and ``text``; other columns are ignored. Null texts have no terms. Rows of
    ``docs`` that repeat an id are ranked each. Repeated rows of ``items`` count once,
    and rows with the same id and different texts are one item with the terms of all.
    """
    text_ids = dict(items.dtypes)["item_id"] == "string"
    kind, name = (pa.string(), "string") if text_ids else (pa.int64(), "long")
    items = items.where("text is not null").select(F.col("item_id").cast(name).alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    found = docs.sparkSession.createDataFrame([], f"item_id {name}, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if own:
            found = found.union(_block_ranking(docs, [(r.item_id, r.text) for r in own], kind, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")
