"""Benchmark decontamination: documents that hold passages of test items.

An item is looked for as windows of consecutive words. A window can only occur
where its rarest shingle occurs, so documents are joined with that one shingle
of each window. The shingle's place gives the place of the whole window, which
must lie inside the document and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.words import (
    PLAIN_WORDS,
    Words,
    filter_rows,
    find_words,
    hash_words,
    slices,
    split_words,
    whole_windows,
    window_hashes,
)

WINDOW = 10
SHINGLE = 3
#: Item words that are sent to the tasks at a time; further items take further passes.
WORDS_AT_ONCE = 1_000_000


class ItemWindows:
    """The distinct windows of some items, and the shingle by which each is found.

    Items with fewer words than a window are one window. ``shingles`` holds the
    hashes of all their shingles in rising order, for each shingle length.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        found: dict[tuple[bytes, ...], set[str]] = {}
        for name, text in items:
            found_words = find_words(pa.array([text]), PLAIN_WORDS)
            words = split_words(found_words, PLAIN_WORDS, 0, len(found_words.starts))
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at : at + window]), set()).update({name} - {None})
        self.words = list(found)
        self.items = [sorted(names) for names in found.values()]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.own = [_shingles(w) for w in self.words]
        sizes = {min(SHINGLE, len(w)) for w in self.words}
        self.shingles = {
            size: np.unique(np.concatenate([h for h, w in zip(self.own, self.words, strict=True) if min(SHINGLE, len(w)) == size]))
            for size in sizes
        }
        self.rarest: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def choose(self, documents: dict[tuple[int, int], int]) -> None:
        """Pick each window's rarest shingle, given in how many documents each occurs."""
        chosen: dict[int, list[tuple[int, int, int]]] = {size: [] for size in self.shingles}
        for i, (words, hashes) in enumerate(zip(self.words, self.own, strict=True)):
            size = min(SHINGLE, len(words))
            numbers = np.searchsorted(self.shingles[size], hashes)
            offset = min(range(len(numbers)), key=lambda k: documents.get((size, int(numbers[k])), 0))
            chosen[size].append((int(numbers[offset]), i, offset))
        for size, rows in chosen.items():
            numbers, windows, offsets = np.array(sorted(rows), np.int64).T
            self.rarest[size] = np.searchsorted(numbers, np.arange(len(self.shingles[size]) + 1)), windows, offsets

    def occurrences(self, size: int, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the item shingles of this size occur: first word, and the shingle's number."""
        known = self.shingles[size]
        grams = window_hashes(hashes, size)
        marks = np.zeros(1 << 16, bool)
        marks[known & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(marks[grams & np.uint64(0xFFFF)] & whole_windows(words, size))
        number = np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)
        same = known[number] == grams[at]
        return at[same], number[same]

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All places where a window occurs: first word, and the window's number."""
        hashes = hash_words(words)
        places, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for size, (bounds, windows, offsets) in self.rarest.items():
            at, shingle = self.occurrences(size, words, hashes)
            each = bounds[shingle + 1] - bounds[shingle]
            rows = np.arange(each.sum()) + np.repeat(bounds[shingle] - (np.cumsum(each) - each), each)
            window, start = windows[rows], np.repeat(at, each) - offsets[rows]
            text = np.searchsorted(words.first, np.repeat(at, each), "right") - 1
            inside = (start >= words.first[text]) & (start + self.lengths[window] <= words.first[text + 1])
            window, start = window[inside], start[inside]
            equal = [
                split_words(words, PLAIN_WORDS, a, a + len(self.words[w])) == list(self.words[w])
                for a, w in zip(start.tolist(), window.tolist(), strict=True)
            ]
            places.append(start[equal])
            numbers.append(window[equal])
        return np.concatenate(places), np.concatenate(numbers)


def _shingles(words: tuple[bytes, ...]) -> np.ndarray:
    joined = find_words(pa.array([b" ".join(words)], pa.binary()).cast(pa.string()), PLAIN_WORDS)
    return window_hashes(hash_words(joined), min(SHINGLE, len(words)))


def _document_counts(docs: DataFrame, index: ItemWindows) -> dict[tuple[int, int], int]:
    """In how many documents each item shingle occurs, over all documents."""
    handed = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(known), np.int64) for size, known in handed.value.shingles.items()}
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), PLAIN_WORDS)
                hashes = hash_words(words)
                for size, total in totals.items():
                    at, number = handed.value.occurrences(size, words, hashes)
                    text = np.searchsorted(words.first, at, "right") - 1
                    total += np.bincount(np.unique(text * len(total) + number) % len(total), minlength=len(total))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"size": np.full(len(seen), size), "number": seen, "documents": total[seen]}
            )

    found = docs.select("text").mapInArrow(count, "size long, number long, documents long")
    rows = found.groupBy("size", "number").agg(F.sum("documents").alias("documents")).collect()
    return {(r.size, r.number): r.documents for r in rows}


def item_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> Iterator[ItemWindows]:
    """The benchmark's windows in blocks of at most WORDS_AT_ONCE words (but one item at least)."""
    block: list[tuple[str | None, str]] = []
    held = 0

    def ready() -> ItemWindows:
        index = ItemWindows(block, window)
        index.choose(_document_counts(docs, index) if index.words else {})
        return index

    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    for name, text in texts.toLocalIterator():
        size = len(text) // 2 + 1
        if block and held + size > WORDS_AT_ONCE:
            yield ready()
            block, held = [], 0
        block.append((name, text))
        held += size
    yield ready()


_HITS = "doc_id long, text string, n_words long, n_hit long, covered array<long>, items array<string>"
_HITS_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("covered", pa.list_(pa.int64())),
        ("items", pa.list_(pa.string())),
    ]
)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the items of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, A-Z lower-cased. Returns a row per row
    of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``covered`` (first word and end of each such stretch, in turn) and
    ``items`` (distinct ids of the items found, in order). Null texts have no
    words; items without an id mark words but are not named. Other columns are
    ignored, and a repeated ``doc_id`` keeps a row for each of its rows.
    """
    spark: SparkSession = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(index) for index in item_windows(docs, benchmark, window)]
    found = docs.select(
        "doc_id", "text", F.array().cast("array<long>").alias("covered"), F.array().cast("array<string>").alias("items")
    )
    for number, handed in enumerate(blocks, 1):
        found = found.mapInArrow(_marker(handed, last=number == len(blocks)), _HITS)
    return found.drop("text")


def _marker(handed, last: bool):
    """A task that adds one block's hits to those of the blocks before it."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), PLAIN_WORDS)
                start, window = handed.value.matches(words)
                covered = part.column("covered").to_pylist()
                items = part.column("items").to_pylist()
                hit = [sum(s[1::2]) - sum(s[::2]) for s in covered]
                text = np.searchsorted(words.first, start, "right") - 1
                for i in np.unique(text).tolist():
                    own = text == i
                    first = start[own] - words.first[i]
                    spans = [*zip(first.tolist(), (first + handed.value.lengths[window[own]]).tolist(), strict=True)]
                    covered[i] = _union([*spans, *zip(covered[i][::2], covered[i][1::2], strict=True)])
                    items[i] = sorted({*items[i], *(n for w in window[own].tolist() for n in handed.value.items[w])})
                    hit[i] = sum(covered[i][1::2]) - sum(covered[i][::2])
                texts = pa.nulls(part.num_rows, pa.string()) if last else part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), texts.cast(pa.string()), pa.array(words.counts), pa.array(hit, pa.int64())]
                    + [pa.array(covered, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                    schema=_HITS_ARROW,
                )

    return mark


def _union(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching stretches put together; begin and end in turn."""
    out: list[int] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold any window of an item; all columns stay."""
    for index in list(item_windows(docs, benchmark, window)):
        docs = filter_rows(docs, _clean(docs.sparkSession.sparkContext.broadcast(index)))
    return docs


def _clean(handed):
    def clean(part: pa.RecordBatch) -> np.ndarray:
        words = find_words(part.column("text"), PLAIN_WORDS)
        stays = np.ones(part.num_rows, bool)
        stays[np.searchsorted(words.first, handed.value.matches(words)[0], "right") - 1] = False
        return stays

    return clean
