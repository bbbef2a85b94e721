"""Words, word windows and their hashes for whole Arrow batches of texts.

Everything works on the UTF-8 bytes of many texts at once with numpy, so that
a task needs no Python loop over words. All separators are ASCII characters,
which never occur inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
_LONG_WORD = 64
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and what each byte is compared as."""

    keep: np.ndarray
    fold: np.ndarray


def word_rule(keep: Callable[[int], bool], lower: bool) -> WordRule:
    """Words of the bytes that ``keep`` accepts, after lower-casing A-Z if ``lower``."""
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    return WordRule(np.array([keep(int(b)) for b in fold]), fold)


def _not_space(byte: int) -> bool:
    return byte != 0x20 and not 0x09 <= byte <= 0x0D


def _alphanumeric(byte: int) -> bool:
    return 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80


#: Runs without white space, as they stand.
RAW_WORDS = word_rule(_not_space, lower=False)
#: Runs without white space, A-Z lower-cased.
FOLDED_WORDS = word_rule(_not_space, lower=True)
#: Runs of letters and digits (every non-ASCII character counts as one), A-Z lower-cased.
PLAIN_WORDS = word_rule(_alphanumeric, lower=True)


@dataclass
class Words:
    """The words of several texts: byte ranges in ``data``, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each text begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, rule: WordRule) -> Words:
    """All words of all texts; a null text has none."""
    raw, bounds = text_bytes(texts)
    data = np.zeros(len(raw) + 8, np.uint8)
    np.take(rule.fold, raw, out=data[: len(raw)])
    inside = rule.keep[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def split_words(words: Words, rule: WordRule, begin: int, end: int) -> list[bytes]:
    """The words from number ``begin`` to before number ``end``, as ``rule`` reads them."""
    if begin >= end:
        return []
    blanks = bytes(b if keep else 0x20 for b, keep in enumerate(rule.keep))
    return words.data[words.starts[begin] : words.ends[end - 1]].tobytes().translate(blanks).split()


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    lengths = words.ends - words.starts
    eights = np.ndarray((len(words.data) - 7,), "<u8", buffer=words.data, strides=(1,))
    hashes = eights[words.starts] & _MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * _ODD
    mix(hashes)
    rest, at = np.flatnonzero(lengths > 8), 8
    while len(rest) and at < _LONG_WORD:
        part = eights[words.starts[rest] + at] & _MASKS[np.minimum(lengths[rest] - at, 8)]
        hashes[rest] = mix(hashes[rest] * _ODD + part)
        at += 8
        rest = rest[lengths[rest] > at]
    for i in rest:
        digest = blake2b(words.data[words.starts[i] : words.ends[i]].tobytes(), digest_size=8)
        hashes[i] = int.from_bytes(digest.digest(), "little")
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, text borders ignored.

    A run is equal to another exactly when its first and last halves are, so
    the hash is built from the (overlapping) halves' hashes.
    """
    if size == 1:
        return hashes
    half = (size + 1) // 2
    halves = window_hashes(hashes, half)
    count = max(0, len(hashes) - size + 1)
    return mix(halves[:count] * _ODD + halves[size - half : size - half + count])


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each window of ``size`` words, if it lies within one text."""
    count = max(0, len(words.starts) - size + 1)
    inside = np.ones(count, bool)
    for back in range(1, size):
        borders = words.first[1:-1] - back
        inside[borders[(borders >= 0) & (borders < count)]] = False
    return inside


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``limit`` bytes of text each."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def filter_rows(
    docs: DataFrame, stays: Callable[[pa.RecordBatch], np.ndarray], limit: int = SLICE_BYTES
) -> DataFrame:
    """The rows of ``docs`` for which ``stays`` says so, in place and with all their columns."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=limit):
                yield part.filter(pa.array(stays(part), pa.bool_()))

    return docs.mapInArrow(sift, docs.schema)
