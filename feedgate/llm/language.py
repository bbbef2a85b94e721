"""Language identification: each document as a mixture of languages.

A language is known by how often it uses each three-byte sequence inside and at
the edges of words. From that, every word has a likelihood in every language,
and expectation-maximisation finds the shares in which a document mixes the
languages. How many languages a document has is chosen by likelihood, less a
penalty for each further one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.words import SLICE_BYTES, WordRule, filter_rows, slices, text_bytes, word_rule

#: Sequences share this many counters.
CODES = 1 << 16
ROUNDS = 4
UNKNOWN = "und"

#: Letters: A-Z, a-z and everything outside ASCII, A-Z lower-cased.
LETTERS: WordRule = word_rule(lambda b: 0x61 <= b <= 0x7A or b >= 0x80, lower=True)
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Log-probability of each sequence code (columns) in each language (rows)."""

    languages: list[str]
    log_shares: np.ndarray


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence code at each letter byte; first letter of each word; first word of each text."""
    raw, bounds = text_bytes(texts)
    inside = LETTERS.keep[raw]
    around = np.zeros(len(raw) + 2, np.uint32)
    around[1:-1] = np.where(inside, LETTERS.fold[raw], 0)
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    before, after = around[:-2].copy(), around[2:].copy()
    before[edge[:-1]] = 0
    after[edge[1:]] = 0
    codes = (before * np.uint32(0x9E3779B1)) ^ (around[1:-1] * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    codes ^= codes >> np.uint32(15)
    codes &= np.uint32(CODES - 1)
    opens = (inside & (before == 0))[inside]
    words = np.flatnonzero(opens)
    letters_before = np.concatenate([[0], np.cumsum(inside)])[bounds]
    return codes[inside], words, np.searchsorted(words, letters_before)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn every value of ``lang`` from the ``text`` of all rows that have both.

    Only counts reach the driver: at most CODES numbers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                codes, words, first = _codes(part.column("text"))
                letters = np.append(words, len(codes))[first]
                for lang, a, b in zip(part.column("lang").to_pylist(), letters, letters[1:], strict=False):
                    if lang not in counts:
                        counts[lang] = np.zeros(CODES, np.int64)
                    np.add.at(counts[lang], codes[a:b], 1)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "code": seen, "times": own[seen]})

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    found = labelled.mapInArrow(count, "lang string, code long, times long")
    totals = found.groupBy("lang", "code").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(totals["lang"].unique())
    counts = np.full((len(languages), CODES), 0.05)
    np.add.at(counts, (np.searchsorted(languages, totals["lang"]), totals["code"].to_numpy()), totals["times"])
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood they reach.

    ``likely`` holds a row for each word, relative to its best language; every
    text has at least one word.
    """
    counts = np.diff(np.append(first, len(likely)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weight = likely * np.repeat(shares, counts, axis=0)
        weight /= weight.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weight, first, axis=0) / counts[:, None]
    reached = np.log((likely * np.repeat(shares, counts, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(reached, first)


def infer_mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Language shares of each text (rows sum to 1; all 0 for a text without a letter)."""
    shares = np.zeros((len(texts), len(model.languages)), np.float32)
    codes, words, first = _codes(texts)
    if not len(words) or not model.languages:
        return shares
    fits = np.stack([np.add.reduceat(row[codes], words) for row in model.log_shares], axis=1)
    fits -= fits.max(axis=1, keepdims=True)
    likely = np.exp(np.maximum(fits, -30))
    has = np.flatnonzero(np.diff(first))
    first, sizes = first[:-1][has], np.diff(first)[has]
    everything = np.ones((len(has), len(model.languages)), np.float32)
    mixed, _ = _shares(likely, first, everything)
    ranks = np.argsort(np.argsort(-mixed, axis=1, kind="stable"), axis=1)
    best, score = np.zeros_like(mixed), np.full(len(has), -np.inf)
    for languages in range(1, len(model.languages) + 1):
        penalty = 0.5 * (languages - 1) * (np.log(sizes) + 2)
        # A log-likelihood is 0 at most, so some texts can't gain from further languages.
        open_texts = -penalty > score
        if not open_texts.any():
            break
        at, own = np.flatnonzero(open_texts), likely[np.repeat(open_texts, sizes)]
        begins = np.cumsum(sizes[at]) - sizes[at]
        found, reached = _shares(own, begins, (ranks[at] < languages).astype(np.float32))
        penalised = reached - penalty[at]
        better = penalised > score[at]
        best[at[better]], score[at[better]] = found[better], penalised[better]
    shares[has] = best
    return shares


def have_letters(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter of any script; a null text has none."""
    raw, bounds = text_bytes(texts)
    inside = LETTERS.keep[raw]
    some, plain = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) > 0 for x in (inside, inside & (raw < 0x80)))
    for i in np.flatnonzero(some & ~plain):
        some[i] = bool(_LETTER.search(texts[i].as_py()))
    return some


def predictions(texts: pa.Array, model: LanguageModel) -> list[tuple[str, float]]:
    """The language with the largest share in each text, and that share."""
    shares = infer_mixtures(texts, model)
    sure = have_letters(texts) & (shares.sum(axis=1) > 0)
    return [
        (model.languages[row.argmax()], min(float(row.max()), 1.0)) if known else (UNKNOWN, 0.0)
        for row, known in zip(shares, sure, strict=True)
    ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the largest share) and ``score`` (that share) of each row.

    Only ``text`` decides. A text that is null or has no letter gets ``und`` with
    score 0. A null or repeated ``doc_id`` is returned as it is.
    """
    handed = docs.sparkSession.sparkContext.broadcast(model)
    width = max(1, len(model.languages) // 4)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = handed.value
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES // width):
                names, scores = zip(*predictions(part.column("text"), known), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text has no language (null, or no letter); all columns stay.

    A model that knows no languages can't name any, but texts with a letter stay all the same.
    """
    handed = docs.sparkSession.sparkContext.broadcast(model)

    def identified(part: pa.RecordBatch) -> np.ndarray:
        if not handed.value.languages:
            return have_letters(part.column("text"))
        return np.array([name != UNKNOWN for name, _ in predictions(part.column("text"), handed.value)], bool)

    return filter_rows(docs, identified, SLICE_BYTES // max(1, len(model.languages) // 4))
