"""Exact top-k search by inner product, with a uniform threshold in three phases.

The components of a vector are dealt over a few slices, so that a score is a sum with one
part from each. Every slice has its own list of candidates by their part.

1. The heads of all lists are gathered. Their best k-th score is a safe cutoff.
2. The cutoff goes back to all tasks. A candidate that reaches it must reach its
   uniform share of it in one slice at least; only such ones are collected.
3. The parts that these lack are added, and those whose score reaches the cutoff are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.store import kept

BEST = 10
SLICES = 2
#: Queries that are handed to all tasks at once, by the size of their vectors; more are searched for in turn.
QUERY_BYTES = 4 << 20
#: Scores of queries by candidates that a task holds at once.
SCORES_AT_ONCE = 2 << 20
_EXACT = 1 << 53
_NONE = np.iinfo(np.int64).min // 2


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (each component times ``scale``, rounded down), one row for each id."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    limit = F.lit(float("inf"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    return rows.select("vec_id", scaled.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, missing components at their end as 0."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def _parts(queries: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """The part of every score that each slice contributes."""
    width = min(queries.shape[1], others.shape[1])
    queries, others = queries[:, :width], others[:, :width]
    # Floating point is exact for whole numbers of this size, and much faster.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(others).max(initial=0)) * width
    kind = np.float64 if largest < _EXACT else np.int64
    queries, others = queries.astype(kind), others.astype(kind)
    return [(queries[:, s::SLICES] @ others[:, s::SLICES].T).astype(np.int64) for s in range(SLICES)]


def _blocks(batches: Iterator[pa.RecordBatch], queries: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
    """Runs of candidates: their ids, the parts of their scores, and where a query would meet itself."""
    ids, vectors = queries
    for batch in batches:
        rows = max(1, SCORES_AT_ONCE // len(ids))
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            own = np.asarray(part.column("vec_id"))
            yield own, _parts(vectors, _matrix(part.column("vector"), vectors.shape[1])), ids[:, None] == own


def _cutoffs(vectors: DataFrame, queries: Broadcast, best: int) -> dict[int, int]:
    """A score for each query that at least ``best`` candidates reach; none where there are fewer."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = queries.value[0]
        top = np.full((len(ids), best), _NONE)
        for own, parts, same in _blocks(batches, queries.value):
            listed = np.zeros(same.shape, bool)
            for part in parts:
                part = np.where(same, _NONE, part)
                head = np.argpartition(part, -min(best, len(own)), axis=1)[:, -min(best, len(own)) :]
                np.put_along_axis(listed, head, True, axis=1)
            scores = np.concatenate([top, np.where(listed & ~same, sum(parts), _NONE)], axis=1)
            top = np.partition(scores, -best, axis=1)[:, -best:]
        yield pa.RecordBatch.from_pydict({"query_id": ids, "scores": pa.array(top.tolist(), pa.list_(pa.int64()))})

    lists = vectors.mapInArrow(heads, "query_id long, scores array<long>")
    each = lists.select("query_id", F.explode("scores").alias("score")).where(F.col("score") > int(_NONE))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"))
    # One number for each query of this block.
    found = each.withColumn("place", F.row_number().over(place)).where(F.col("place") == best)
    return {r.query_id: r.score for r in found.select("query_id", "score").collect()}


def _reaching(vectors: DataFrame, queries: Broadcast, cutoffs: Broadcast, best: int) -> DataFrame:
    """All candidates that can be among the ``best`` of a query, with their scores."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, least = queries.value[0], cutoffs.value[:, None]
        for own, parts, same in _blocks(batches, queries.value):
            enough = np.zeros(same.shape, bool)
            for part in parts:
                enough |= part >= -(-least // SLICES)
            query, other = np.nonzero(enough & ~same)
            score = sum(part[query, other] for part in parts)
            stays = score >= least[query, 0]
            query, other, score = query[stays], own[other[stays]], score[stays]
            # Of many equal vectors, only the smallest ids can be listed.
            order = np.lexsort([other, -score, query])
            query, other, score = query[order], other[order], score[order]
            stays = np.arange(len(query)) - np.searchsorted(query, query) < best
            yield pa.RecordBatch.from_pydict({"query_id": ids[query[stays]], "vec_id": other[stays], "score": score[stays]})

    return vectors.mapInArrow(collect, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, is_query: Column, best: int = BEST, scale: int = 1024) -> DataFrame:
    """The ``best`` other vectors for each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    ``is_query`` says of a ``vec_id`` if it is a query. Components are multiplied by
    ``scale`` and rounded down; the score is the inner product of these whole numbers, and has
    to fit into 64 bits. Of equal scores, the smaller id comes first.

    Rows without id, null vectors and those with null or non-finite components take
    no part. Components that the shorter of two vectors lacks count as 0. Of rows
    that repeat an id, the one with the smallest vector counts.
    """
    context = vectors.sparkSession.sparkContext
    vectors = kept(whole_vectors(vectors, scale))
    asked = vectors.where(is_query)
    size = asked.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        ids = np.asarray(rows.column("vec_id"))
        queries = context.broadcast((ids, _matrix(rows.column("vector").combine_chunks(), 0)))
        cutoffs = _cutoffs(vectors, queries, best)
        least = context.broadcast(np.array([cutoffs.get(i, _NONE) for i in ids.tolist()]))
        found = found.union(_reaching(vectors, queries, least, best))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("query_id", "rank", "vec_id", "score")
