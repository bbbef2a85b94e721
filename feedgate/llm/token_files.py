"""Token files: a corpus as ids, compressed by a grammar and open to random access.

A folder of Parquet files with one row for each shard of documents, in the order
of their ids. A shard holds its grammar, the symbols of all its documents, and
for each document its id, how many ids it has and where its symbols end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.grammar import Grammar, compress_ids
from feedgate.llm.packing import with_end
from feedgate.llm.tokens import text_encoder
from feedgate.llm.words import slices

PARTITION_BYTES = 32 << 20
_SHARD = {
    "part": pa.int64(),
    "start": pa.int64(),
    "tokens": pa.int64(),
    "base": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "counts": pa.list_(pa.int64()),
    "symbol_ends": pa.list_(pa.int64()),
    "symbols": pa.binary(),
    "rules": pa.binary(),
    "rule_lengths": pa.binary(),
}
_SHARD_COLUMNS = (
    "part long, start long, tokens long, base long, doc_ids array<long>, counts array<long>, "
    "symbol_ends array<long>, symbols binary, rules binary, rule_lengths binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, to a new folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    is empty. Documents without id come first; rows that repeat an id are written
    each.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        base = max(len(encoder.opens), end_id + 1)
        for batch in batches:
            for piece in slices(batch):
                ids, counts = encoder.encode(piece.column("text"))
                ids, counts = with_end(ids, counts, end_id), counts + 1
                symbols, ends, grammar = compress_ids(ids, np.cumsum(counts), base)
                row = {
                    "part": part, "start": start, "tokens": len(ids), "base": base,
                    "doc_ids": piece.column("doc_id").to_pylist(), "counts": counts, "symbol_ends": ends,
                    "symbols": symbols.astype("<u2" if base + len(grammar.lengths) <= 1 << 16 else "<u4").tobytes(),
                    "rules": grammar.pairs.astype("<u4").tobytes(),
                    "rule_lengths": grammar.lengths.astype("<u4").tobytes(),
                }
                start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([row[k]], t) for k, t in _SHARD.items()], list(_SHARD))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select("doc_id", "text").repartitionByRange(1 + size // PARTITION_BYTES, "doc_id")
    texts.sortWithinPartitions("doc_id").mapInArrow(shards, _SHARD_COLUMNS).write.parquet(path)


def document_ids(shard: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard, expanded on their own."""
    grammar, symbols = _read(shard)
    ends = shard["symbol_ends"]
    return grammar.expand(symbols[ends[number - 1] if number else 0 : ends[number]])


def _read(shard: dict) -> tuple[Grammar, np.ndarray]:
    lengths = np.frombuffer(shard["rule_lengths"], "<u4").astype(np.int64)
    pairs = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    width = "<u2" if shard["base"] + len(lengths) <= 1 << 16 else "<u4"
    return Grammar(shard["base"], pairs, lengths), np.frombuffer(shard["symbols"], width)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned 32-bit
    little-endian.
    """
    shards = spark.read.parquet(path)
    # One number for each partition that was written, not for each document.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    before = dict(zip((p.part for p in parts), np.cumsum([0] + [p.tokens for p in parts]).tolist(), strict=False))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                grammar, symbols = _read(shard)
                ids = grammar.expand(symbols).astype("<u4")
                ends = np.cumsum(shard["counts"])
                starts = before[shard["part"]] + shard["start"] + ends - shard["counts"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(starts), pa.array(shard["counts"], pa.int64())]
                    + [pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return shards.mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")
