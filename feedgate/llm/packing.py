"""Packing documents into training sequences of one length, with little padding.

Documents are cut into full sequences as far as they go. What is left of each
is shorter than a sequence; several hundred such rests at a time are dealt over
sequences by Karmarkar-Karp differencing, which keeps the sequences nearly
equal, and one more sequence is opened whenever the fullest holds too much.
Each task packs the rows it reads, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedgate.llm.differencing import balanced_bins
from feedgate.llm.tokens import TextEncoder, text_encoder
from feedgate.llm.words import slices

#: Rests dealt at a time: more leave less padding and take longer.
RESTS_AT_ONCE = 512
#: Of so many rests one is cut into short pieces, which fill what the others leave open.
CUT_ONE_IN, SHORT_PIECE = 16, 32
_SEQUENCES_PER_TASK = 1 << 40

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
_ARROW = pa.schema(
    [(name, pa.binary() if name == "ids" else pa.int64()) for name in (f.split()[0] for f in PIECES.split(", "))]
)


def dealt_rests(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence number for each rest, so that no sequence holds more than ``capacity``."""
    total = int(lengths.sum())
    count = math.ceil(total / capacity)
    while True:
        dealt = balanced_bins(lengths, count)
        fullest = int(np.bincount(dealt, lengths).max())
        if fullest <= capacity:
            return dealt
        # The imbalance hardly depends on the count, so room is made for it at once.
        room = capacity - (fullest - total / count)
        count = max(count + 1, math.ceil(total / room) if room > 0 else 0)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    """The ids of all documents in a row, with ``end_id`` after each document."""
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    is_text = np.ones(len(out), bool)
    is_text[np.cumsum(counts + 1) - 1] = False
    out[is_text] = ids
    return out


def _pieces(batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, capacity: int):
    sequence = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    rests: list[tuple] = []
    documents = 0

    def table(rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _ARROW, strict=True)],
            schema=_ARROW,
        )

    def pack_rests():
        nonlocal sequence
        dealt = dealt_rests(np.array([r[2] for r in rests]), capacity)
        offsets: dict[int, int] = {}
        rows = []
        numbers = {bin_: i for i, bin_ in enumerate(dict.fromkeys(dealt.tolist()))}
        for rest, bin_ in zip(rests, dealt.tolist(), strict=True):
            offset = offsets.get(bin_, 0)
            offsets[bin_] = offset + rest[2]
            rows.append((*rest, sequence + numbers[bin_], offset))
        sequence += len(numbers)
        rests.clear()
        return table(rows)

    for batch in batches:
        for part in slices(batch):
            ids, counts = encoder.encode(part.column("text"))
            data = with_end(ids, counts, end_id)
            full = []
            begin = 0
            for doc_id, tokens in zip(part.column("doc_id").to_pylist(), (counts + 1).tolist(), strict=True):
                rest = tokens - tokens % capacity
                for start in range(0, rest, capacity):
                    piece = data[begin + start : begin + start + capacity].tobytes()
                    full.append((doc_id, start, capacity, piece, tokens, sequence, 0))
                    sequence += 1
                step = capacity if documents % CUT_ONE_IN else SHORT_PIECE
                for start in range(rest, tokens, step):
                    piece = data[begin + start : begin + min(start + step, tokens)]
                    rests.append((doc_id, start, len(piece), piece.tobytes(), tokens))
                begin += tokens
                documents += 1
                if documents % RESTS_AT_ONCE == 0 and rests:
                    yield pack_rests()
            if full:
                yield table(full)
    if rests:
        yield pack_rests()


def packed_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Every document's ids in pieces, each with its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty, so that only the end id is left of it. Returns ``doc_id``,
    ``start`` (the document's ids before the piece), ``length``, ``ids``
    (unsigned 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. A null id stays null. ``tokenizer_file`` must be
    readable by every task.
    """

    def pack(batches):
        yield from _pieces(batches, text_encoder(tokenizer_file), end_id, capacity)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
