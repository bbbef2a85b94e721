"""Re-Pair: a grammar that stands for a long row of ids.

Pairs of neighbouring ids that occur often are replaced by new symbols, again
and again, until none is frequent or no symbol is left. Each round takes all frequent pairs
at once, so that it is a few numpy steps. A symbol's expansion length is kept with its rule; with it, any
stretch can be found without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair is worth a rule from this many occurrences.
LEAST_COUNT = 12
_BUCKETS = 1 << 20


@dataclass
class Grammar:
    """Symbols from ``base`` on stand for two others each; ``lengths`` are their expansions' sizes."""

    base: int
    pairs: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        out = np.ones(len(symbols), np.int64)
        rules = symbols >= self.base
        out[rules] = self.lengths[symbols[rules] - self.base]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        symbols = symbols.astype(np.uint32)
        while (rules := symbols >= self.base).any():
            ends = np.cumsum(1 + rules)
            out = np.empty(ends[-1], np.uint32)
            out[ends[~rules] - 1] = symbols[~rules]
            both = self.pairs[symbols[rules] - self.base]
            out[ends[rules] - 2], out[ends[rules] - 1] = both[:, 0], both[:, 1]
            symbols = out
        return symbols


def compress_ids(ids: np.ndarray, ends: np.ndarray, base: int, limit: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Symbols for ``ids``, where each document's symbols end, and their grammar.

    ``ends`` says where each document ends; no symbol reaches over such an end.
    All ids are below ``base``, and symbols stay below ``limit``.
    """
    symbols = ids.astype(np.uint32)
    pairs, lengths = [np.empty((0, 2), np.uint32)], np.empty(0, np.int64)
    while (free := limit - base - len(lengths)) > 0 and len(symbols) > 1:
        codes = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        bucket = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int32)
        often = np.bincount(bucket, minlength=_BUCKETS)[bucket] >= LEAST_COUNT
        often[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        at = np.flatnonzero(often)
        # One pair speaks for each bucket; a later round may take the others.
        bucket, codes = bucket[at], codes[at]
        speaker = np.zeros(_BUCKETS, np.uint64)
        speaker[bucket] = codes
        same = speaker[bucket] == codes
        at, bucket = at[same], bucket[same]
        counts = np.bincount(bucket, minlength=_BUCKETS)
        chosen = np.flatnonzero(counts >= LEAST_COUNT)
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:free]]
        if not len(chosen):
            break
        rule = np.full(_BUCKETS, -1, np.int32)
        rule[chosen] = np.arange(len(chosen))
        own = rule[bucket]
        at, own = at[own >= 0], own[own >= 0]
        # Of overlapping pairs in a run, every other one is replaced.
        opens = np.append(True, np.diff(at) != 1)
        run_start = at[opens][np.cumsum(opens) - 1]
        alternate = (at - run_start) % 2 == 0
        at, own = at[alternate], own[alternate]
        both = np.stack([speaker[chosen] >> np.uint64(32), speaker[chosen] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        known = Grammar(base, np.concatenate(pairs), lengths)
        lengths = np.append(lengths, known.sizes(both[:, 0]) + known.sizes(both[:, 1]))
        symbols[at] = base + len(known.lengths) + own
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        ends = ends - np.searchsorted(at + 1, ends)
        symbols = symbols[stays]
        pairs.append(both)
    return symbols, ends, Grammar(base, np.concatenate(pairs), lengths)
