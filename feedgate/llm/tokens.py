"""Token ids of whole texts, fast enough for a corpus.

A byte-level BPE never joins bytes across a space that follows a visible
character, nor a letter with a punctuation mark after it (but for apostrophes),
nor a single line break with what stands around it. So a text can be cut there.
Each distinct piece of a batch is encoded once, by the tokenizer itself, and the
ids are put together with numpy. Texts where this isn't safe are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Encoded pieces that a Python worker remembers: about 150 bytes each.
CACHE_PIECES = 600_000
_PIECES_AT_ONCE = 100
_BLANK = r"[\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space next to other white space or at the end; also the mark that _by_pieces uses.
_UNSAFE = rf"{_BLANK} | {_BLANK}| $|\x{{0}}"

#: Cuts without a space: around single line breaks, and between a letter and punctuation.
_CUTS = (
    (r"([!-~\x{c0}-\x{24f}])\n([!-~\x{c0}-\x{24f}])", "\\1 \0\n \0\\2"),
    (r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([!-&(-/:-@\[-`{-~])", "\\1 \0\\2"),
)


class TextEncoder:
    """Encodes Arrow arrays of texts with a tokenizer file of the byte-level BPE kind."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.opens[number] = token.startswith("Ġ")
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(literal, added))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        if self.special:
            unsafe = pc.or_(unsafe, pc.match_substring_regex(texts, self.special))
        plain = ~np.asarray(unsafe.to_numpy(zero_copy_only=False), bool)
        if plain.all():
            return self._by_pieces(texts)
        counts = np.zeros(len(texts), np.int64)
        whole = [
            np.array(e.ids, np.int32)
            for e in self._plain(texts.filter(pa.array(~plain)).to_pylist())
        ]
        ids, counts[plain] = self._by_pieces(texts.filter(pa.array(plain)))
        counts[~plain] = [len(x) for x in whole]
        out, ends = np.empty(counts.sum(), np.int32), np.cumsum(counts)
        from_plain = np.repeat(plain, counts)
        out[from_plain] = ids
        for i, x in zip(np.flatnonzero(~plain), whole, strict=True):
            out[ends[i] - len(x) : ends[i]] = x
        return out, counts

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that can be cut."""
        # Pieces without a space before them are marked.
        for pattern, cut in _CUTS:
            texts = pc.replace_substring_regex(texts, pattern, cut)
        mark, nothing = (pa.scalar(x, pa.large_string()) for x in ("\0", ""))
        marked = pc.binary_join_element_wise(mark, texts, nothing)
        lists = pc.split_pattern(marked, " ")
        coded = lists.flatten().dictionary_encode()
        table = self._numbers(coded.dictionary.to_pylist())
        pieces = table[np.asarray(coded.indices)]
        sizes, ids = np.concatenate(self.sizes), np.concatenate(self.ids)
        self.sizes, self.ids = [sizes], [ids]
        begins = (np.cumsum(sizes) - sizes).astype(np.int32)
        lengths = sizes[pieces]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        at += np.repeat(begins[pieces] - (ends - lengths).astype(np.int32), lengths)
        bounds = np.asarray(lists.offsets)
        total = np.concatenate([[0], ends])
        return ids[at], total[bounds[1:]] - total[bounds[:-1]]

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece in the store of encoded pieces; new ones are encoded."""
        if len(self.known) > CACHE_PIECES:
            self._forget()
        known, unknown = self.known.get, repeat(-1)
        numbers = np.fromiter(map(known, pieces, unknown), np.int32, len(pieces))
        missing = np.flatnonzero(numbers < 0)
        new = [pieces[i] for i in missing.tolist()]
        first = [p for p in new if p[:1] == "\0"]
        later = [p for p in new if p[:1] != "\0"]
        if first:
            self._learn(first, [e.ids for e in self._plain([p[1:] for p in first])])
        runs = [later[i : i + _PIECES_AT_ONCE] for i in range(0, len(later), _PIECES_AT_ONCE)]
        for run, e in zip(runs, self._plain([" " + " ".join(r) for r in runs]), strict=True):
            ids = np.array(e.ids, np.int32)
            self._store(run, ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids)))
        numbers[missing] = [self.known[p] for p in new]
        return numbers

    def _plain(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _learn(self, pieces: list[str], ids: list[list[int]]) -> None:
        sizes = np.array([len(x) for x in ids], np.int64)
        self._store(pieces, np.array([i for x in ids for i in x], np.int32), sizes)

    def _store(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        at = len(self.known)
        self.known.update(zip(pieces, range(at, at + len(pieces)), strict=True))
        self.ids.append(ids)
        self.sizes.append(sizes)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, kept for all tasks of one Python worker."""
    return TextEncoder(tokenizer_file)


def literal(text: str) -> str:
    """``text`` as a pattern that matches itself."""
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)
