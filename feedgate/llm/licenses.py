"""License scan: which licences a text names, and where.

Every licence has a key phrase that must stand in the text word for word. The
places where it may begin come from an index of the phrase's words: the ones
that fewest documents have are looked up, and only places on which they all
agree by their position are compared in full. How much of a licence's usual
notice stands around its key phrase gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.words import PLAIN_WORDS, Words, find_words, hash_words, slices, split_words

#: Phrases that name a licence family, and the family's label.
FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: For each licence: the phrase that must stand in the text, and the notice that usually does.
NOTICES = {
    "agpl-3.0": ("gnu affero general public license", "gnu affero general public license version 3"),
    "apache-2.0": ("apache license version 2 0", "licensed under the apache license version 2 0"),
    "bsd": (
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
    ),
    "cc-by-4.0": ("cc by 4 0", "licensed under cc by 4 0"),
    "cc-by-nc-4.0": ("cc by nc 4 0", "licensed under cc by nc 4 0"),
    "cc-by-sa-4.0": ("cc by sa 4 0", "licensed under cc by sa 4 0"),
    "gpl-2.0": (
        "gnu general public license version 2",
        "this work is licensed under the gnu general public license version 2",
    ),
    "gpl-3.0": (
        "gnu general public license version 3",
        "this work is licensed under the gnu general public license version 3",
    ),
    "isc": (
        "with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "lgpl": ("gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    "mit-notice": (
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    "mpl-2.0": (
        "mozilla public license v 2 0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    "unlicense": (
        "unencumbered software released into the public domain",
        "this is free and unencumbered software released into the public domain",
    ),
}
#: Rare words of a key phrase that must agree on its place before it is compared.
RARE_WORDS = 3


def _hashes(words: list[str]) -> np.ndarray:
    return hash_words(find_words(pa.array([" ".join(words)]), PLAIN_WORDS))


@dataclass
class Template:
    """One licence: its key phrase, its notice, and the phrase's rare words with their offsets."""

    label: str
    family: bool
    phrase: list[str]
    notice: np.ndarray
    phrase_at: int
    rare: list[tuple[int, int]] = field(default_factory=list)


@dataclass
class LicenseIndex:
    """All templates, and the distinct words of their key phrases in the order of their hashes."""

    templates: list[Template]
    words: np.ndarray

    def occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where indexed words stand: place, and the word's number."""
        marks = np.zeros(1 << 16, bool)
        marks[self.words & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(marks[hashes & np.uint64(0xFFFF)])
        number = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[number] == hashes[at]
        return at[same], number[same]

    def places(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[Template, int, float]]:
        """Each licence found: its template, first word, and the share of its notice that is there."""
        at, number = self.occurrences(hashes)
        order = np.argsort(number, kind="stable")
        bounds = np.searchsorted(number[order], np.arange(len(self.words) + 1))
        for template in self.templates:
            starts = None
            for word, offset in template.rare:
                own = at[order[bounds[word] : bounds[word + 1]]] - offset
                starts = own if starts is None else np.intersect1d(starts, own, assume_unique=True)
            size = len(template.phrase)
            text = np.searchsorted(words.first, np.maximum(starts, 0), "right") - 1
            fits = (starts >= 0) & (starts + size <= words.first[np.minimum(text + 1, len(words.first) - 1)])
            for start, i in zip(starts[fits].tolist(), text[fits].tolist(), strict=True):
                if split_words(words, PLAIN_WORDS, start, start + size) == [w.encode() for w in template.phrase]:
                    begin = start - template.phrase_at
                    first, last = max(begin, words.first[i]), min(begin + len(template.notice), words.first[i + 1])
                    there = hashes[first:last] == template.notice[first - begin : last - begin]
                    yield template, start, float(there.sum() / len(template.notice))


def license_index(docs: DataFrame, families=FAMILIES, notices=NOTICES) -> LicenseIndex:
    """The index of all key phrases, with each one's rarest words by how many of ``docs`` have them."""
    templates = []
    for phrase, label in families.items():
        templates.append(Template(label, True, phrase.split(), _hashes(phrase.split()), 0))
    for label, (phrase, notice) in notices.items():
        before = notice[: notice.index(phrase)].split()
        templates.append(Template(label, False, phrase.split(), _hashes(notice.split()), len(before)))
    own = [_hashes(t.phrase) for t in templates]
    index = LicenseIndex(templates, np.unique(np.concatenate(own)))
    handed = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = handed.value
        total = np.zeros(len(known.words), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), PLAIN_WORDS)
                at, number = known.occurrences(hash_words(words))
                text = np.searchsorted(words.first, at, "right") - 1
                total += np.bincount(np.unique(text * len(total) + number) % len(total), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(total)), "documents": total})

    found = docs.select("text").mapInArrow(count, "word long, documents long")
    documents = {r.word: r.documents for r in found.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}
    for template, hashes in zip(templates, own, strict=True):
        numbers = np.searchsorted(index.words, hashes).tolist()
        by_rarity = sorted(range(len(numbers)), key=lambda k: documents.get(numbers[k], 0))
        template.rare = [(numbers[k], k) for k in by_rarity[:RARE_WORDS]]
    return index


_PLACE = "array<struct<label: string, family: boolean, word: long, share: double>>"
_PLACE_ARROW = pa.list_(
    pa.struct([("label", pa.string()), ("family", pa.bool_()), ("word", pa.int64()), ("share", pa.float64())])
)


def scan_licenses(docs: DataFrame, families=FAMILIES, notices=NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of each row: every licence phrase in ``text``.

    A place has the licence's ``label``, whether it names a ``family`` only, its
    first ``word`` and the ``share`` of the usual notice around it. Words are runs
    of letters and digits, A-Z lower-cased. Null texts are empty and have no
    places; other columns are ignored, and repeated rows are scanned each.
    """
    handed = docs.sparkSession.sparkContext.broadcast(license_index(docs, families, notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), PLAIN_WORDS)
                places: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for template, start, share in handed.value.places(words, hash_words(words)):
                    i = int(np.searchsorted(words.first, start, "right")) - 1
                    place = {"label": template.label, "family": template.family, "word": start - words.first[i]}
                    places[i].append(place | {"share": share})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), pa.array(places, _PLACE_ARROW)],
                    ["doc_id", "n_words", "places"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, places {_PLACE}")
