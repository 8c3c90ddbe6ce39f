"""Licence notices found by rare words and their positions.

Every notice is known by its words. The rarest words of its key phrase are looked up first; each place of one
says where the phrase would start. Where all of them agree on a start, the phrase is compared word for word.
The score is the share of the whole notice found in place around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm import text_hashing
from tidewater.llm.frequency_sketch import count_buckets

# Bytes between words: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

# Phrases that name a licence by themselves, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Notice:
    """A known notice: ``phrase`` must stand word for word within ``text``."""

    label: str
    phrase: str
    text: str


RAREST = 3
"""Words of a key phrase that are looked up."""


def _gnu(label: str, name: str, version: str) -> list[Notice]:
    """Title, short notice and the usual file headers of a GNU licence."""
    published = f"{name} as published by the free software foundation"
    header = "this program is free software you can redistribute it and or modify it under the terms of the"
    later = "of the license or at your option any later version"
    return [
        Notice(label, f"{name} version {version}", f"{name} version {version}"),
        Notice(label, f"{name} v{version}", f"{name} v{version}"),
        Notice(label, f"{published} either version {version}", f"{header} {published} either version {version} {later}"),
        Notice(label, f"{published} version {version}", f"{header} {published} version {version}"),
    ]


def _named(label: str, *phrases: str) -> list[Notice]:
    return [Notice(label, phrase, phrase) for phrase in phrases]


NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl-2", "gnu general public license version 2", "this work is licensed under the gnu general public license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    *(Notice("mpl-2", phrase, f"subject to the terms of the {phrase}") for phrase in ("mozilla public license v 2 0", "mozilla public license version 2 0", "mozilla public license 2 0")),
    *(Notice("mpl-1.1", phrase, phrase) for phrase in ("mozilla public license version 1 1", "mozilla public license v 1 1", "mozilla public license 1 1")),
    Notice(
        "isc",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    *_gnu("gpl-3", "gnu general public license", "3")[1:],
    *_gnu("gpl-2", "gnu general public license", "2")[1:],
    *_gnu("lgpl-3", "gnu lesser general public license", "3"),
    *_gnu("lgpl-2.1", "gnu lesser general public license", "2 1"),
    *_gnu("lgpl-2", "gnu library general public license", "2"),
    *_gnu("agpl-3", "gnu affero general public license", "3"),
    *_named("isc", "under the isc license", "spdx license identifier isc"),
    *_named("mit", "spdx license identifier mit"),
    *_named("mit-0", "spdx license identifier mit 0"),
    *_named("apache-2", "spdx license identifier apache 2 0"),
    *_named("bsd", "spdx license identifier bsd"),
    *_named("mpl-2", "spdx license identifier mpl 2 0"),
    *_named("gpl-3", "spdx license identifier gpl 3 0"),
    *_named("gpl-2", "spdx license identifier gpl 2 0"),
    *_named("lgpl-3", "spdx license identifier lgpl 3 0"),
    *_named("lgpl-2.1", "spdx license identifier lgpl 2 1"),
    *_named("agpl-3", "spdx license identifier agpl 3 0"),
    *(n for v in ("4 0", "3 0", "2 5", "2 0") for n in _named("cc-by", f"cc by {v}", f"creative commons attribution {v}")),
    *_named("cc-by", "creativecommons org licenses by 4 0", "creativecommons org licenses by 3 0"),
    *_named("cc-by-sa", "cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike", "creativecommons org licenses by sa"),
    *_named("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution non commercial", "creativecommons org licenses by nc"),
    *_named("cc0", "cc0 1 0", "creative commons zero", "creativecommons org publicdomain zero 1 0"),
)


def _hashes(text: str) -> np.ndarray:
    return text_hashing.words_of(pa.array([text]), SEPARATORS).hashes


def _vocabulary(notices: tuple[Notice, ...]) -> np.ndarray:
    return np.unique(np.concatenate([_hashes(n.phrase) for n in notices]))


def _known_words(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Positions of the words that are in the small, sorted vocabulary."""
    low = np.zeros(1 << 16, dtype=bool)
    low[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    return at[vocabulary[place] == hashes[at]]


def document_counts(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> dict[int, int]:
    """In how many documents each licence word stands, by its hash."""
    vocabulary = _vocabulary(notices)

    def places(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        for part in text_hashing.slices(batch, text):
            words = text_hashing.words_of(part.column(0), SEPARATORS)
            at = _known_words(words.hashes, vocabulary)
            owner = np.searchsorted(words.first, at, side="right")
            term = np.searchsorted(vocabulary, words.hashes[at])
            found.append(np.unique(owner * len(vocabulary) + term) % len(vocabulary))
        return np.concatenate(found)

    counts = count_buckets(docs.select(text), places, len(vocabulary))
    return dict(zip(vocabulary.tolist(), counts.tolist()))


class LicenseIndex:
    """Key phrases filed under each of their rarest words, with that word's place in the phrase."""

    def __init__(self, counts: Mapping[int, int], notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices
        self.phrases = [_hashes(n.phrase) for n in notices]
        self.texts = [_hashes(n.text) for n in notices]
        # Where the phrase starts in the notice.
        self.leads = []
        postings: list[tuple[int, int, int]] = []
        for k, (phrase, text) in enumerate(zip(self.phrases, self.texts)):
            rarest = sorted(range(len(phrase)), key=lambda i: (counts.get(int(phrase[i]), 0), i))[:RAREST]
            postings += [(int(phrase[i]), k, i) for i in rarest]
            self.leads.append(next(i for i in range(len(text)) if np.array_equal(text[i : i + len(phrase)], phrase)))
        postings.sort()
        self.anchors, self.first, self.held = np.unique(
            np.array([word for word, _, _ in postings], dtype=np.uint64), return_index=True, return_counts=True
        )
        self.notice, self.offset = np.array([p[1:] for p in postings], dtype=np.int64).reshape(-1, 2).T
        self.needed = np.bincount(self.notice, minlength=len(notices))

    def _starts(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Notices and first words on which all looked-up words of a phrase agree."""
        at = _known_words(h, self.anchors)
        term = np.searchsorted(self.anchors, h[at])
        held = self.held[term]
        posting = np.arange(held.sum()) + np.repeat(self.first[term] - np.cumsum(held) + held, held)
        start = np.repeat(at, held) - self.offset[posting]
        places, agree = np.unique((start * len(self.notices) + self.notice[posting])[start >= 0], return_counts=True)
        start, notice = np.divmod(places, len(self.notices))
        whole = agree == self.needed[notice]
        return notice[whole], start[whole]

    def find(self, words: text_hashing.Words) -> Iterator[tuple[int, int, int, float]]:
        """``(text, notice, first word, score)`` of every place where a notice's key phrase stands."""
        h, first = words
        for k, start in zip(*(x.tolist() for x in self._starts(h))):
            phrase = self.phrases[k]
            owner = int(np.searchsorted(first, start, side="right")) - 1
            low, high = int(first[owner]), int(first[owner + 1])
            if start + len(phrase) > high or not np.array_equal(h[start : start + len(phrase)], phrase):
                continue
            text, begin = self.texts[k], start - self.leads[k]
            a, b = max(begin, low), min(begin + len(text), high)
            share = float((h[a:b] == text[a - begin : b - begin]).mean() * (b - a) / len(text))
            yield owner, k, start - low, share


def scan_licenses(docs: DataFrame, index: LicenseIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licences that its whole text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases in ``PHRASES``: the
    number of places, the least and greatest first word (counted from 0, else null), and the labels.
    ``labels`` has those of all notices, and ``score`` is the best share of a notice found in place. A
    null or empty text has no words and no labels.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_hashing.slices(batch, "text"):
                words = text_hashing.words_of(part.column(1), SEPARATORS)
                n = len(part)
                starts: list[list[int]] = [[] for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                labels: list[set[str]] = [set() for _ in range(n)]
                score = [0.0] * n
                found = list(index.find(words))
                # Where one phrase goes on as another, the longer one names the licence.
                longest: dict[tuple[int, int], int] = {}
                for owner, k, start, _ in found:
                    longest[owner, start] = max(longest.get((owner, start), 0), len(index.phrases[k]))
                for owner, k, start, share in found:
                    notice = index.notices[k]
                    if notice.phrase not in PHRASES and len(index.phrases[k]) < longest[owner, start]:
                        continue
                    labels[owner].add(notice.label)
                    score[owner] = max(score[owner], share)
                    if notice.phrase in PHRASES:
                        starts[owner].append(start)
                        base[owner].add(notice.label)
                columns = [
                    part.column(0),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(map(len, starts), pa.int64()),
                    pa.array([min(s, default=None) for s in starts], pa.int64()),
                    pa.array([max(s, default=None) for s in starts], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base], pa.string()),
                    pa.array([",".join(sorted(b)) for b in labels], pa.string()),
                    pa.array(score, pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.selectExpr(f"`{doc_id}` as doc_id", f"`{text}` as text").mapInArrow(run, schema)
