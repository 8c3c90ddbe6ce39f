"""Licence notices as they stand in source files and on pages, in texts made up for this test."""

import re

import numpy as np

from tidewater.llm import jobs, license_index

GNU = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version. */"""
TEXTS = {
    GNU.format("General Public License", "3"): "gpl-3",
    GNU.format("General Public License", "2"): "gpl-2",
    GNU.format("Lesser General Public License", "2.1"): "lgpl-2.1",
    GNU.format("Lesser General Public License", "3"): "lgpl-3",
    GNU.format("Affero General Public License", "3"): "agpl-3",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Photo: CC BY-SA 3.0": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "# SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "Mozilla Public License, version 1.1": "mpl-1.1",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: MIT\n\n1. Use": "mit",
    "Under the MIT License. Also the GNU General Public License, version 3.": "gpl-3,mit",
    "The general public may license this version from the foundation.": "",
}


def test_usual_headers_and_notices_get_their_labels(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    index = license_index.LicenseIndex(license_index.document_counts(docs))
    found = {r.doc_id: r.labels for r in license_index.scan_licenses(docs, index).collect()}
    assert [found[i] for i in range(len(TEXTS))] == list(TEXTS.values())


def test_places_of_base_phrases_equal_a_plain_search(spark, scratch):
    # Made-up texts: phrases cut short, run together, at both ends, and in other alphabets' company.
    words = [*"under the MIT license apache License version 2 CC by nc".split(), "x", "é", "漢字"]
    random = np.random.default_rng(4)
    phrases = ["under the mit license", "Apache-License, version 2", "cc by/nc"]
    texts = [" ".join(phrases[k] if k < 3 else words[k - 3] for k in random.integers(0, 3 + len(words), n)) for n in range(120)]
    texts += [None, "", "under the mit license" + " filler" * 30000 + " cc by nc", texts[50]]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string").write.parquet(f"{scratch}/documents.parquet")
    for row in jobs.document_licenses(spark, scratch).collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[row.doc_id] or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in license_index.PHRASES.items() for p in [phrase.split()] for i in range(len(own)) if own[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
