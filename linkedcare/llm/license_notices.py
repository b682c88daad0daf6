"""Licence notices in whole texts, retrieved by MinHash bands over text windows and confirmed on shingles."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.texts import Words, map_texts, mixed
from linkedcare.sources.tables import read_table

#: What the licences of a family have in common.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Licences (SPDX ids) and the notices by which texts name them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *((f"{short}-{version}", GNU_NOTICE.format(name, version.removesuffix(".0"))) for short, name, version in (
        ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
NUMBER = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SHINGLE, LEVELS, BANDS, ROWS = 2, 4, 8, 2


def _versions(text: str) -> list[str]:
    """The numbers in ``text``, with 2.0 written as 2."""
    return [re.sub(r"(?:\.0+)+$", "", n) for n in NUMBER.findall(text)]


class _Templates:
    """Band keys and shingle sets of notices.

    A window has 2^k shingles for some k; a notice is entered by all its windows of the largest such size
    that fits. A window that shares a part s of its shingles with one of them meets it in at least one of
    8 bands of 2 rows with probability 1 - (1 - s^2)^8: 0.9997 at 0.8, and 1 for an unchanged notice.
    """

    def __init__(self, notices: tuple):
        self.names, self.sets, self.levels = [n for n, _ in notices], [], []
        self.versions = [set(_versions(text)) for _, text in notices]
        entries = []
        for k, (_, text) in enumerate(notices):
            hashes, _ = Words([text], bare=True).shingles(SHINGLE)
            level = min(LEVELS, int(np.log2(len(hashes))))
            self.sets.append(np.unique(hashes))
            self.levels.append(level)
            entries += [(key, k) for row in _band_keys(hashes, level) for key in row]
        entries = sorted(set(entries))
        self.keys = np.array([e[0] for e in entries], np.uint64)
        self.owners = np.array([e[1] for e in entries])
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.keys >> np.uint64(48)] = True

    def near(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(notice, window start) for every window that meets a notice in a band."""
        out = set()
        for level in sorted(set(self.levels)):
            for row in _band_keys(hashes, level):
                for at in np.flatnonzero(self.seen[row >> np.uint64(48)]):
                    first, last = np.searchsorted(self.keys, row[at]), np.searchsorted(self.keys, row[at], "right")
                    out |= {(int(k), int(at)) for k in self.owners[first:last]}
        return out


def _band_keys(hashes: np.ndarray, level: int) -> list[np.ndarray]:
    """For each band its key of every window of 2^level shingles, from minima that double in reach."""
    seeds = np.random.default_rng(29).integers(1, 1 << 62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    least = []
    for seed in seeds:
        x = hashes * seed
        x ^= x >> np.uint64(32)
        for k in range(level):
            x = np.minimum(x[:-(1 << k)], x[1 << k:])
        least.append(x)
    return [mixed(mixed(least[ROWS * b]) + least[ROWS * b + 1] + np.uint64(b + BANDS * level)) for b in range(BANDS)]


def find_notices(docs: DataFrame, notices: tuple = NOTICES, least_containment: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per notice found: the id, ``license``, ``start`` and ``end`` in the text, ``containment``.

    A notice counts as found where at least ``least_containment`` of its two-word shingles stand close
    together, whatever the punctuation around words, and the text gives the notice's version, if it has one.
    Where several notices claim a place, the one with the most matching words wins. Null and
    empty texts, and texts without a notice, give no row.
    """
    def make():
        templates = _Templates(notices)

        def compute(texts: list) -> dict:
            words = Words(texts, bare=True)
            hashes, first = words.shingles(SHINGLE)
            found: list[list] = [[] for _ in texts]
            claims = []
            for k, at in _near(templates, hashes, words.text_of[first]):
                size = len(templates.sets[k])
                region = np.arange(max(0, at - size), min(len(hashes), at + 2 * size))
                region = region[words.text_of[first[region]] == words.text_of[first[at]]]
                hits = region[np.isin(hashes[region], templates.sets[k])]
                share = len(np.unique(hashes[hits])) / size
                if share >= least_containment and templates.versions[k] <= _near_versions(texts, words, int(first[hits[0]]), int(first[hits[-1]]) + SHINGLE):
                    claims.append((len(hits), share, int(hits[0]), int(hits[-1]), k))
            taken: set[int] = set()
            for _, share, low, high, k in sorted(set(claims), key=lambda c: (-c[0], -c[1], c[2:])):
                if taken.isdisjoint(range(low, high + 1)):
                    taken.update(range(low, high + 1))
                    text = int(words.text_of[first[low]])
                    begin = int(words.text_starts[text])
                    found[text].append({"license": templates.names[k], "start": int(words.starts[first[low]]) - begin,
                                        "end": int(words.ends[first[high] + SHINGLE - 1]) - begin, "containment": share})
            return {"notices": pa.array([sorted(f, key=lambda n: n["start"]) for f in found], pa.list_(pa.struct(
                [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())])))}
        return compute

    kind = "notices array<struct<license: string, start: bigint, end: bigint, containment: double>>"
    return map_texts(docs, text_col, [id_col], kind, make).select(id_col, F.inline("notices"))


def _near_versions(texts: list, words: Words, first: int, stop: int) -> set[str]:
    """Numbers in the words from ``first`` to before ``stop``, and the next one if it is in the two words after."""
    text = int(words.text_of[first])
    begin, last = int(words.text_starts[text]), min(stop + 2, int(np.searchsorted(words.text_of, text, "right")))
    low, middle, high = (int(x) - begin for x in (words.starts[first], words.ends[stop - 1], words.ends[last - 1]))
    return {*_versions(texts[text][low:middle]), *_versions(texts[text][middle:high])[:1]}


def _near(templates: _Templates, hashes: np.ndarray, text_of: np.ndarray) -> set[tuple[int, int]]:
    """(notice, shingle) for every window that meets a notice. Fillers part the texts, so no text sees its neighbours."""
    if not len(hashes):
        return set()
    width = 1 << LEVELS
    place = np.arange(len(hashes)) + width * text_of
    apart = mixed(np.arange(place[-1] + 1 + width, dtype=np.uint64) % np.uint64(width) + np.uint64(1))
    shingle = np.full(len(apart), -1)
    apart[place], shingle[place] = hashes, np.arange(len(hashes))
    return {(k, int(shingle[at])) for k, at in templates.near(apart) if shingle[at] >= 0}


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every text of ``documents``."""
    return find_notices(read_table(spark, tables_dir, "documents"))
