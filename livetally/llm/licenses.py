"""License notices in texts, found by MinHash bands and verified by shingle containment.

Texts and license templates are cut into shingles of words. Overlapping windows
of shingles get a MinHash signature, whose bands are looked up among those of the
templates' windows. A template's window is so short that a copy with a fifth of its
shingles changed still has one left whole, and equal windows share every band. What is
retrieved counts if the text there holds enough of the template's shingles. Templates
are whole license texts, sentences from them, and short notices; the last have so few
shingles that each is looked up as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.words import gram_hashes, mix, sliding, text_groups, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 4
BAND_ROWS = 2
WINDOWS = (16, 4, 1)  # shingles; a template gets the first that fits into it five times, or the last
NOTHING = np.iinfo(np.uint64).max
MAP_BITS = 24

# Notices by which works are licensed, without version numbers.
NOTICES = (
    ("MIT", "released under the MIT license"),
    ("MIT", "licensed under the MIT license"),
    ("MIT", "distributed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("BSD", "released under the BSD license"),
    ("BSD", "licensed under the BSD license"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("Apache", "licensed under the Apache License"),
    ("Apache", "released under the Apache License"),
    ("Apache", "you may not use this file except in compliance with the License"),
    ("GPL", "licensed under the GNU General Public License"),
    ("GPL", "released under the GNU General Public License"),
    ("GPL", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "licensed under the GNU Lesser General Public License"),
    ("AGPL", "licensed under the GNU Affero General Public License"),
    ("MPL", "subject to the terms of the Mozilla Public License"),
    ("CC BY", "licensed under CC BY"),
    ("CC BY-SA", "licensed under CC BY-SA"),
    ("CC BY-NC", "licensed under CC BY-NC"),
    ("CC BY-ND", "licensed under CC BY-ND"),
    ("CC BY-NC-SA", "licensed under CC BY-NC-SA"),
    ("CC BY-NC-ND", "licensed under CC BY-NC-ND"),
    ("CC", "licensed under a Creative Commons"),
    ("CC0", "dedicated to the public domain under CC0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("Boost", "Distributed under the Boost Software License"),
)

# What licenses are called after "licensed under" and the like.
CALLED = {
    "MIT": ("MIT", "Expat license"),
    "BSD": ("BSD", "2-clause BSD", "3-clause BSD", "new BSD", "modified BSD", "simplified BSD"),
    "Apache": ("Apache License", "Apache Software License", "Apache 2", "Apache-2.0", "Apache v2"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv2", "LGPLv3"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License", "MPL"),
    "EPL": ("Eclipse Public License", "EPL"),
    "ISC": ("ISC",),
    "zlib": ("zlib",),
    "Boost": ("Boost Software License", "Boost License", "BSL-1.0"),
    "Artistic": ("Artistic License",),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "Unlicense": ("Unlicense",),
    "CC0": ("CC0",),
    "CC": ("Creative Commons",),
    "CC BY": ("CC BY", "Creative Commons Attribution"),
    "CC BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC BY-NC": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "CC BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC BY-NC-SA": ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    "CC BY-NC-ND": ("CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
}
GRANTS = ("licensed under", "released under", "distributed under", "available under", "published under", "under the terms of")
ARTICLES = ("", "the ", "a ", "an ")

# Beginnings of identifiers after "SPDX-License-Identifier:".
SPDX = {
    "MIT": ("MIT",), "BSD": ("BSD", "0BSD"), "Apache": ("Apache",), "GPL": ("GPL",), "LGPL": ("LGPL",), "AGPL": ("AGPL",), "MPL": ("MPL",),
    "EPL": ("EPL",), "ISC": ("ISC",), "zlib": ("Zlib",), "Boost": ("BSL",), "Artistic": ("Artistic",), "GFDL": ("GFDL",), "Unlicense": ("Unlicense",),
    "CC0": ("CC0",), "CC BY": ("CC-BY",), "CC BY-SA": ("CC-BY-SA",), "CC BY-NC": ("CC-BY-NC",), "CC BY-ND": ("CC-BY-ND",),
    "CC BY-NC-SA": ("CC-BY-NC-SA",), "CC BY-NC-ND": ("CC-BY-NC-ND",),
}


def _templates() -> tuple[tuple[str, str], ...]:
    """Notices, all short forms and the whole texts in license_texts, whose files are called license-version."""
    short = [(name, f"{grant} {article}{called}") for name, all_ in CALLED.items() for called in all_ for grant in GRANTS for article in ARTICLES]
    tagged = [(name, f"SPDX-License-Identifier: {begin}") for name, all_ in SPDX.items() for begin in all_]
    texts = sorted(files("livetally.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return (*NOTICES, *short, *tagged, *((file.name.split("-")[0], file.read_text(encoding="utf-8")) for file in texts))


TEMPLATES = _templates()


def window_keys(grams: np.ndarray, window: int) -> np.ndarray:
    """One row of keys for each band, with the key of the window from each shingle on."""
    keys = []
    for band in range(BANDS if window > 1 else 1):
        key = np.full(max(0, len(grams) - window + 1), np.uint64(band * 64 + window))
        for row in range(BAND_ROWS if window > 1 else 1):
            salt = np.uint64((band * BAND_ROWS + row + 1) * 0x9E3779B97F4A7C15 & NOTHING)
            key = mix(key + sliding(mix(grams ^ salt), window, np.minimum))
        keys.append(key)
    return np.array(keys)


class Templates:
    """Shingles of all templates and the places of their windows by band key."""

    def __init__(self, templates: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in templates]
        self.shingles: list[np.ndarray] = []
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {window: {} for window in WINDOWS}
        self.size: list[tuple[int, int]] = []
        for number, (_, text) in enumerate(templates):
            words = words_of([text])
            width = min(SHINGLE_WORDS, len(words.hashes))
            grams = gram_hashes(words, width)[: len(words.hashes) - width + 1]
            window = next((w for w in WINDOWS if 5 * w <= len(grams)), WINDOWS[-1])
            self.shingles.append(grams)
            self.size.append((width, window))
            for keys in window_keys(grams, window):
                for at, key in enumerate(keys.tolist()):
                    self.places[window].setdefault(key, []).append((number, at))
        self.widths = sorted({width for width, _ in self.size if width})
        self.maps = {}
        for window, places in self.places.items():
            self.maps[window] = np.zeros(1 << MAP_BITS, dtype=bool)
            self.maps[window][np.array(list(places), dtype=np.uint64) >> np.uint64(64 - MAP_BITS)] = True

    def matches(self, texts: list[str | None], containment: float) -> list[list[tuple[str, int, int, float]]]:
        """For each text (license, first word, last word + 1, containment) of its notices."""
        words = words_of(texts)
        best: dict[tuple[int, int, int], float] = {}
        for width in self.widths:
            grams = gram_hashes(words, width)
            for window in WINDOWS:
                if (width, window) not in self.size:
                    continue
                for keys in window_keys(grams, window):
                    for at in np.flatnonzero(self.maps[window][keys >> np.uint64(64 - MAP_BITS)]).tolist():
                        for number, offset in self.places[window].get(int(keys[at]), ()):
                            text, count = int(words.text[at]), len(self.shingles[number])
                            place = (text, at - offset, number)
                            if self.size[number][0] == width and place not in best:
                                low, high = max(at - offset, words.first[text]), min(at - offset + count, words.first[text + 1])
                                best[place] = np.isin(self.shingles[number], grams[low:high]).mean()
        found: list[list[tuple[str, int, int, float]]] = [[] for _ in texts]
        taken = np.zeros(len(words.hashes), dtype=bool)
        size = lambda number: len(self.shingles[number]) + self.size[number][0] - 1
        for (text, start, number), share in sorted(best.items(), key=lambda x: (-size(x[0][2]) * x[1], x[0])):
            low, high = max(start, int(words.first[text])), min(start + size(number), int(words.first[text + 1]))
            if share >= containment and not taken[low:high].any():
                taken[low:high] = True
                found[text].append((self.names[number], low - int(words.first[text]), high - int(words.first[text]), float(share)))
        return [sorted(matches, key=lambda match: match[1]) for matches in found]


@lru_cache(maxsize=4)
def _prepared(templates: tuple[tuple[str, str], ...]) -> Templates:
    return Templates(templates)


NOTICE = pa.struct([("license", pa.string()), ("from", pa.int64()), ("to", pa.int64()), ("containment", pa.float64())])


def find_licenses(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT, column: str = "notices"
) -> DataFrame:
    """All rows and columns of ``docs`` with the license notices of text as one more column.

    ``templates`` has pairs of a license's name and a notice; texts with fewer words than
    a shingle are matched whole. The new column is an array of structs: license, from and to
    (word numbers from 0, end exclusive) and containment (the share of the notice's shingles
    found there). Where notices overlap, the one that explains most words counts. Null and
    empty texts have none.
    """

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _prepared(templates)
        names = NOTICE.names
        for batch in texts:
            rows = []
            for _, group in text_groups(batch):
                rows += [[dict(zip(names, match, strict=True)) for match in found] for found in known.matches(group, containment)]
            yield pa.array(rows, pa.list_(NOTICE))

    kind = "array<struct<license: string, from: long, to: long, containment: double>>"
    return docs.withColumn(column, F.arrow_udf(scan, kind)(F.col("text").cast("string")))
