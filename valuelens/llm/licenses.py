"""Find license notices in documents.

Each text is read in overlapping windows, one window length per length of
notice.  MinHash bands of a window retrieve the notices it may hold, and the
share of the notice's shingles that the window has decides.  Notices of different
licenses can be nearly alike: the most complete one at a place counts, and only
with its own version number.
"""

from __future__ import annotations

import re
from collections import defaultdict
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import packed_row, read_table, unpacked
from valuelens.llm.shingles import shingle_hashes, text_blocks

#: Notices by SPDX identifier, as commonly written in works under the license.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0 International."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.0": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
}

FOUND = "array<struct<license:string,notice:int,share:double,first_word:int>>"


class NoticeIndex:
    """MinHash bands of all notices.

    A window is a quarter longer than its notice and starts at every quarter
    of it, so one window holds any copy whole.  With ``least_share`` 0.8 of the
    notice left, notice and window still have a Jaccard similarity of 0.55;
    24 bands of 2 hashes then collide with probability
    ``1 - (1 - 0.55**2)**24 = 0.9998``.
    """

    def __init__(self, notices: dict[str, list[str]], words: int, least_share: float, bands: int = 24, rows: int = 2):
        self.words, self.least_share, self.bands, self.rows = words, least_share, bands, rows
        random = np.random.default_rng(3)
        self.times, self.plus = random.integers(1, 1 << 63, (2, bands * rows, 1), dtype=np.uint64) | np.uint64(1)
        self.names = [(name, k) for name, texts in notices.items() for k in range(len(texts))]
        hashed, begins = shingle_hashes([t for texts in notices.values() for t in texts], words, bare=True)
        self.sets = [np.unique(hashed[a:b]) for a, b in zip(begins, begins[1:])]
        self.versions = [
            self._with_numbers(text, hashed[a:b]) for text, a, b in zip((t for texts in notices.values() for t in texts), begins, begins[1:])
        ]
        self.known = np.unique(hashed)
        self.by_band: dict[int, dict[tuple, list[int]]] = defaultdict(lambda: defaultdict(list))
        for notice, own in enumerate(self.sets):
            for band in enumerate(self._banded(own[None, :])[0].tolist()):
                self.by_band[own.size][band].append(notice)

    def _with_numbers(self, notice: str, shingles: np.ndarray) -> list[np.ndarray]:
        """For each word with a digit, the shingles that hold it."""
        found = re.findall(rf"[^\s{re.escape(punctuation)}]+", notice)
        return [shingles[max(0, i - self.words + 1) : i + 1] for i, word in enumerate(found) if re.search("[0-9]", word)]

    def _banded(self, windows: np.ndarray) -> np.ndarray:
        """One number per window and band."""
        least = np.stack([(windows * t + p).min(axis=1) for t, p in zip(self.times[:, 0], self.plus[:, 0])], axis=1)
        parts = least.reshape(len(windows), self.bands, self.rows)
        return (parts * np.arange(1, 2 * self.rows, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)

    def _in_text(self, shingles: np.ndarray, hits: np.ndarray) -> list[dict]:
        """Notices of one text; windows without any known shingle are empty."""
        copies: set[tuple[float, int, int, int]] = set()
        for size, bands in self.by_band.items():
            step = max(1, size // 4)
            length = size + step - 1 + (size > 4)
            near = np.unique(np.concatenate([hits // step - k for k in range(-(-length // step) + 1)])) * step
            near = near[(near >= 0) & (near < shingles.size)]
            places = np.minimum(near[:, None] + np.arange(length), shingles.size - 1)
            windows = shingles[places]
            for start, window, keys in zip(near.tolist(), windows, self._banded(windows).tolist()):
                for notice in {n for band in enumerate(keys) for n in bands.get(band, ())}:
                    share = np.isin(self.sets[notice], window).mean()
                    if share >= self.least_share and all(np.isin(v, window).any() for v in self.versions[notice]):
                        own = np.flatnonzero(np.isin(window, self.sets[notice]))
                        copies.add((-float(share), start + int(own[0]), start + int(own[-1]) + 1, notice))
        best: dict[int, tuple[float, int]] = {}
        taken: list[tuple[int, int, str]] = []
        for share, first, end, notice in sorted(copies):
            name = self.names[notice][0]
            if all(name == other or 2 * (min(end, b) - max(first, a)) <= min(end - first, b - a) for a, b, other in taken):
                taken.append((first, end, name))
                best.setdefault(notice, (-share, first))
        return [
            {"license": self.names[n][0], "notice": self.names[n][1], "share": share, "first_word": first}
            for n, (share, first) in sorted(best.items())
        ]

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The notices in each text, each at its most complete copy."""
        hashed, begins = shingle_hashes(texts, self.words, bare=True)
        at = np.minimum(np.searchsorted(self.known, hashed), self.known.size - 1)
        hits = np.flatnonzero(self.known[at] == hashed)
        found: list[list[dict]] = [[] for _ in texts]
        owners = np.searchsorted(begins, hits, side="right") - 1
        for text in np.unique(owners).tolist():
            own = hits[owners == text] - begins[text]
            found[text] = self._in_text(hashed[begins[text] : begins[text + 1]], own)
        return found


def mark_licenses(
    documents: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    *,
    text: str = "text",
    words: int = 5,
    least_share: float = 0.8,
) -> DataFrame:
    """Documents with ``licenses``: the notices found in the whole text.

    A notice is found where at least ``least_share`` of its ``words``-word
    shingles stand together, with its version number; case and punctuation do not
    matter.  Of different licenses at one place the most complete counts.  Each has its
    ``license``, the number of the ``notice`` in that license's list, the
    ``share`` found and the ``first_word`` of the place, from 0.  A null or
    empty text has none.  ``notices`` is a short list held by every task.
    """
    index = NoticeIndex(notices, words, least_share)

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([n for block in text_blocks(texts) for n in index.search(block)], dtype=object)

    packed = documents.select(packed_row(documents))
    marked = packed.withColumn("found", found(F.col("__row").getField(text)))
    return unpacked(marked, documents.columns, {"licenses": F.col("found")})


def license_notices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in a stored document, one row each."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_licenses(documents).select("doc_id", F.inline("licenses"))
