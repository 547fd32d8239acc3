"""License scans: word windows compared with license notices and full license texts by the Dice coefficient of their word bigrams.

Texts are normalised to lower-case words, so a notice is found wherever it stands: in a line or paragraph of its own, among other
words, or wrapped over lines. A window can only reach the coefficient t with a notice if it holds t / (2 - t) of the notice's bigrams. Few
texts hold as many, and only in these are windows compared: all that begin and end with a bigram of the notice.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Public license notices, as their publishers word them for use in files, with the short wordings in common use.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."),
    ("GPL-1.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 1, or (at your option) any later "
                "version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Licensed under the ISC License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
# Licenses whose full texts lie in license_texts: for the GNU and Apache licenses the terms without the guide to applying them.
FULL_TEXTS = ("0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "GPL-1.0", "GPL-2.0",
              "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib")
LEAST_DICE = 0.8

NOT_WORDS = re.compile(r"[^\w\n]+|_+")


@cache
def known_notices() -> tuple[tuple[str, str], ...]:
    """The short notices and the full license texts: (license, text)."""
    return NOTICES + tuple(
        (name, pkgutil.get_data("grainledger.llm", f"license_texts/{name}.txt").decode()) for name in FULL_TEXTS)


def words_of(text: str) -> list[str]:
    return NOT_WORDS.sub(" ", text.lower()).split()


def last_places(values: np.ndarray) -> np.ndarray:
    """For each position, the one before it with the same value, or -1."""
    order = np.argsort(values, kind="stable")
    again = values[order[1:]] == values[order[:-1]]
    places = np.full(len(values), -1)
    places[order[1:][again]] = order[:-1][again]
    return places


class NoticeIndex:
    """License notices by their word bigrams. A notice of one word is compared as that word."""

    def __init__(self, notices: tuple[tuple[str, str], ...] | None = None, least: float = LEAST_DICE):
        self.least = least
        texts = [(name, words) for name, text in (known_notices() if notices is None else notices) if (words := words_of(text))]
        self.single = {}
        for name, words in texts:
            if len(words) == 1:
                self.single[words[0]] = min(name, self.single.get(words[0], name))
        texts = [(name, words) for name, words in texts if len(words) > 1]
        self.names = [name for name, _ in texts]
        # Words outside the notices have number 0.
        self.numbers = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in texts for w in words), 1)}
        codes = [np.unique(self.pairs([self.numbers[w] for w in words])) for _, words in texts]
        self.codes = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.int64)
        self.member = np.zeros((len(self.codes), len(texts)), bool)  # of each bigram in each notice
        for i, own in enumerate(codes):
            self.member[np.searchsorted(self.codes, own), i] = True
        self.sizes = self.member.sum(axis=0)
        self.needed = np.ceil(self.sizes * least / (2 - least) - 1e-9)
        self.longest = [math.floor((len(words) - 1) * (2 - least) / least + 1e-9) for _, words in texts]

    def pairs(self, numbers: list[int] | np.ndarray) -> np.ndarray:
        """A code for each pair of neighbouring words."""
        numbers = np.asarray(numbers, np.int64)
        return numbers[:-1] * (len(self.numbers) + 1) + numbers[1:]

    def windows(self, notice: int, shared: np.ndarray, before: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The best window from each start that reaches the least coefficient: its coefficient, first and last bigram.

        ``shared`` tells which bigrams of the text are the notice's, and ``before`` where each bigram last occurred.
        """
        longest, size = self.longest[notice], self.sizes[notice]
        # A bigram counts for the windows that start after its last occurrence.
        places = np.flatnonzero(shared)
        change = np.bincount(np.maximum(before[places], places - longest) + 1, minlength=len(shared) + 1)
        change -= np.bincount(places + 1, minlength=len(shared) + 1)
        enough = np.cumsum(change)[:-1] >= self.needed[notice]
        for start in np.flatnonzero(enough & shared).tolist():
            new = before[start:start + longest] < start
            dice = 2 * np.cumsum(new & shared[start:start + longest]) / (size + np.cumsum(new))
            best = int(dice.argmax())
            if dice[best] >= self.least:
                yield float(dice[best]), start, start + best

    def scan(self, text: str) -> dict[str, tuple[float, int]]:
        """Per license found in ``text``: its highest coefficient and the number of the line it starts in.

        Where windows of several licenses overlap, the most similar one counts; of equal ones, the first by name.
        """
        plain = NOT_WORDS.sub(" ", text.lower())
        words = plain.split()
        hits = [(-1.0, self.single[w], i, i + 1) for i, w in enumerate(words) if w in self.single] if self.single else []
        codes = self.pairs(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
        if len(codes) and len(self.codes):
            row = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = self.codes[row] == codes
            likely = np.flatnonzero(self.member[np.unique(row[known])].sum(axis=0) >= self.needed)
            if len(likely):
                number = {word: i for i, word in enumerate(dict.fromkeys(words))}
                ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                before = last_places(ids[:-1] * len(number) + ids[1:])
                for notice in likely.tolist():
                    hits += [(-dice, self.names[notice], start, last + 2)
                             for dice, start, last in self.windows(notice, known & self.member[row, notice], before)]
        if not hits:
            return {}
        found: dict[str, tuple[float, int]] = {}
        owners, owner = np.zeros(len(words), np.int64), {}
        line_ends = np.cumsum([len(line.split()) for line in plain.split("\n")])
        for dice, name, start, stop in sorted(hits):
            own, held = owner.setdefault(name, len(owner) + 1), owners[start:stop]
            if ((held == 0) | (held == own)).all():
                owners[start:stop] = own
                found.setdefault(name, (-dice, int(np.searchsorted(line_ends, start, "right"))))
        return found


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """The licenses named in every row of ``documents`` (doc_id, text).

    Returns doc_id, license (the most similar, null if there is none), dice, line (where it starts, from 0) and
    licenses (all that were found, sorted). Null and empty texts have none. Whole texts count. Without ``notices``, the
    common licenses are looked for, by their usual notices and full texts.
    """
    index = NoticeIndex(notices, least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.scan(text.as_py() or "") for text in batch.column(1)]
            best = [min(((-dice, name, line) for name, (dice, line) in f.items()), default=None) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([b and b[1] for b in best], pa.string()),
                pa.array([b and -b[0] for b in best], pa.float64()), pa.array([b and b[2] for b in best], pa.int64()),
                pa.array([sorted(f) for f in found], pa.list_(pa.string()))], ["doc_id", "license", "dice", "line", "licenses"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, dice double, line long, licenses array<string>")
