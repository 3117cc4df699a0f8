"""Licence notices in documents: a paragraph classifier whose findings a template must confirm.

Paragraphs are classified by logistic regression over the words and word pairs they contain, with
one class per licence family and one for everything else. The threshold of that unknown class is
calibrated on held-out paragraphs. A predicted family counts only if the paragraph also holds most
word pairs of one of the family's notice templates.

Each line is a paragraph of its own, as notices often follow each other line by line. Longer notices
are usually wrapped, so neighbouring lines are also read on: wherever a stretch of words over several
lines holds most word pairs of a template, that stretch is classified as well.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Usual notices of each licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL, version 2 or later.",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Use, modification and distribution are subject to the Boost Software License, Version 1.0.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "cc0": (
        "Released under CC0 1.0, dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
}
#: How each family is named in a line that gives nothing but the licence's short name.
SHORT_NAMES = {
    "apache": "Apache", "mit": "MIT", "gpl": "GPL", "lgpl": "LGPL", "agpl": "AGPL", "epl": "EPL", "boost": "BSL", "bsd": "BSD", "mpl": "MPL",
    "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA", "cc-by-nc": "CC-BY-NC-4.0", "cc-by-nd": "CC-BY-ND", "cc-by-nc-sa": "CC-BY-NC-SA",
    "cc-by-nc-nd": "CC-BY-NC-ND", "cc0": "CC0",
}
NOTICES = {family: (*texts, f"SPDX-License-Identifier: {SHORT_NAMES[family]}") for family, texts in NOTICES.items()}
#: Sentences that use the words of notices without being one; all else is composed of other words.
OTHER = (
    "The driver must show a license before the car is released to the public.",
    "She was licensed to practise medicine under the general terms of the state.",
    "The new version of the software was released on Monday and is free of charge.",
    "Copyright law in this country protects the work of an author for seventy years.",
    "You can find the source code of this program in the file attached to the letter.",
    "The library is open to any person with permission to use the files and forms.",
    "All rights reserved.",
    "The public library released a general version of the document this week.",
)
WORD = re.compile(r"[^\W_]+")


def _features(text: str) -> set:
    words = WORD.findall(text.lower())
    return {*words, *zip(words, words[1:], strict=False)}


class NoticeClassifier:
    """Multinomial logistic regression over present words and word pairs."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]] = NOTICES, seed: int = 1, rounds: int = 300, similarity: float = 0.7):
        self.classes, self.similarity = [UNKNOWN, *notices], similarity
        rng = random.Random(seed)
        rows = [(t, k) for k, name in enumerate(self.classes) if k for t in notices[name]]
        common = "the of and to in a is that it was for on are as with his they at be this from have or by one had not but what all were".split()
        vocabulary = common + [w for t, _ in rows for w in WORD.findall(t.lower())]

        def varied(text: str) -> str:
            """A notice as found in the wild: some words lost (but not of two or three), others around it."""
            words = text.split()
            words = [w for w in words if len(words) < 4 or rng.random() > 0.04]
            around = lambda: rng.choices(common, k=rng.choice([0, 0, 0, 3, 12]))
            return " ".join([*around(), *words, *around()])

        def sample(n: int) -> tuple[list[set], np.ndarray]:
            texts = [(varied(t), k) for t, k in rows for _ in range(n)]
            texts += [(varied(t), 0) for t in OTHER for _ in range(3 * n)]
            texts += [(" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))), 0) for _ in range(20 * n)]
            return [_features(t) for t, _ in texts], np.array([k for _, k in texts])

        train, y = sample(12)
        index = {f: i for i, f in enumerate(sorted({f for row in train for f in row}, key=str))}
        x = np.zeros((len(train), len(index) + 1), np.float32)
        x[:, -1] = 1
        for i, row in enumerate(train):
            x[i, [index[f] for f in row]] = 1
        w = np.zeros((x.shape[1], len(self.classes)), np.float32)
        truth = np.eye(len(self.classes), dtype=np.float32)[y]
        for _ in range(rounds):
            p = np.exp((z := x @ w) - z.max(1, keepdims=True))
            w += 0.3 * (x.T @ (truth - p / p.sum(1, keepdims=True)) / np.sqrt(len(x)) / 4 - 1e-3 * w)
        self.weights = {f: w[i] for f, i in index.items()}
        self.words = frozenset(f for f in index if isinstance(f, str))
        self.bias = w[-1]
        self.templates = {name: [_features(t) - set(WORD.findall(t.lower())) for t in texts] for name, texts in notices.items()}
        self.sizes: list[int] = []
        self.holders: dict[tuple, list[int]] = defaultdict(list)
        for template in (t for family in self.templates.values() for t in family):
            for pair in template:
                self.holders[pair].append(len(self.sizes))
            self.sizes.append(len(template))
        # the threshold that tells most held-out paragraphs apart: between the unknown and the notices
        held, y = sample(4)
        best = np.array([self.probabilities(f)[1:].max() for f in held])
        cuts = np.linspace(0.2, 0.95, 76)
        right = np.array([((best >= c) == (y > 0)).mean() for c in cuts])
        self.threshold = float(np.median(cuts[right == right.max()]))

    def probabilities(self, features: set) -> np.ndarray:
        score = sum((self.weights[f] for f in features if f in self.weights), self.bias)
        p = np.exp(score - score.max())
        return p / p.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, its probability and the largest share of a template's word pairs that is present."""
        features = _features(paragraph)
        p = self.probabilities(features)
        k = 1 + int(p[1:].argmax())
        if p[k] < self.threshold:
            return UNKNOWN, float(p[0]), 0.0
        name = self.classes[k]
        near = max(len(t & features) / len(t) for t in self.templates[name])
        return (name if near >= self.similarity else UNKNOWN), float(p[k]), near

    def _stretches(self, words: list[str], lines: list[int]) -> Iterator[tuple[int, int]]:
        """First and last word of each stretch over several lines that holds most of a template.

        A stretch may have a quarter more words than the template.
        """
        hits = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            for k in self.holders.get(pair, ()):
                hits[k].append((at, pair))
        for k, found in hits.items():
            size, held, start = self.sizes[k], Counter(), 0
            if len(found) < self.similarity * size:
                continue
            best = None
            for at, pair in found:
                if best and at > best[1] + size:
                    yield best[1:]
                    best = None
                held[pair] += 1
                # pairs that stand too far back, or again later, are not needed
                while at - found[start][0] > 1.25 * size + 1 or held[found[start][1]] > 1:
                    first = found[start][1]
                    held[first] -= 1
                    if not held[first]:
                        del held[first]
                    start += 1
                first = found[start][0]
                if len(held) >= self.similarity * size and lines[first] < lines[at + 1] and (not best or len(held) > best[0]):
                    best = (len(held), first, at + 1)
            if best:
                yield best[1:]

    def _wrapped(self, words: list[str], lines: list[int], taken: set[int]) -> Iterator[dict]:
        """Notices in consecutive lines; ``taken`` are lines that hold a notice by themselves."""
        found = []
        for first, last in self._stretches(words, lines):
            if taken.isdisjoint(range(lines[first], lines[last] + 1)):
                family, probability, near = self.classify(" ".join(words[first : last + 1]))
                if family != UNKNOWN:
                    found.append((-near, -probability, first, last, family))
        # templates resemble each other: of stretches that overlap, the most similar counts
        kept: list[tuple[int, int]] = []
        for near, probability, first, last, family in sorted(found):
            if all(last < a or b < first for a, b in kept):
                kept.append((first, last))
                yield {"paragraph": lines[first], "family": family, "probability": -probability, "similarity": -near}

    def notices(self, text: str) -> list[dict]:
        found, words, lines = [], [], []
        taken: set[int] = set()
        for n, paragraph in enumerate([*text.split("\n"), ""]):
            here = WORD.findall(paragraph.lower())
            if here:
                words += here
                lines += [n] * len(here)
            elif words:
                # a line without words, comment marks or not, ends what belongs together
                if lines[0] < lines[-1]:
                    found += self._wrapped(words, lines, taken)
                words, lines = [], []
            # a template's word pairs need at least two of its words
            if len(self.words.intersection(here)) < 2:
                continue
            family, probability, near = self.classify(paragraph)
            if family != UNKNOWN:
                taken.add(n)
                found.append({"paragraph": n, "family": family, "probability": probability, "similarity": near})
        return sorted(found, key=lambda notice: notice["paragraph"])


@lru_cache(maxsize=1)
def default_classifier() -> NoticeClassifier:
    return NoticeClassifier()


def with_notices(docs: DataFrame, text: str = "text", into: str = "notices", classifier: NoticeClassifier | None = None) -> DataFrame:
    """Add the licence notices of each text: structs of ``paragraph`` (from 0), ``family``,
    ``probability`` and ``similarity``. Paragraphs are lines; a wrapped notice has the number of its first
    line. Null and empty texts have none; rows are
    independent and keep their other columns, but one named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier or default_classifier())

    @F.pandas_udf("array<struct<paragraph: int, family: string, probability: double, similarity: double>>")
    def scan(rows: pd.Series) -> pd.Series:
        return pd.Series([shared.value.notices(t or "") for t in rows], dtype=object)

    return docs.withColumn(into, scan(F.col(f"`{text}`").cast("string")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per licence notice in the folder's ``documents`` table."""
    docs = with_notices(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", F.inline("notices"))
