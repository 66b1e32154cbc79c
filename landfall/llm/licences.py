"""Licence notices in documents: which paragraphs state a licence, and of which family.

A logistic regression over word n-grams names a paragraph's family or calls it
unknown. It is trained on altered copies of the notices below and on sentences
that only speak of licences. A family counts once the paragraph also matches
one of its notices word by word. That match is quick to rule out, so it comes
first: a text that shares too few word pairs with every notice isn't classified.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.text import map_slices, table

#: Notices by family, as their licences word them or as projects usually refer to them.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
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
    "public-domain": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0, a public domain license.",
        "This is free and unencumbered software released into the public domain under the Unlicense license.",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright 2020 The Authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the copyright holder.",
    ),
}
UNKNOWN = "unknown"
#: Sentences with the same words that state no licence.
OTHERS = (
    "She got her driving license last week.", "The pilot was licensed in two countries.", "A fishing licence costs ten dollars a year.",
    "The doctor lost his license to practise.", "The city will license street vendors from May.", "The bar has a license to sell wine.",
    "He asked for permission to leave the room.", "No permission is needed to enter the park.", "The car comes with a warranty of three years.",
    "Two seats are reserved for guests.", "The table was reserved under my name.", "All seats were reserved and the hall was full.",
    "Copyright law differs between countries.", "The court ruled on a copyright case.", "He wrote a book on copyright and patents.",
    "The redistribution of wealth was debated in parliament.", "The general public may visit with permission.", "Students at MIT asked for permission to build a robot.",
    "The Apache people reserved the right to hunt there.", "Creative work needs no license.", "The company sells a commercial license for its software.",
    "Which license should I choose for my project?", "It requires Python 3.5 or later.", "Version 2.0 or later works too.", "Come at noon or later.", "All rights and duties pass to the buyer.",
    "Sales grew by 4.0 percent.", "The project is at http://www.apache.org/", "Men and women have all rights.", "The free concert needs a license from the town.", "The foundation granted permission for a copy of the painting.",
)
#: Words that the filler around the altered copies must not have.
CUES = frozenset(
    "license licence licensed licenced licenses licensing copyright unlicense reserved permission redistribution redistribute".split()
)
#: Longer paragraphs are read in stretches of so many words that overlap by half.
STRETCH_WORDS = 60
COPIES, LONGEST_GRAM = 40, 3
#: The least probability of a family, and the least share of word pairs in common with a notice.
LEAST_PROBABILITY, LEAST_MATCH = 0.5, 0.6

_WORD = re.compile(r"[^\W\d_]+|\d+")


def notice_words(text: str) -> list[str]:
    """Words in lower case; all numbers are alike, so that years and versions don't matter."""
    return ["0" if w[0].isdigit() else w for w in _WORD.findall(text.lower())]


def _grams(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + n]) for n in range(1, LONGEST_GRAM + 1) for i in range(len(words) - n + 1)}


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:], strict=False))


def _examples(seed: int) -> list[tuple[set[str], int]]:
    """Altered copies of all sentences, each with the number of its class."""
    chance, found = random.Random(seed), []
    sentences = [(i, t) for i, family in enumerate(NOTICES) for t in NOTICES[family]] + [(len(NOTICES), t) for t in OTHERS]
    filler = [w for t in OTHERS for w in notice_words(t) if w not in CUES]
    for kind, text in sentences:
        words = notice_words(text)
        for copy in range(COPIES):
            kept = [w for w in words if not copy or chance.random() > 0.08]
            around = [chance.choices(filler, k=chance.randrange(8) if copy else 0) for _ in range(2)]
            found.append((_grams(around[0] + kept + around[1]), kind))
    return found


@dataclass(frozen=True)
class LicenceModel:
    """Weights by n-gram and class; ``scale`` makes the probabilities match how often they are right."""

    columns: dict[str, int]
    weights: np.ndarray
    scale: float

    def probabilities(self, words: list[str]) -> np.ndarray:
        at = [self.columns[g] for g in _grams(words) if g in self.columns]
        return _shares((self.weights[at].sum(0) + self.weights[-1])[None] * self.scale)[0]


def _shares(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@lru_cache(maxsize=1)
def train() -> LicenceModel:
    """Fit the regression on one set of altered copies and its scale on another."""
    learnt, fresh = _examples(1), _examples(2)

    def matrix(rows: list[tuple[set[str], int]]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(rows), len(columns) + 1), np.float32)
        x[:, -1] = 1
        for i, (grams, _) in enumerate(rows):
            x[i, [columns[g] for g in grams if g in columns]] = 1
        return x, np.eye(len(NOTICES) + 1, dtype=np.float32)[[k for _, k in rows]]

    counts = Counter(g for grams, _ in learnt for g in grams)
    # Rarer ones are chance neighbours of filler words.
    columns = {g: i for i, g in enumerate(sorted(g for g, n in counts.items() if n >= COPIES / 4))}

    x, y = matrix(learnt)
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    for _ in range(150):
        weights += 0.5 * (x.T @ (y - _shares(x @ weights)) / len(x) * 4 - 0.002 * weights)
    x, y = matrix(fresh)
    scores = x @ weights
    loss = {s: -np.log((_shares(scores * s) * y).sum(1) + 1e-9).mean() for s in (0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4)}
    return LicenceModel(columns, weights, min(loss, key=loss.get))


def stated_licences(model: LicenceModel, paragraph: str) -> list[tuple[str, float, float, int]]:
    """Every family that a paragraph states: its probability, the match with its closest notice and the number of its first word.

    A stretch is classified as a whole. As another licence may stand beside it,
    a family with a word pair that no other family's notices have is also
    classified by the words that it shares with its notice alone.
    """
    words, (notices, holders, own) = notice_words(paragraph), _notice_pairs()
    hits = [i for i, pair in enumerate(zip(words, words[1:], strict=False)) if pair in holders]
    best = {}
    for at in range(0, max(len(words) - STRETCH_WORDS // 2, 1), STRETCH_WORDS // 2):
        part = words[at : at + STRETCH_WORDS]
        inside = hits[bisect_left(hits, at) : bisect_left(hits, at + len(part) - 1)]
        found = {(words[i], words[i + 1]) for i in inside}
        if not found:
            continue
        n_pairs, shared = len(_pairs(part)), Counter(n for pair in found for n in holders[pair])
        closest = {}
        for n, count in shared.items():
            family, pairs = notices[n]
            match = count / min(n_pairs, len(pairs))
            if match >= LEAST_MATCH:
                closest[family] = max(closest.get(family, (0, 0)), (match, n))
        for family, (match, n) in closest.items():
            places = [i for i in inside if (words[i], words[i + 1]) in notices[n][1]]
            alike = [words[i] for i in sorted({k for i in places for k in (i, i + 1)})] if any(own.get(pair) == family for pair in found) else part
            kind = list(NOTICES).index(family)
            sure = max(float(model.probabilities(x)[kind]) for x in (part, alike))
            if sure >= LEAST_PROBABILITY and (family not in best or sure > best[family][1]):
                best[family] = family, sure, match, places[0]
    return sorted(best.values(), key=lambda x: x[3])


def classify(model: LicenceModel, paragraph: str) -> tuple[str, float, float] | None:
    """The most probable family that a paragraph states, its probability and the match with its closest notice."""
    return max((x[:3] for x in stated_licences(model, paragraph)), key=lambda x: x[1], default=None)


@lru_cache(maxsize=1)
def _notice_pairs() -> tuple[list[tuple[str, set]], dict[tuple[str, str], list[int]], dict[tuple[str, str], str]]:
    """Each notice's family and word pairs, the notices that have a pair, and the family of pairs that only one has."""
    notices = [(family, _pairs(notice_words(t))) for family, texts in NOTICES.items() for t in texts]
    holders = {}
    for n, (_, pairs) in enumerate(notices):
        for pair in pairs:
            holders.setdefault(pair, []).append(n)
    return notices, holders, {pair: notices[at[0]][0] for pair, at in holders.items() if len({notices[n][0] for n in at}) == 1}


def find_licences(docs: DataFrame) -> DataFrame:
    """Every licence that a paragraph (line) of ``docs`` (``doc_id``, ``text``) states.

    Returns a row for each family in a paragraph: ``doc_id``, ``paragraph`` (its
    line from 0), ``family``, ``probability``, ``match``, ``position`` (the word
    from 0 where it begins) and ``notice``, the paragraph itself. Null and
    empty texts have none; repeated rows are read each for itself; other
    columns may have any name.
    """
    docs = docs.select("doc_id", "text")
    model = train()

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    for stated in stated_licences(model, line):
                        rows.append(row)
                        found.append((number, *stated, line))
            columns = list(zip(*found, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, t) for x, t in zip(columns, kinds, strict=True))],
                ["doc_id", "paragraph", "family", "probability", "match", "position", "notice"],
            )

        return apply

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, paragraph bigint, family string, probability double, match double, position bigint, notice string"
    return map_slices(docs, schema, make)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in all ``documents``."""
    return find_licences(table(spark, tables, "documents")).drop("position")
