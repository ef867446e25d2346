"""Licence notices in documents.

A paragraph is classified by a logistic regression over its word n-grams, one
output per licence family and one for "no licence". It learns from the notices
listed here, with words left out at random, and from ordinary paragraphs of the
corpus. Only n-grams of known notices carry weight, so most paragraphs are
settled by looking up their words.

Probabilities are calibrated on notices and paragraphs that were held back. A
prediction below ``min_probability`` is reported as ``unknown``, as is one whose
words the family's own notices do not confirm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.tables import text_of
from joinloom.session import ship_library

NO_LICENCE, UNKNOWN = "none", "unknown"
# Usual notices by licence family.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 3.0.",
    ),
    "cc-noncommercial": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "proprietary": (
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced or distributed without prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}
FAMILIES = (*NOTICES, NO_LICENCE)
MAX_ORDINARY_TEXTS = 500
VARIANTS = 60

_WORD = re.compile(r"[^\W_]+")


def ngrams(paragraph: str) -> set[str]:
    """Lower-cased words of a paragraph and its pairs of neighbouring words."""
    words = _WORD.findall(paragraph.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


@dataclass(frozen=True)
class LicenceModel:
    """Weights of known n-grams per family, the families' intercepts, and the n-grams of each family's notices."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float
    templates: tuple[tuple[frozenset[str], ...], ...]

    def classify(self, paragraph: str, min_probability: float, min_overlap: float) -> tuple[str, float, float] | None:
        """Family, probability and template overlap of a paragraph; nothing if it holds no licence."""
        found = ngrams(paragraph)
        known = [self.vocabulary[g] for g in found if g in self.vocabulary]
        if not known:
            return None
        p = _softmax((self.intercepts + self.weights[known].sum(axis=0)) / self.temperature)
        best = int(p.argmax())
        if FAMILIES[best] == NO_LICENCE:
            return None
        overlap = max(len(found & t) / len(t) for t in self.templates[best])
        family = FAMILIES[best] if p[best] >= min_probability and overlap >= min_overlap else UNKNOWN
        return family, float(p[best]), overlap


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_licences(ordinary: Sequence[str], seed: int = 7) -> LicenceModel:
    """Learn from the listed notices and from ``ordinary`` paragraphs without a licence."""
    random = np.random.default_rng(seed)
    examples: list[tuple[set[str], int]] = []
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = notice.split()
            for k in range(VARIANTS):
                kept = [w for w in words if not k or random.random() > 0.15]
                examples.append((ngrams(" ".join(kept)), family))
    vocabulary = {g: i for i, g in enumerate(sorted({g for found, _ in examples for g in found}))}
    none = FAMILIES.index(NO_LICENCE)
    examples += [(ngrams(p), none) for p in ordinary]
    # Single words of notices also occur in other text; alone or in twos they prove nothing.
    single = [g for g in vocabulary if " " not in g]
    examples += [(set(random.choice(single, random.integers(1, 3))), none) for _ in range(1000)]
    x = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, (found, _) in enumerate(examples):
        x[row, [vocabulary[g] for g in found if g in vocabulary]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[[family for _, family in examples]]
    held = np.arange(len(examples)) % 5 == 0
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    xt, yt = x[~held], y[~held]
    for _ in range(400):
        error = (_softmax(xt @ w + b) - yt) / len(xt)
        w -= 4.0 * (xt.T @ error + 1e-5 * w)
        b -= 4.0 * error.sum(axis=0)
    logits = x[held] @ w + b

    def loss(temperature: float) -> float:
        return -float(np.log(_softmax(logits / temperature)[y[held] == 1] + 1e-12).mean())

    templates = tuple(tuple(frozenset(ngrams(n)) for n in notices) for notices in NOTICES.values())
    return LicenceModel(vocabulary, w, b, min(np.geomspace(0.25, 4, 17), key=loss), templates)


def _notice_rows(
    batches: Iterator[pa.RecordBatch], id_column: str, model: LicenceModel, min_probability: float, min_overlap: float
) -> Iterator[pa.RecordBatch]:
    # A licence needs at least one word pair of a notice; ordinary paragraphs rarely have one.
    first_words = {g.split()[0] for g in model.vocabulary if " " in g}
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            for number, paragraph in enumerate((text.as_py() or "").split("\n")):
                if first_words.isdisjoint(_WORD.findall(paragraph.lower())):
                    continue
                if found := model.classify(paragraph, min_probability, min_overlap):
                    rows.append((doc_id, number, *found))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=[id_column, "paragraph", "family", "probability", "overlap"],
        )


def find_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_probability: float = 0.7,
    min_overlap: float = 0.4,
    max_ordinary_texts: int = MAX_ORDINARY_TEXTS,
) -> DataFrame:
    """One row per paragraph (line) with a licence notice: its number, family, probability and template overlap.

    ``family`` is ``unknown`` where the text reads like a licence but no family
    is sure. The classifier sees ordinary paragraphs of at most
    ``max_ordinary_texts`` texts, those with the lowest hashes, and judges every
    paragraph. Null and empty texts give no rows, repeated rows each give theirs,
    a null id stays null, and an empty table gives no rows.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    sample = (
        texts.select(F.explode(F.slice(F.split("text", "\n"), 1, 20)).alias("p"))
        .where(~F.col("p").rlike("(?i)licen[cs]|copyright|permission|rights|redistribut|creative commons|spdx"))
        .where("length(p) between 1 and 2000")
        .orderBy(F.xxhash64("p"))
        .limit(max_ordinary_texts)
    )
    model = fit_licences([row["p"] for row in sample.collect()])

    def notice_rows(batches):
        return _notice_rows(batches, id_column, model, min_probability, min_overlap)

    return texts.mapInArrow(
        notice_rows, f"{id_column} long, paragraph int, family string, probability double, overlap double"
    )
