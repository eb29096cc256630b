"""Licence notices found by a trained paragraph classifier and confirmed against templates.

Lines that end in the middle of a sentence are joined with the next ones, without
their comment marks, so that a wrapped notice is one paragraph. Blank lines and
line breaks after a sentence end a paragraph: many texts have no blank lines.
Paragraphs that name licensing at all are split into word n-grams. A
sparse logistic regression, trained on the templates below and on unrelated
sentences, gives each licence family a probability; a paragraph without a
sufficiently probable family is of an unknown one. The scale of the probabilities
and the least one are fitted to notices kept out of training. The best template of
the family must then share enough of its n-grams to confirm it. Documents are
processed by column expressions, joins and groupings alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
LEAST_SIMILARITY = 0.5
ANCHORS = r"licen[cs]|copyright|copyleft|permission|redistribut|rights reserved|public domain|warrant|creative commons|spdx|cc by|cc0"
COMMENT_MARKS = r"^\s*(?:(?:#+|//+|/?\*+/?|;+|%+|--+|<!--|>+)(?=\s|$)\s*)?|\s*(?:\*/|-->)?\s*$"
PARAGRAPH_END = r"\n{2,}|(?<=[.!?:;][\"')\]]?)\n"

# Notices by licence family, as they stand in files.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without warranties or conditions of any kind.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ],
    "BSD": [
        "Released under the 3-clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice in the documentation and other materials provided with the distribution.",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public domain": ["This work is dedicated to the public domain under CC0 1.0.", "This is free and unencumbered software released into the public domain."],
    "proprietary": ["Copyright. All rights reserved.", "All rights reserved. No part of this publication may be reproduced without prior written permission of the publisher."],
}
# Sentences that name licensing but are no notice of a known family.
OTHERS = [
    "The driver had lost his licence.",
    "A fishing license is required at the lake.",
    "She asked for permission to leave.",
    "The warranty covers repairs for two years.",
    "Copyright law differs between countries.",
    "Licensed under terms agreed between the parties.",
    "This work is licensed to the customer under a separate agreement.",
    "Released under license.",
    "The general public was given permission to enter.",
    "Version 2 of the warrant was signed.",
]
# Kept out of training: they set the scale of the probabilities and the least one of a known family.
HELD_OUT = {
    "MIT": ["This project is available under the MIT license, see LICENSE.", "Distributed under the terms of the MIT License.", "License: MIT"],
    "Apache": ["This project is available under the Apache license, see LICENSE.", "Distributed under the Apache License 2.0.", "License: Apache-2.0"],
    "GPL": ["This program is covered by the GNU General Public License.", "Distributed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "LGPL": ["This library is covered by the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "BSD": ["Use of this source code is governed by a BSD license.", "Distributed under the 2-clause BSD License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "MPL": ["This file is covered by the Mozilla Public License, version 2.0.", "Distributed under the Mozilla Public License."],
    "CC BY": ["The text is available under the Creative Commons Attribution 3.0 License.", "Photo: CC BY 3.0."],
    "CC BY-SA": ["The text is available under the Creative Commons Attribution-ShareAlike 3.0 License.", "Photo: CC BY-SA 3.0."],
    "CC BY-NC": ["The text is available under the Creative Commons Attribution-NonCommercial 3.0 License.", "Photo: CC BY-NC 3.0."],
    "public domain": ["The author has released this software into the public domain.", "These maps are dedicated to the public domain."],
    "proprietary": ["Copyright by the publisher. All rights reserved.", "No part of this book may be reproduced without written permission."],
    UNKNOWN: [
        "You need a licence to drive a bus.",
        "The hunting licence costs twenty euros.",
        "The teacher gave them permission to go home.",
        "A judge issued a warrant for the arrest.",
        "The phone comes with a warranty of three years.",
        "Their licence to sell wine was taken away.",
        "The company licensed its patents to a rival.",
        "Copyright was extended to seventy years.",
        "This software is licensed under its own terms.",
        "The council may redistribute the money among schools.",
        "Licensed plumbers work in the city.",
        "He filmed there without permission.",
    ],
}
_WORD = r"[\p{L}\d][\p{L}\d.+-]*[\p{L}\d+]|[\p{L}\d]"
_PYTHON_WORD = re.compile(r"[^\W_](?:[^\W_]|[.+-])*[^\W_]|[^\W_]|\+")


def ngrams(text: str) -> set[str]:
    """Words and word pairs, lower-cased; numbers count as one word so that versions don't matter."""
    words = [re.sub(r"\d+", "0", w) for w in _PYTHON_WORD.findall(text.lower())]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _ngrams(text: Column) -> Column:
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), lambda w: F.regexp_replace(w, r"\d+", "0"))
    pairs = lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.when(F.size(words) > 1, pairs(words)).otherwise(F.array().cast("array<string>"))))


def _paragraphs(text: Column) -> Column:
    """The text's paragraphs, each with the number of its first line."""
    clean = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("no"), F.regexp_replace(line, COMMENT_MARKS, "").alias("line")))
    numbered = F.array_join(F.transform(clean, lambda c: F.when(c["line"] == "", "").otherwise(F.concat(c["no"].cast("string"), F.lit("\t"), c["line"]))), "\n")
    joined = lambda p: F.regexp_replace(F.regexp_replace(p, r"^\n*\d+\t", ""), r"\n\d+\t", " ")
    return F.transform(F.split(numbered, PARAGRAPH_END), lambda p: F.struct(F.regexp_extract(p, r"^\n*(\d+)\t", 1).alias("no"), joined(p).alias("paragraph")))


def train(passes: int = 400, ridge: float = 0.002) -> tuple[list[str], list[str], np.ndarray]:
    """Families, n-grams and the weights (n-grams by families; the last row is the intercept)."""
    families = [*TEMPLATES, UNKNOWN]
    texts = [(t, f) for f, own in TEMPLATES.items() for t in own] + [(t, UNKNOWN) for t in OTHERS]
    features = sorted(set().union(*(ngrams(t) for t, _ in texts)))
    at = {g: k for k, g in enumerate(features)}
    x = np.zeros((len(texts), len(features) + 1))
    x[:, -1] = 1
    for row, (text, _) in enumerate(texts):
        x[row, [at[g] for g in ngrams(text)]] = 1
    y = np.array([[f == g for g in families] for _, f in texts], float)
    weights = np.zeros((x.shape[1], len(families)))
    for _ in range(passes):
        p = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        weights += 0.5 * (x.T @ (y - p / p.sum(axis=1, keepdims=True)) / len(texts) * 4 - ridge * weights)
    return families, features, weights


@dataclass
class Classifier:
    """Weights of each n-gram by family, intercepts, and the least probability of a known family."""

    families: list[str]
    features: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    least: float


@cache
def calibrated() -> Classifier:
    """The classifier with its scores scaled so that the notices in ``HELD_OUT`` are as probable as they can be.

    The least probability is the middle of the range that decides most of them rightly.
    """
    families, features, weights = train()
    at = {g: k for k, g in enumerate(features)}
    texts = [(t, families.index(f)) for f, own in HELD_OUT.items() for t in own]
    scores = np.array([weights[[at[g] for g in ngrams(t) if g in at]].sum(axis=0) + weights[-1] for t, _ in texts])
    truth, unknown = np.array([f for _, f in texts]), families.index(UNKNOWN)

    def probabilities(scale: float) -> np.ndarray:
        p = np.exp(scale * (scores - scores.max(axis=1, keepdims=True)))
        return p / p.sum(axis=1, keepdims=True)

    fit = lambda scale: np.log(probabilities(scale)[np.arange(len(truth)), truth]).mean()
    scale = float(max(np.geomspace(0.1, 10, 200), key=fit))
    p, limits = probabilities(scale), np.linspace(0, 1, 201)
    right = np.array([(np.where(p.max(axis=1) >= limit, p.argmax(axis=1), unknown) == truth).sum() for limit in limits])
    return Classifier(families, features, scale * weights[:-1], scale * weights[-1], float(np.median(limits[right == right.max()])))


def _reference(spark) -> DataFrame:
    """What an n-gram says: a weight for each family and its share of each template that has it.

    As long as the templates are, whatever the corpus: a few thousand rows.
    """
    model = calibrated()
    rows = [(g, f, None, float(w)) for g, own in zip(model.features, model.weights) for f, w in zip(model.families, own) if abs(w) > 1e-3]
    for family, templates in TEMPLATES.items():
        for number, template in enumerate(templates):
            own = ngrams(template)
            rows += [(g, family, number, 1 / len(own)) for g in own]
    return spark.createDataFrame(rows, "ngram string, family string, template int, value double")


def find_licences(documents: DataFrame) -> DataFrame:
    """One row for each paragraph of ``documents`` that names licensing.

    Returns ``doc_id``, ``paragraph_no`` (its first line in the text, from 0),
    ``paragraph`` (on one line), ``family``, ``probability``, ``template_similarity`` (the share
    of the family's best template that the paragraph has) and ``confirmed``.
    Null and empty texts have no such paragraph; repeated rows give repeated
    results, texts of any length are read whole, and an empty table gives an empty
    result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    model = calibrated()
    possible = documents.where(F.lower("text").rlike(ANCHORS.replace(" ", r"[\s\W]+")))
    paragraphs = possible.select("doc_id", F.monotonically_increasing_id().alias("row_id"), F.explode(_paragraphs(F.col("text"))).alias("p"))
    paragraphs = paragraphs.where(F.lower("p.paragraph").rlike(ANCHORS)).select("doc_id", "row_id", F.col("p.no").cast("int").alias("paragraph_no"), "p.paragraph")
    found = paragraphs.select("*", F.explode(_ngrams(F.col("paragraph"))).alias("ngram")).join(F.broadcast(_reference(spark)), "ngram", "left")
    found = found.fillna({"family": UNKNOWN, "value": 0.0})  # n-grams that say nothing
    key = ["doc_id", "row_id", "paragraph_no", "paragraph"]
    sums = found.groupBy(*key, "family", "template").agg(F.sum("value").alias("value"))
    start = F.create_map(*(F.lit(x) for f, w in zip(model.families, model.intercepts) for x in (f, float(w))))[F.col("family")]
    scores = sums.groupBy(*key, "family").agg(F.max(F.when(F.col("template").isNull(), F.col("value"))).alias("score"), F.max(F.when(F.col("template").isNotNull(), F.col("value"))).alias("similarity"))
    scores = scores.withColumn("score", F.coalesce("score", F.lit(0.0)) + start)
    best = scores.groupBy(*key).agg(F.max(F.struct("score", "family", "similarity")).alias("best"), F.sum(F.exp("score") - F.exp(start)).alias("above"))
    probability = F.exp("best.score") / (F.col("above") + float(np.exp(model.intercepts).sum()))  # families without an n-gram count too
    known = (F.col("best.family") != UNKNOWN) & (probability >= model.least)
    similarity = F.when(known, F.least(F.coalesce("best.similarity", F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return best.select(
        "doc_id",
        "paragraph_no",
        "paragraph",
        F.when(known, F.col("best.family")).otherwise(UNKNOWN).alias("family"),
        probability.alias("probability"),
        similarity.alias("template_similarity"),
        (similarity >= LEAST_SIMILARITY).alias("confirmed"),
    )
