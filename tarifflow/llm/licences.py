"""Find licence notices in documents and name their licence family.

Every line, and every run of neighbouring lines as one paragraph, goes through a logistic regression on word pairs, trained on
the usual wording of each family and on ordinary paragraphs as the class
``unknown``. A family counts only if its probability beats what nearly all held-out
ordinary paragraphs reach for it. The closest wording of the family then confirms the finding or
leaves it as a guess.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import read, sample_by_hash, whole_text

# The usual notices of each family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
        "Released under the Apache 2.0 License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL": (
        "This source code form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Released under CC BY 4.0.",
    ),
}
UNKNOWN = "unknown"
ORDINARY = (
    "All rights reserved.", "Released under embargo until Monday.", "He lost his driving license.",
    "This work is based on the following notes.", "Licensed under state law to sell insurance.",
    "The software is described in the manual.", "The general public is invited to the museum.",
    "You may not use this entrance.", "The terms of the contract are as follows.",
    "This project is funded by the city.", "The library is free of charge to any person.",
    "The album was released under the name of the band.", "A copy of this letter is in the files.",
)
WORDS = re.compile(r"\w+(?:[.-]\w+)*")
# Paragraphs of the corpus that stand for ordinary text, at most.
SAMPLE = 2_000
CONFIRMED = 0.75
# The share of held-out ordinary paragraphs that a family's probability must beat.
BEATEN = 0.999
# A wrapped notice ends where more words than this bring nothing new of a usual one.
IDLE_WORDS = 16


def pairs(text: str) -> list[tuple[str, str]]:
    """Neighbouring words, lower-cased."""
    words = WORDS.findall(text.lower())
    return list(zip(words, words[1:]))


def closeness(found: Iterable[tuple[str, str]], family: str) -> float:
    """How much of the family's closest notice is among the word pairs."""
    have = set(found)
    return max(len(have & wanted) / len(wanted) for wanted in NOTICE_PAIRS[family])


NOTICE_PAIRS = {family: [set(pairs(n)) for n in notices if pairs(n)]
                for family, notices in NOTICES.items()}


class Model(NamedTuple):
    families: list[str]
    columns: dict[tuple[str, str], int]
    weights: np.ndarray
    bias: np.ndarray
    least: np.ndarray

    def probabilities(self, found: Iterable[tuple[str, str]]) -> np.ndarray:
        columns = list({self.columns[p] for p in found if p in self.columns})
        logits = self.bias + self.weights[:, columns].sum(1)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def judge(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability, and how much of its closest notice is there."""
        return self.judge_pairs(frozenset(self.columns.keys() & pairs(paragraph)))

    def judge_pairs(self, found: frozenset) -> tuple[str, float, float] | None:
        """The same for the word pairs that a paragraph shares with the notices."""
        if not found:
            return None
        chances = self.probabilities(found)
        best = int(chances.argmax())
        family = self.families[best]
        if family == UNKNOWN or chances[best] <= self.least[best]:
            return None
        return family, float(chances[best]), closeness(found, family)


def variants(notice: str) -> list[str]:
    """A notice, and its parts as they appear when its ends are cut or changed."""
    words = notice.split()
    cuts = {max(0, len(words) // 4), len(words) // 3}
    return [notice, *(" ".join(words[c:]) for c in cuts if c),
            *(" ".join(words[:-c]) for c in cuts if c)]


def train(spark: SparkSession, ordinary: list[str]) -> Model:
    """Fit the classifier to the notices and to ordinary paragraphs. Every other
    ordinary paragraph is held out, and they set the probability that each family
    has to beat, one half at least. Paragraphs with most of a notice are not ordinary
    and are left out."""
    ordinary = [text for text in ordinary
                if max(closeness(pairs(text), family) for family in NOTICES) < CONFIRMED]
    families = [UNKNOWN, *NOTICES]
    rows = [(v, families.index(f)) for f, notices in NOTICES.items() for n in notices
            for v in variants(n)]
    columns = {p: i for i, p in enumerate(sorted({p for text, _ in rows for p in pairs(text)}))}
    rows += [(text, 0) for text in (*ORDINARY, *ordinary[::2])]
    table = []
    for text, label in rows:
        features = [0.0] * len(columns)
        for pair in pairs(text):
            if pair in columns:
                features[columns[pair]] = 1.0
        table.append((features, float(label)))
    # Equal rows are counted, so that thousands of paragraphs without a known pair are one row.
    counted = pd.Series([(tuple(f), y) for f, y in table]).value_counts()
    data = spark.createDataFrame([(list(f), y, float(n)) for (f, y), n in counted.items()],
                                 "x array<double>, label double, n double")
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=100, weightCol="n").fit(
        data.select(array_to_vector("x").alias("features"), "label", F.log1p("n").alias("n")))
    model = Model(families, columns, fitted.coefficientMatrix.toArray(),
                  fitted.interceptVector.toArray(), np.full(len(families), 0.5))
    reached = [model.probabilities(pairs(text)) for text in ordinary[1::2]]
    if not reached:
        return model
    return model._replace(least=np.maximum(0.5, np.quantile(reached, BEATEN, 0, method="lower")))


def notices_in(text: str, model: Model, judge: Callable) -> list[tuple[int, str, float, float]]:
    """``(line, family, probability, share)`` of every notice in a text; ``judge``
    is ``model.judge_pairs``, which may remember its answers.

    A notice can be wrapped over any number of lines. From each line that has words of
    a notice, the next ones are joined until a blank line comes or ``IDLE_WORDS`` words
    bring no more of a usual notice together. Comment marks are no words.
    Lines that belong to a wrapped notice are not reported again.
    """
    lines = [WORDS.findall(line) for line in text.lower().split("\n")]
    known = [frozenset(p for p in zip(w, w[1:]) if p in model.columns) for w in lines]
    found, at = [], 0
    while at < len(lines):
        best, stop, joined, idle = judge(known[at]), at + 1, known[at], 0
        for end in range(at + 1, len(lines)):
            if not lines[end] or not lines[end - 1]:
                break
            across = (lines[end - 1][-1], lines[end][0])
            more = joined | known[end] | ({across} & model.columns.keys())
            idle = 0 if len(more) > len(joined) else idle + len(lines[end])
            if not more or idle > IDLE_WORDS:
                break
            if len(more) > len(joined):
                joined, longer = more, judge(more)
                if longer and longer[2] > (best[2] if best else 0):
                    # A notice of its own on the next line stays one.
                    alone = judge(known[end])
                    if alone and alone[2] >= longer[2]:
                        break
                    best, stop = longer, end + 1
        if best:
            found.append((at, *best))
        at = stop
    return found


def notices(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``(doc_id, paragraph, family, probability, confirmed)``: one row for each
    licence notice; ``paragraph`` is the line where it begins, counted from 0.
    Null and empty texts have none. ``confirmed`` tells whether most of a usual
    notice of the family is there."""
    kind = "array<struct<paragraph:int,family:string,probability:double,share:double>>"

    @F.pandas_udf(kind)
    def find(texts: pd.Series) -> pd.Series:
        judge = lru_cache(100_000)(model.judge_pairs)
        return texts.map(lambda t: notices_in(t, model, judge))

    return (docs.select("doc_id", F.explode(find(whole_text(text))).alias("n"))
            .select("doc_id", "n.paragraph", "n.family", "n.probability",
                    (F.col("n.share") >= CONFIRMED).alias("confirmed")))


def ordinary_paragraphs(docs: DataFrame) -> list[str]:
    """The first paragraph of up to ``SAMPLE`` documents, chosen by a hash of their ids
    among those where it is of usual length and doesn't speak of licences."""
    first = docs.select("doc_id", F.split_part("text", F.lit("\n"), F.lit(1)).alias("p")).where(
        F.length("p").between(1, 500) & ~F.lower("p").rlike("licen[cs]|spdx|copyright|permission"))
    # Many documents have no such paragraph, so more than the usual two for one are looked at.
    return [r["p"] for r in sample_by_hash(first, docs.count(), SAMPLE, "doc_id", spare=8).collect()]


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in the documents."""
    docs = read(spark, root, "documents")
    return notices(docs, train(spark, ordinary_paragraphs(docs)))
