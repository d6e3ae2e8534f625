"""Score texts for toxicity.

Gradient-boosted trees look at a few dense measures of a text: how dense insults
are, by a short list and by the word beginnings that mark toxic labelled texts, how near to a second person they stand, and how much of the text is
capitals, punctuation or disguised spelling. An isotonic fit on rows that the
trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log1p

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import read, sample_by_hash, stored, whole_text

# Common insults in English. Labelled texts add those of their own languages.
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb dumbass imbecile fool loser losers scum trash clown
    clowns pathetic worthless disgusting filth creep freak liar coward bastard bitch asshole jerk
    crap shit shitty fuck fucking fucker whore slut retard
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous
    votre vos tú ti tus usted ustedes vosotros
""".split())
NEAR = 5

# A word may hide letters behind digits and marks, as in "id1ot" or "st*pid".
WORD = re.compile(r"[^\W\d_]+(?:[0-9@$!*|]+[^\W\d_]+)*")
LETTERS = str.maketrans("013457@$!|", "oieastasil")
REPEATED = re.compile(r"(.)\1+")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MARKS = "!?*#@$%&"

FEATURES = ("insult_share", "insults", "insults_near_you", "you_share", "capital_share",
            "mark_share", "disguised_insults", "disguised_share", "log_words")

# Labelled rows that everything is fitted to, at most.
LABELLED = 20_000
BEGINNINGS = range(3, 9)
REMEMBERED = 500_000


# What a word can be.
INSULT, SECOND, DISGUISED = 1, 2, 4


class Lexicon(dict):
    """What each word is, as a sum of the three marks. Remembers its answers."""

    def __init__(self, beginnings: frozenset[str]):
        super().__init__()
        self.beginnings = beginnings

    def __missing__(self, word: str) -> int:
        plain = word.translate(LETTERS)
        forms = {plain, plain.replace("*", ""), plain.replace("*", "u"), REPEATED.sub(r"\1", plain)}
        insult = word in INSULTS or any(word[:n] in self.beginnings for n in BEGINNINGS)
        hidden = not insult and not INSULTS.isdisjoint(forms)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = (INSULT * (insult or hidden) + SECOND * (word in SECOND_PERSON)
                              + DISGUISED * (hidden or not word.isalpha()))
        return found


def measured(text: str, lexicon: Lexicon) -> tuple[float, ...]:
    """The ``FEATURES`` of a text; all 0 for an empty one."""
    words = np.fromiter(map(lexicon.__getitem__, WORD.findall(text.lower())), np.uint8)
    n, chars = max(1, len(words)), max(1, len(text))
    insult, second = words & INSULT > 0, np.flatnonzero(words & SECOND)
    insults = np.flatnonzero(insult)
    near = 0
    if len(insults) and len(second):
        after = np.searchsorted(second, insults)
        gaps = [np.abs(second[np.clip(after - d, 0, len(second) - 1)] - insults) for d in (0, 1)]
        near = int((np.minimum(*gaps) <= NEAR).sum())
    odd = words & DISGUISED > 0
    return (len(insults) / n, float(len(insults)), float(near), len(second) / n,
            len(CAPITAL.findall(text)) / chars, sum(map(text.count, MARKS)) / chars,
            float((odd & insult).sum()), odd.sum() / n, log1p(len(words)))


def features(docs: DataFrame, beginnings: frozenset[str], text: str = "text") -> DataFrame:
    """``(doc_id, *FEATURES)``; a null text counts as empty."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(beginnings)
        for rows in batches:
            found = pd.DataFrame([measured(t, lexicon) for t in rows.text], columns=FEATURES,
                                 dtype="float64")
            found.insert(0, "doc_id", rows.doc_id)
            yield found

    columns = ", ".join(f"{f} double" for f in FEATURES)
    return docs.select("doc_id", whole_text(text).alias("text")).mapInPandas(
        measure, f"doc_id long, {columns}")


def learnt_beginnings(texts: DataFrame, least: int = 5) -> frozenset[str]:
    """Word beginnings that stand in ``least`` or more toxic texts and of which
    nine tenths of the texts are toxic, from labelled ``(text, label)`` rows. A beginning
    that continues another one marks no further words and is left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic, other = Counter(), Counter()
            for text, label in zip(rows.text, rows.label):
                words = set(WORD.findall(text.lower()))
                (toxic if label else other).update({w[:n] for w in words for n in BEGINNINGS})
            terms = [*(toxic | other)]
            yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms],
                                "other": [other[t] for t in terms]})

    found = (texts.distinct().mapInPandas(count, "term string, toxic long, other long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= least) & (F.col("toxic") >= 9 * F.col("other"))))
    terms = {r["term"] for r in found.collect()}
    return frozenset(t for t in terms if not any(t[:n] in terms for n in range(1, len(t))))


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4, by the checksum of the id as text. Fold 0 is held out."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5).cast("int")


def labelled(labels: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, label, fold)`` of up to ``LABELLED`` rows outside fold 0."""
    known = labels.where(F.col("toxic").isNotNull()).select(
        "doc_id", F.col("toxic").cast("double").alias("label"), fold().alias("fold")).where("fold > 0")
    return stored(sample_by_hash(known, known.count(), LABELLED, "doc_id", seed), "labelled")


def scored(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    ``labels`` has ``(doc_id, toxic)``. Fold 0 is never looked at, folds 1 to 3
    fit the word beginnings and the trees, fold 4 the calibration. If either part
    lacks toxic or other rows, every score is the toxic share of all.
    """
    known = labelled(labels, seed)
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(known), "doc_id")
    beginnings = learnt_beginnings(texts.where("fold < 4").select("text", "label"))
    measures = stored(features(docs, beginnings), "toxicity-features")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(measures).withColumn("held_out", fold() == 0)
    known = stored(measures.join(F.broadcast(known), "doc_id").coalesce(4), "labelled-features")
    counts = known.groupBy((F.col("fold") == 4).alias("last"), "label").count().collect()
    if len(counts) < 4:
        toxic = sum(r["count"] for r in counts if r["label"] == 1)
        found = rows.withColumn("score", F.lit(toxic / max(1, sum(r["count"] for r in counts))))
    else:
        known = assembler.transform(known)
        trees = GBTClassifier(maxIter=20, maxDepth=3, seed=seed).fit(known.where("fold < 4"))
        raw = vector_to_array("probability")[1]
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
            trees.transform(known.where("fold = 4")).withColumn("raw", raw).select("raw", "label"))
        found = calibration.transform(trees.transform(rows).withColumn("raw", raw))
    return found.select("doc_id", "held_out", "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from the ``labels`` table."""
    return scored(read(spark, root, "documents"), read(spark, root, "labels"))
