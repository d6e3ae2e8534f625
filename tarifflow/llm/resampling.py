"""Draw the documents of a corpus that are most like a target set.

Words and, if asked for, runs of words are hashed into buckets. Each bucket has a
gain, positive if it is more frequent in the target than in the corpus, and a
document weighs the sum of its gains: one array lookup for each of its words.
A random number from its id is added, so that the highest scores are a
sample without replacement, weighted by likeness.

To find the lowest score that is drawn, a quantile sketch gives a bracket around
it. Exact counts of the documents above and within confirm the bracket or widen it,
and only the documents within are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import read, stored, whole_text
from tarifflow.operators.ordinals import with_ordinal

BUCKETS = 10_000
REMEMBERED = 300_000

# Words are runs of ASCII letters, lower-cased, digits and all beyond ASCII. Other
# bytes become blanks.
AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                 else 32 for b in range(256))


class Buckets(dict):
    """The bucket of each feature; remembers its answers."""

    def __init__(self, buckets: int, longest: int):
        super().__init__()
        self.buckets, self.longest = buckets, longest

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """The number of words of a text and the buckets of its features, the
        runs of 1 to ``longest`` words."""
        words = text.encode().translate(AS_WORDS).split()
        features = words
        for n in range(2, self.longest + 1):
            features = features + [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = 1,
                  text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one
    number for each bucket at most; null texts have no features."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for rows in batches:
            for each in rows.text:
                counts += np.bincount(known.of(each)[1], minlength=buckets)
        met = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": met, "n": counts[met]})

    totals = (docs.select(whole_text(text).alias("text")).mapInPandas(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"]] = totals["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths: the logarithm of how much more
    frequent it is in the target, with one more feature in every bucket of both."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def chance(key: str, seed: int) -> int:
    """A random number in thousandths, from a Gumbel distribution."""
    h = int.from_bytes(sha256(f"{seed}:{key}".encode()).digest()[:4], "big")
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int = 1, seed: int = 2024,
           text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document. Texts that
    are null or have no words weigh 0; a null id draws like an empty one."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Buckets(len(gain), longest)
        for rows in batches:
            found = [known.of(t) for t in rows.text]
            weights = np.array([gain[b].sum() for _, b in found], np.int64)
            chances = np.array([chance(k, seed) for k in rows.key], np.int64)
            yield pd.DataFrame({
                "doc_id": rows.doc_id, "n_words": [n for n, _ in found],
                "n_features": [len(b) for _, b in found], "weight": weights,
                "score": weights + chances})

    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return docs.select("doc_id", key.alias("key"), whole_text(text).alias("text")).mapInPandas(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def bracket(scores: DataFrame, wanted: int, n: int, error: float = 0.001) -> tuple[float, float, int]:
    """``(low, high, above)``: the ``wanted``-th highest of ``n`` scores lies from
    ``low`` to ``high``, and ``above`` scores are higher than that."""
    while True:
        share = 1 - wanted / n
        low, high = scores.approxQuantile(
            "score", [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        above, reached = scores.agg(F.count_if(F.col("score") > high),
                                    F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            return low, high, above
        error *= 4


def last_drawn(scores: DataFrame, wanted: int, n: int) -> tuple[int, int | None]:
    """``(score, doc_id)`` of the last of the ``wanted`` highest scores; equal
    scores come by ``doc_id``, null first."""
    low, high, above = bracket(scores, wanted, n)
    within = scores.where(F.col("score").between(low, high)).select(
        F.lit(0).alias("all"), (-F.col("score")).alias("down"), "doc_id")
    last = with_ordinal(within, "all", ["down", "doc_id"]).where(
        F.col("ordinal") == wanted - above - 1).first()
    return -last["down"], last["doc_id"]


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
              buckets: int = BUCKETS, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every document.

    Of the documents with ``least_words`` words or more, ``percent`` per cent are
    drawn, those with the highest scores; ``rank`` counts them from 1 and is null
    for all others. ``target`` has the texts to be like in ``text``. Without
    enough documents none is drawn. Repeated rows count each on their own.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scores = stored(scored(docs, gain, longest, seed), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    n = scores.where(long_enough).count()
    wanted, no_rank = percent * n // 100, F.lit(None).cast("long")
    if not wanted:
        return scores.withColumn("rank", no_rank)
    score, doc_id = last_drawn(scores.where(long_enough), wanted, n)
    up_to = F.col("doc_id").isNull()
    if doc_id is not None:
        up_to = up_to | (F.col("doc_id") <= doc_id)
    drawn = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & up_to))
    first = scores.where(drawn).withColumns({"_all": F.lit(0), "_down": -F.col("score")})
    # Where the last row is repeated, its copies can be too many.
    rank = F.when(F.col("ordinal") < wanted, F.col("ordinal") + 1)
    first = with_ordinal(first, "_all", ["_down", "doc_id"]).select(*scores.columns, rank.alias("rank"))
    return first.unionByName(scores.where(~drawn).withColumn("rank", no_rank))


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts."""
    found = resampled(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
