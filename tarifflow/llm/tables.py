"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.session import new_work_dir

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return: what bytes.split() separates.
WORD = r"[^\x20\x09-\x0D]+"

# A filter of keys has so many bits for each, in segments of so many, and so many
# segments at most.
BITS_PER_KEY = 16
SEGMENT = 1 << 15
SEGMENTS = 1 << 15


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it
    back: later steps do not compute it again, also after a lost executor."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_text(column: str = "text"):
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def sample_by_hash(rows: DataFrame, n: int, most: int, key: str, seed: int = 0,
                   spare: int = 2) -> DataFrame:
    """``most`` of ``n`` rows, or all if there are fewer: those with the least hash of ``key``.

    A bound on the hash first leaves about ``spare`` times as many rows, so that the task
    which sorts them gets no more however many there are.
    """
    at = F.xxhash64(F.lit(seed), key)
    if n > spare * most:
        rows = rows.where(at < int(2 ** 64 * spare * most / n) - 2 ** 63)
    return rows.orderBy(at, key).limit(most)


def join_facts(rows: DataFrame, facts: DataFrame, key: str, total: int,
               often: int = 2_000) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each ``key`` and
    knows in ``n`` how many rows have it.

    Keys that more than one in ``often`` of all ``total`` rows have are joined by
    broadcast. There are fewer than ``often`` of them, and the others can be shuffled
    without one task getting much more than the rest.
    """
    frequent = F.col("n") * often > total
    few = F.broadcast(facts.where(frequent).drop("n"))
    others = rows.join(F.broadcast(facts.where(frequent).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(facts.where(~frequent).drop("n"), key))


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key``, an integer, is among those of ``keys``, and one in 70
    of the others.

    Before a join that few rows pass, it saves shuffling the rest. The keys are sent to
    all tasks as a Bloom filter. If they are too many for its largest size, more of the
    other rows stay.
    """
    size = SEGMENT * min(SEGMENTS, 1 + keys.count() * BITS_PER_KEY // SEGMENT)
    at = F.xxhash64(F.col(key).cast("long"))
    places = [F.pmod(at, F.lit(size)), F.pmod(F.shiftright(at, 32), F.lit(size))]
    segments = (keys.select(F.explode(F.array(*places)).alias("at"))
                .select(F.shiftright("at", 15).alias("segment"), (F.col("at") % SEGMENT).alias("bit"))
                .repartition("segment").groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bits")))
    whole = np.zeros((size // SEGMENT, SEGMENT // 8), np.uint8)
    for row in segments.toLocalIterator():
        whole[row.segment] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(whole.ravel())

    @F.pandas_udf("boolean")
    def likely(one: pd.Series, other: pd.Series) -> pd.Series:
        bits = np.stack([one, other])
        return pd.Series((shared.value[bits >> 3] >> (bits & 7) & 1).all(0))

    return rows.where(likely(*places))


_KEPT: dict[tuple, Any] = {}


def kept(make: Callable[[str], Any], path: str) -> Any:
    """``make(path)``, kept by the worker process until it needs another one.
    Workers serve many tasks, and vocabularies with all the words that they have
    met are large, so there is one at a time."""
    if (make, path) not in _KEPT:
        _KEPT.clear()
        _KEPT[make, path] = make(path)
    return _KEPT[make, path]
