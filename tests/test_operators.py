"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from tarifflow.operators.joins import latest_per_group, maybe_broadcast
from tarifflow.operators.ordinals import with_ordinal


def test_ordinals_split_a_hot_group_across_tasks(spark):
    rng = random.Random(7)
    rows = []
    # One group holds most rows, with many identical rows and nulls.
    for i in range(3000):
        g = 1 if i % 10 else rng.choice([2, 3, None])
        rows.append((g, rng.choice([None, 1, 2, 3]), rng.choice(["b", "a", None, "á", "B"]),
                     float(rng.randint(0, 5))))
    df = spark.createDataFrame(rows, "g long, k int, s string, v double").repartition(5)
    got = with_ordinal(df, "g", ["k", "s", "v"], num_partitions=8).toPandas()

    want = pd.DataFrame(rows, columns=["g", "k", "s", "v"])
    # Sort like Spark: nulls first, text by code point.
    def key(row):
        return tuple((x is not None and x == x, x if x is not None and x == x else 0)
                     for x in row)
    ordered = sorted(rows, key=key)
    expected = []
    counters = {}
    for r in ordered:
        n = counters.get(r[0], 0)
        counters[r[0]] = n + 1
        expected.append((*r, n))
    got_rows = sorted(
        ((None if pd.isna(r.g) else int(r.g), None if pd.isna(r.k) else int(r.k),
          r.s if isinstance(r.s, str) else None, r.v, int(r.ordinal))
         for r in got.itertuples()), key=repr)
    assert got_rows == sorted(expected, key=repr)
    assert len(got) == len(want)


def test_latest_per_group_keeps_ties_and_uses_eligibility_only_for_the_maximum(spark):
    df = spark.createDataFrame(
        [("a", 1, True), ("a", 3, False), ("a", 2, True), ("a", 2, False),
         ("b", 5, False), ("c", None, True), ("c", 4, True), ("c", 4, True)],
        "k string, t int, ok boolean")
    got = sorted((r.k, r.t, r.ok) for r in
                 latest_per_group(df, ["k"], "t", F.col("ok")).collect())
    assert got == [("a", 2, False), ("a", 2, True), ("c", 4, True), ("c", 4, True)]


def test_broadcast_only_below_the_checked_size(spark):
    small = spark.range(10)
    hinted = maybe_broadcast(small, 10, limit=100)
    plain = maybe_broadcast(small, 1000, limit=100)
    assert "ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString() or \
        "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().analyzed().toString().lower()


def test_salted_join_spreads_a_hot_key(spark, monkeypatch):
    """Made-up rows: one key holds a third of the big side. With the
    broadcast bound at zero and adaptive execution off, only the salt can
    spread it; no task may get the whole hot key."""
    from tarifflow.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(30_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2)
            .cast("int").alias("k"), F.col("id").alias("v"))
        small = spark.range(1, 502).select(F.col("id").cast("int").alias("k2"))
        out = joins.join_cells(big, small, lambda b, s: b["k"] == s["k2"], n_small=501)
        hot = (out.where(F.col("k") == 1).groupBy(F.spark_partition_id().alias("p"))
               .count().collect())
        assert sum(r["count"] for r in hot) == 10_000
        assert len(hot) >= 8
        assert max(r["count"] for r in hot) <= 10_000 // 4
        assert out.count() == 30_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
