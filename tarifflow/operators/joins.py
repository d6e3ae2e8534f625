"""Join operators.

A side is broadcast only after its row count has been checked against a
bound (``maybe_broadcast``). Beyond the bound, ``join_cells`` salts the join
so a key holding a large share of the big side (one agent may hold a large
share of the facts) is spread over many tasks, and adaptive execution splits
whatever skew remains. ``latest_per_group`` keeps the rows at their group's
maximum, all ties included, without gathering any group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a small side (cover-sheet cells, chosen events)
# that is broadcast to every executor. A cell row is a handful of ints, so the
# bound keeps a broadcast well under 100 MB.
BROADCAST_ROW_LIMIT = 2_000_000


def maybe_broadcast(df: DataFrame, n_rows: int, limit: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its checked size ``n_rows`` is within ``limit``
    (default ``BROADCAST_ROW_LIMIT``); otherwise ``df`` unchanged, leaving
    the choice to the planner."""
    bound = BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if n_rows <= bound else df


def latest_per_group(df: DataFrame, keys: Sequence[str], order_col: str,
                     eligible: Column | None = None) -> DataFrame:
    """Rows holding their group's largest ``order_col``, all ties kept.

    ``eligible`` limits which rows *set* the maximum, not which rows are
    returned: a row that is not eligible but shares the winning value is
    returned too. A group where no eligible row has a value returns nothing.

    Built as a grouped maximum joined back rather than a window, so the
    maximum is combined map-side and no group is gathered into one task.
    """
    value = F.col(order_col)
    if eligible is not None:
        value = F.when(eligible, value)
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    latest = (df.groupBy(*[F.col(k).alias(renamed[k]) for k in keys])
              .agg(F.max(value).alias("_latest"))
              .where(F.col("_latest").isNotNull()))
    cond = [F.col(k) == F.col(renamed[k]) for k in keys]
    cond.append(F.col(order_col) == F.col("_latest"))
    out = df.join(latest, cond, "inner")
    return out.drop(*renamed.values(), "_latest")


# Number of buckets a hot key is spread over when the small side is too large
# to broadcast.
SALT_BUCKETS = 64


def join_cells(big: DataFrame, small: DataFrame, condition, n_small: int,
               how: str = "inner", limit: int | None = None,
               buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` with a small side of ``n_small`` checked rows.

    ``condition(big, small)`` builds the join condition. Within ``limit`` the
    small side is broadcast and ``big`` is not shuffled. Beyond it the join
    shuffles, and each big-side row gets a salt (a hash of its values modulo
    ``buckets``) while the small side is repeated once per salt, so a key
    holding a large share of ``big`` is spread over ``buckets`` tasks
    instead of one. A hash works alike for streams and tables and is the same
    when a task is retried.
    """
    if n_small <= (BROADCAST_ROW_LIMIT if limit is None else limit):
        small = F.broadcast(small)
        return big.join(small, condition(big, small), how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(buckets)))
    salted_small = small.withColumn("_salt_s", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    cond = condition(salted_big, salted_small) & (salted_big["_salt"] == salted_small["_salt_s"])
    return salted_big.join(salted_small, cond, how).drop("_salt", "_salt_s")
