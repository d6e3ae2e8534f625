"""0-based row positions within groups, computed without gathering a group
into one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` puts each group in a
single task, which fails when one group holds a large share of the rows. Here
the rows are range-partitioned on the full sort key (plus a tie-breaker, so
even identical rows can be split), numbered inside each partition, and each
(partition, group) piece is shifted by the number of rows of its group in
earlier partitions. Only the small table of piece sizes -- at most one row
per partition and group boundary -- is windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.operators.joins import maybe_broadcast


def with_ordinal(df: DataFrame, group_col: str, order_cols: Sequence[str],
                 out: str = "ordinal", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the row's 0-based position within its ``group_col`` group
    when the group is sorted by ``order_cols`` ascending, nulls first, text
    by code point. Ordinals of a group run 0 to n-1 without gaps; identical
    rows take consecutive ordinals in some order.

    The numbered rows are checkpointed (reliably, to the session's checkpoint
    folder) so the numbering is fixed before it is joined with the offsets,
    and a lost executor cannot renumber a partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group_col).asc_nulls_first()]
    keys += [F.col(c).asc_nulls_first() for c in order_cols]
    keys.append(F.col("_tie").asc())
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pieces = ranged.groupBy("_pid", group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    n_pieces = offsets.count()
    offsets = maybe_broadcast(
        offsets.select(F.col("_pid").alias("_opid"), F.col(group_col).alias("_ogroup"),
                       "_first", "_offset"), n_pieces)
    cond = (ranged["_pid"] == offsets["_opid"]) & ranged[group_col].eqNullSafe(offsets["_ogroup"])
    numbered = ranged.join(offsets, cond, "inner")
    return numbered.withColumn(
        out, (F.col("_rid") - F.col("_first") + F.col("_offset")).cast("bigint")
    ).drop("_tie", "_pid", "_rid", "_first", "_offset", "_opid", "_ogroup")
