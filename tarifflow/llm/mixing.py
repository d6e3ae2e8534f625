"""Mix sources to target weights.

Every source gets a target number of words. A low-discrepancy schedule then
lays out the mix as slots of equal length: slot ``i`` belongs to the source
whose share of the targets the ``i``-th golden-ratio point falls into, so any
stretch of the mix, however short, holds the sources in their proportions. The
documents of a source are shuffled and cut into blocks of one slot's length,
and the source's ``r``-th slot takes its ``r``-th block, starting over when all
blocks have been taken. What a source still lacks after its slots, which can be all
of a small one, is spread over the mix as remainders, and its last block is cut
where the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.llm.tables import WORD, join_facts, read, stored, whole_text
from tarifflow.operators.ordinals import with_ordinal

GOLDEN = (5 ** 0.5 - 1) / 2
SLOT_WORDS = 512
WEIGHTS = (3.0, 1.0, 2.0)
# A source with more than one in so many words of the mix is large.
LARGE = 4_096


def water_level(sources: DataFrame, share: float, most_repeats: float) -> float:
    """The level up to which the targets rise: ``weight * level`` for every source, but
    ``most_repeats`` times its size at most, so that together they hold ``share`` times
    all words. The level rises until no further source is full.

    Only one row of whole numbers for each weight reaches the driver.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level >= most_repeats * F.col("source_size")
        rows = sorted(sources.groupBy("weight").agg(
            F.count_if(~full), F.sum("source_size"),
            F.sum(F.when(full, F.col("source_size")).otherwise(0))).collect())
        free = sum(weight * count for weight, count, _, _ in rows)
        if not free:
            return float("inf")
        left = share * sum(r[2] for r in rows) - most_repeats * sum(r[3] for r in rows)
        if left / free <= level:
            return level
        level = left / free


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """``(source, source_size, n, target)``, one row for each source with its words, its
    documents and the words that the mix shall take.

    Sources come in code-point order, null last, and take the ``weights``, which are
    above zero, in turn; together they get ``share`` times all words, but none more than
    ``most_repeats`` times its size: the excess is shared among the others by weight.
    There can be any number of sources.
    """
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
              .withColumns({"_all": F.lit(0), "_null": F.col("source").isNull()}))
    turn = (F.col("ordinal") % len(weights) + 1).cast("int")
    sources = stored(with_ordinal(totals, "_all", ["_null", "source"]).select(
        "source", "source_size", "n",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight")), "sources")
    level = water_level(sources, share, most_repeats)
    target = F.least(F.col("weight") * level, F.col("source_size") * F.lit(float(most_repeats)))
    return sources.select("source", "source_size", "n", target.alias("target"))


def placed(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``start``: how many words of its source come before a document when
    the source is shuffled by a hash of ``doc_id``.

    The hash also deals each source into cells. Words are summed up within the
    cells and over the cells, so that no task holds a whole source.
    """
    cells = max(16, int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = sized.withColumn("_at", F.xxhash64(F.lit(seed), "doc_id"))
    dealt = dealt.withColumn("_cell", F.pmod("_at", F.lit(cells)))
    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("source", "_cell").agg(F.sum("size").alias("_sum"))
               .select(F.col("source").alias("_source"), F.col("_cell").alias("_in"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("source", "_cell").orderBy("_at", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    ordered = dealt.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_in"))
    return (ordered.join(offsets, same)
            .withColumn("start", F.col("_before") + F.col("_offset"))
            .drop("_at", "_cell", "_source", "_in", "_offset", "_before"))


def stretches(targets: DataFrame, slot_words: int, most_repeats: int) -> tuple[DataFrame, int, int]:
    """Lay the targets end to end: every source with its stretch of words, from ``begin``
    on, and what it takes to fill it. Also the length of all stretches, and where those of
    the large sources begin, which come last."""
    words = F.least(F.round("target").cast("long"), F.col("source_size") * most_repeats)
    wanted = targets.select("source", F.col("source_size").alias("_size"), words.alias("_words")
                            ).where("_words > 0")
    total = wanted.agg(F.sum("_words")).first()[0] or 0
    large = F.col("_words") * LARGE > total
    dealt = wanted.withColumn("_cell", F.when(large, LARGE).otherwise(
        F.pmod(F.xxhash64("source"), F.lit(LARGE))))
    offsets = dealt.groupBy("_cell").agg(F.sum("_words").alias("_sum")).select(
        "_cell", (F.sum("_sum").over(Window.orderBy("_cell")) - F.col("_sum")).alias("_offset"))
    within = Window.partitionBy("_cell").orderBy("source")
    blocks = F.ceil(F.col("_size") / slot_words)
    needed = (F.floor(F.col("_words") / F.col("_size")) * blocks
              + F.ceil(F.col("_words") % F.col("_size") / slot_words))
    laid = stored(dealt.withColumn("_before", F.sum("_words").over(within) - F.col("_words"))
                  .join(F.broadcast(offsets), "_cell")
                  .select("source", "_size", "_words", blocks.alias("_blocks"), needed.alias("_needed"),
                          (F.col("_before") + F.col("_offset")).alias("begin"), large.alias("_large")),
                  "stretches")
    return laid, total, laid.where("not _large").agg(F.sum("_words")).first()[0] or 0


def owners(points: DataFrame, sources: DataFrame, width: int, few: bool) -> DataFrame:
    """Add to every ``point`` the source whose stretch it falls into. Both are joined by
    cells of ``width`` words, and the sources are broadcast if there are ``few``."""
    last = F.col("begin") + F.col("_words") - 1
    reach = sources.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("begin") / width), F.floor(last / width))))
    return (points.withColumn("_cell", F.floor(F.col("point") / width))
            .join(F.broadcast(reach) if few else reach, "_cell")
            .where(F.col("point").between(F.col("begin"), last)).drop("_cell", "point", "_large"))


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS,
             most_repeats: int = 2) -> DataFrame:
    """``(slot, source, rank, block, upto)``: the blocks of every slot of the mix.

    ``rank`` counts the blocks that the source has taken before. ``upto`` is where
    in the source's words the taking ends: before the end of the block only for
    the last one. A slot has one block of its source, or none if that has met its
    target, and the remainders of other sources that fall there.
    """
    sources, total, small = stretches(targets, slot_words, most_repeats)
    slots = max(1, round(total / slot_words)) if total else 0
    part = F.pmod((F.col("id") + 0.5) * F.lit(GOLDEN), F.lit(1.0))
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / max(1, slots // 1000)).alias("_stretch"),
        F.least(F.floor(part * total), F.lit(total - 1)).alias("point"))
    laid = owners(points.where(F.col("point") >= small), sources.where("_large"),
                  total // LARGE + 1, few=True).unionByName(
        owners(points.where(F.col("point") < small), sources.where("not _large"),
               slot_words, few=False))

    before = Window.partitionBy("begin").orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = laid.groupBy("begin", "_stretch").count()
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("begin", "_stretch").orderBy("slot")
    ranked = (laid.withColumn("_rank", F.row_number().over(within) - 1)
              .join(offsets, ["begin", "_stretch"])
              .withColumn("rank", F.col("_rank") + F.col("_offset"))
              .drop("_rank", "_offset", "_stretch"))

    given = counts.groupBy("begin").agg(F.sum("count").alias("_given"))
    lacking = (sources.drop("_large").join(given, "begin", "left")
               .withColumn("_given", F.coalesce("_given", F.lit(0))).where("_needed > _given")
               .withColumn("rank", F.explode(F.sequence("_given", F.col("_needed") - 1)))
               .drop("_given")
               .withColumn("slot", F.pmod(F.xxhash64("begin", "rank"), F.lit(max(1, slots)))))
    done = F.floor(F.col("rank") / F.col("_blocks")) * F.col("_size")
    return (ranked.unionByName(lacking).where("rank < _needed")
            .select("slot", "source", "rank", F.pmod("rank", "_blocks").alias("block"),
                    F.least("_size", F.col("_words") - done).alias("upto")))


def mix(sized: DataFrame, targets: DataFrame, slot_words: int = SLOT_WORDS,
        most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: ``(slot, doc_id, source, first, words)``,
    where a slot takes ``words`` words of a document from word ``first`` on.

    ``sized`` has ``doc_id``, ``source`` and ``size`` in words. Documents
    without words are never taken. The same documents and seed give the same
    mix, whatever their order or partitioning. Every source gets its target to
    the word, but is gone through ``most_repeats`` times at most. The last block
    of a source can be shorter than a slot, and a slot with remainders of small
    sources is longer.
    """
    slots = schedule(targets, slot_words, most_repeats).select(
        "slot", F.col("source").alias("_source"), F.col("block").alias("_block"), "upto")
    end = F.col("start") + F.col("size")
    pieces = (placed(sized.select("doc_id", "source", "size").where("size > 0"), seed)
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("start") / slot_words), F.floor((end - 1) / slot_words)))))
    first = F.greatest(F.col("start"), F.col("block") * slot_words)
    last = F.least(end, (F.col("block") + 1) * slot_words, F.col("upto"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return pieces.join(slots, same).where(last > first).select(
        "slot", "doc_id", "source", (first - F.col("start")).alias("first"),
        (last - first).alias("words"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``, written once: the size is the number of
    words, 0 for a null text."""
    return stored(docs.select("doc_id", "source", F.regexp_count(
        whole_text(), F.lit(WORD)).cast("long").alias("size")), "document-sizes")


def taken_words(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Every document with ``taken``: its words in the mix, repeats counted."""
    taken = (mix(sized, targets).groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.sum("words").alias("_taken")))
    return (sized.join(taken, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("taken", F.coalesce("_taken", F.lit(0))).drop("_doc", "_taken"))


def document_slots(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``(doc_id, slot)``: one row for each time that the mix takes a document, with the
    slot where it begins. The last time, half of it or more must be taken."""
    starts = F.sort_array(F.collect_list(F.when(F.col("first") == 0, F.col("slot"))))
    taken = mix(sized, targets).groupBy(F.col("doc_id").alias("id")).agg(
        F.sum("words").alias("words"), starts.alias("starts"))
    times = F.round(F.col("words") / F.col("size")).cast("int")
    return (sized.join(taken, F.col("doc_id") == F.col("id"))
            .select("doc_id", F.explode(F.slice("starts", F.lit(1), times)).alias("slot")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    sized = sized_documents(read(spark, root, "documents"))
    targets = source_targets(sized)
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return join_facts(taken_words(sized, targets).withColumn("_name", name),
                      targets.withColumn("_name", name).drop("source"), "_name", sized.count()
                      ).select("doc_id", "size", "source_size", "target", "taken", "source")
