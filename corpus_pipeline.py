"""From raw documents to token ids in five stages.

Every stage is a function of ``(spark, docs, folder)``, where ``folder`` holds
the source tables, and gets what the stage before it kept. All but the last
return documents with the columns they came with, whatever those are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm import bpe, mixing, quality, secret_scan, shingle_join
from tarifflow.llm.tables import read, stored
from tarifflow.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.where(quality.is_good(F.col("text"), F.col("lang"), quality.default_vocabulary()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of copies and near copies."""
    groups = shingle_join.similar_documents(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id",
                     "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str,
                 ledger: str | None = None) -> DataFrame:
    """Replace every secret in the texts by its kind. With the ``ledger`` folder of an
    earlier run, texts known from then are not scanned again."""
    clean = secret_scan.without_secrets(docs, ledger or new_work_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their targets, and put
    them in the order of the mix: any stretch of the files holds the sources in
    their proportions."""
    sized = mixing.sized_documents(docs)
    places = mixing.document_slots(sized, mixing.source_targets(sized)).select(
        F.struct("*").alias("place"))
    rows = docs.select(F.struct("*").alias("row")).join(
        places, F.col("row.doc_id") == F.col("place.doc_id"))
    return (rows.repartitionByRange("place.slot", "place.doc_id")
            .sortWithinPartitions("place.slot", "place.doc_id")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns)))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, source, ids)``: the token ids of every document."""
    return bpe.with_ids(docs.select("doc_id", "source", "text"), bpe.default_vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("mixing sources", mix_sources),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and
    read again, so a stage never repeats the work of those before it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
