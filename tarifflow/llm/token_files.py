"""Store the token ids of a corpus compactly, in the order of its documents.

Ids are replaced by their frequency rank, so the common ones are small numbers,
and written in one to four bytes each. The lengths are kept apart in control
bytes, two bits for each id. That lets numpy read a whole document by table
lookup, without a loop over its ids.

A token folder holds ``ranks``, the ids by falling frequency, and ``shards``,
Parquet files of ``(doc_id, n_tokens, control, data)``. The shards cut the range
of ``doc_id`` in ascending order, and documents are sorted within them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from tarifflow.llm.bpe import BYTE_LETTERS, Codec
from tarifflow.llm.tables import kept, read, stored, whole_text
from tarifflow.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHARDS = "doc_id long, n_tokens long, control binary, data binary, shard int"

# Where byte-level vocabularies cut a text before they merge bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# For each control byte, the lengths of its four ids.
LENGTHS = np.array([[1 + (byte >> shift & 3) for shift in (0, 2, 4, 6)] for byte in range(256)],
                   np.uint8)
PLACES = np.arange(4, dtype=np.uint8)


class ByteCodec(Codec):
    """A byte-level vocabulary. Its ids are also the order of its merges, by which
    whole texts are encoded faster than piece by piece."""

    def __init__(self, path: str):
        super().__init__(path)
        letters = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(letters.get(c, ord(c)) for c in token): i
                 for i, token in enumerate(self.tokens) if token not in special}
        self.merges = Encoding(path, pat_str=CUTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.merges.encode_to_numpy(text, allowed_special="all")


def packed(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of non-negative numbers below 2**32."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[PLACES <= extra[:, None]]
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[:len(numbers)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpacked(n: int, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` numbers that ``packed`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.reshape(-1).view("<u4")


def tokenized(docs: DataFrame, vocabulary: str, end_id: int | None = END_ID,
              text: str = "text") -> DataFrame:
    """``(doc_id, ids)`` with the ids as bytes of little-endian integers, two
    bytes each if the vocabulary allows. ``vocabulary`` is a byte-level one.
    ``end_id`` closes every document; a null or empty text has only that."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = kept(ByteCodec, vocabulary)
        kind = id_type(len(known.tokens))
        end = b"" if end_id is None else np.array([end_id], kind).tobytes()
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows.doc_id, "ids": [
                known.encode(t).astype(kind).tobytes() + end for t in rows.text]})

    return (docs.select("doc_id", whole_text(text).alias("text"))
            .mapInPandas(encode, "doc_id long, ids binary"))


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def ids_by_frequency(tokens: DataFrame, vocabulary_size: int) -> np.ndarray:
    """All ids of the vocabulary, the most frequent first, ties by id. Each task
    sends one count for each id that it met."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(vocabulary_size, np.int64)
        for rows in batches:
            ids = np.frombuffer(b"".join(rows.ids), id_type(vocabulary_size))
            counts += np.bincount(ids, minlength=vocabulary_size)
        met = np.flatnonzero(counts)
        yield pd.DataFrame({"id": met, "n": counts[met]})

    totals = (tokens.select("ids").mapInPandas(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"]] = totals["n"]
    return np.argsort(-counts, kind="stable")


def write_tokens(tokens: DataFrame, folder: str, vocabulary_size: int) -> None:
    """Write the ids of ``tokenized`` documents to a new token folder."""
    spark = tokens.sparkSession
    by_rank = ids_by_frequency(tokens, vocabulary_size)
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(vocabulary_size), "id": by_rank})
                          ).coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.empty(vocabulary_size, np.uint32)
    rank[by_rank] = np.arange(vocabulary_size)
    ranks = spark.sparkContext.broadcast(rank)
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = tokens.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            each = [packed(ranks.value[np.frombuffer(ids, id_type(vocabulary_size))])
                    for ids in rows.ids]
            yield pd.DataFrame({
                "doc_id": rows.doc_id, "shard": np.searchsorted(bounds, rows.doc_id, "right"),
                "n_tokens": rows.ids.str.len() // np.dtype(id_type(vocabulary_size)).itemsize,
                "control": [c for c, _ in each], "data": [d for _, d in each]})

    columns = "doc_id long, shard int, n_tokens long, control binary, data binary"
    (tokens.mapInPandas(pack, columns).repartition("shard").sortWithinPartitions("shard", "doc_id")
     .write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/shards"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, shard, ids)`` from a token folder; the ids are an array."""
    return _decoded(spark, folder, "ids array<long>", lambda ids: {"ids": ids.astype(np.int64)})


def _decoded(spark: SparkSession, folder: str, columns: str, what) -> DataFrame:
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()
    by_rank = spark.sparkContext.broadcast(ranks["id"].to_numpy("<u4"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            read_back = [what(by_rank.value[unpacked(n, c, d)])
                         for n, c, d in zip(rows.n_tokens, rows.control, rows.data)]
            names = [c.split()[0] for c in columns.split(", ")]
            yield rows[["doc_id", "shard"]].assign(
                **{name: [r[name] for r in read_back] for name in names})

    return spark.read.schema(SHARDS).parquet(f"{folder}/shards").mapInPandas(
        unpack, f"doc_id long, shard int, {columns}")


def with_starts(counted: DataFrame) -> DataFrame:
    """Add ``start``: the number of tokens of all documents before each one. They
    are summed up within the shards and over the shards."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("shard").agg(F.sum("n_tokens").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (counted.withColumn("_before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(F.broadcast(offsets), "shard")
            .withColumn("start", F.col("_before") + F.col("_offset")).drop("_before", "_offset"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a new token folder and check it by reading it
    back: where each document starts, its number of ids and their checksum."""
    vocabulary = default_vocabulary()
    tokens = stored(tokenized(read(spark, root, "documents"), vocabulary), "token-ids")
    folder = new_work_dir(spark, "token-files")
    write_tokens(tokens, folder, len(Codec(vocabulary).tokens))
    checks = _decoded(spark, folder, "n_tokens long, ids_crc32 long", lambda ids: {
        "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())})
    return with_starts(stored(checks, "token-checks")).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
