"""Drop lines that earlier documents have already.

Most lines of a corpus are met only once, and those need not be moved. Two Bloom
filters tell them apart: one of lines seen once, and one of lines seen again. Each
task fills its own pair, and where two tasks have set the same bit of the first
filter, it is set in the second one when they are united. A line whose bits are all
set in the second filter may be repeated. Only such lines are shuffled, to
find out which really are and which document has them first.

The filters have eight bits for each line, up to a bound. In a corpus beyond it, more
lines are suspected than need be; the results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import join_facts, read, stored, whole_text

LEAST = 10
ADDRESS = 16

BITS_PER_LINE = 8
# Filters are united in segments of so many bytes, and have so many segments at most.
SEGMENT = 1 << 14
SEGMENTS = 1 << 13


def address(line: bytes, least: int = LEAST) -> bytes | None:
    """A 128-bit hash of a line without outer blanks, A-Z lower-cased; none if
    fewer than ``least`` characters are left."""
    key = line.strip().lower()
    if len(key) < least or len(key) < 4 * least and len(key.decode()) < least:
        return None
    return blake2b(key, digest_size=ADDRESS).digest()


def line_addresses(docs: DataFrame, least: int = LEAST, text: str = "text") -> DataFrame:
    """``(doc_id, lines)``: the distinct addresses of each document's lines, end to
    end. Documents without an id or without long lines are left out."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lines = []
            for each in rows.text:
                found = {address(line, least) for line in each.encode().split(b"\n")}
                lines.append(b"".join(found - {None}))
            yield pd.DataFrame({"doc_id": rows.doc_id, "lines": lines})

    return (docs.where("doc_id IS NOT NULL").select("doc_id", whole_text(text).alias("text"))
            .mapInPandas(collect, "doc_id long, lines binary").where(F.length("lines") > 0))


def bits_of(lines: bytes, size: int) -> np.ndarray:
    """Two bits for each address in a filter of ``size`` bytes."""
    return (np.frombuffer(lines, "<u8") % np.uint64(8 * size)).astype(np.int64)


def set_bits(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ascending bits fall into, and what to set in each."""
    place, bit = ordered >> 3, np.left_shift(1, ordered & 7).astype(np.uint8)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], np.bitwise_or.reduceat(bit, first) if len(first) else bit


def seen_twice(found: DataFrame, size: int) -> np.ndarray:
    """The filter of lines that were seen again, ``size`` bytes, from the addresses
    of all documents."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for rows in batches:
            bits = np.sort(bits_of(b"".join(rows.lines), size))
            place, bit = set_bits(bits)
            twice[place] |= once[place] & bit
            once[place] |= bit
            place, bit = set_bits(bits[1:][bits[1:] == bits[:-1]])
            twice[place] |= bit
        used = np.flatnonzero(once.reshape(-1, SEGMENT).any(1))
        for some in np.array_split(used, 1 + len(used) // 256):
            yield pd.DataFrame({
                "segment": some, "once": [once[i * SEGMENT:][:SEGMENT].tobytes() for i in some],
                "twice": [twice[i * SEGMENT:][:SEGMENT].tobytes() for i in some]})

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        united: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for rows in batches:
            for segment, *filters in rows.itertuples(index=False):
                once, twice = (np.frombuffer(f, np.uint8) for f in filters)
                if segment in united:
                    before, again = united[segment]
                    once, twice = before | once, again | twice | before & once
                united[segment] = once, twice
        yield pd.DataFrame({"segment": [*united], "twice": [t.tobytes() for _, t in united.values()]})

    parts = (found.select("lines").mapInPandas(fill, "segment int, once binary, twice binary")
             .repartition("segment").mapInPandas(unite, "segment int, twice binary"))
    whole = np.zeros((size // SEGMENT, SEGMENT), np.uint8)
    for row in parts.toLocalIterator():
        whole[row.segment] = np.frombuffer(row.twice, np.uint8)
    return whole.ravel()


def suspected(found: DataFrame, again: np.ndarray) -> DataFrame:
    """``(doc_id, line)`` of the lines whose bits are all set in the filter."""
    shared, size = found.sparkSession.sparkContext.broadcast(again), len(again)

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lines = b"".join(rows.lines)
            bits = bits_of(lines, size)
            hit = (shared.value[bits >> 3] >> (bits & 7) & 1).reshape(-1, 2).all(1)
            docs = np.repeat(rows.doc_id.to_numpy(), rows.lines.str.len() // ADDRESS)
            yield pd.DataFrame({"doc_id": docs[hit], "line": [
                lines[i * ADDRESS:(i + 1) * ADDRESS] for i in np.flatnonzero(hit).tolist()]})

    return found.mapInPandas(suspect, "doc_id long, line binary")


def later_lines(suspects: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of the lines that a document with a smaller id has too."""
    firsts = stored(suspects.groupBy("line").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .where(F.col("first") < F.col("last")).drop("last"), "repeated-lines")
    return join_facts(suspects, firsts, "line", suspects.count()).where(
        F.col("doc_id") > F.col("first")).drop("first")


def without_later_lines(docs: DataFrame, least: int = LEAST, text: str = "text") -> DataFrame:
    """Drop the lines that a document with a smaller ``doc_id`` has too, and add
    ``lines``, a struct of ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer blanks and with A-Z lower-cased, and those
    with fewer than ``least`` characters stay. A document keeps lines that it
    repeats itself. Null texts count as one empty line and become empty.
    Documents without an id are left as they are, rows with equal ids are one
    document. An input column named ``lines`` is replaced.
    """
    found = stored(line_addresses(docs, least, text), "line-addresses")
    n = found.agg(F.coalesce(F.sum(F.length("lines")), F.lit(0))).first()[0] // ADDRESS
    size = SEGMENT * min(SEGMENTS, 1 + n * BITS_PER_LINE // 8 // SEGMENT)
    suspects = stored(suspected(found, seen_twice(found, size)), "suspected-lines")
    drops = later_lines(suspects).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("line").alias("drop"))

    @F.pandas_udf("n_lines long, n_dropped long, text string")
    def cleaned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for each, drop in zip(texts, drops):
            lines = each.encode().split(b"\n")
            if drop is None:
                rows.append((len(lines), 0, each))
            else:
                drop = set(drop)
                stay = [line for line in lines if address(line, least) not in drop]
                rows.append((len(lines), len(lines) - len(stay), b"\n".join(stay).decode()))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    joined = docs.select(F.struct("*").alias("row")).join(drops, F.col("row.doc_id") == F.col("id"), "left")
    clean = joined.select("row", cleaned(F.coalesce(F.col("row")[text], F.lit("")), "drop").alias("clean"))
    columns = [F.col("clean.text").alias(c) if c == text else F.col("row")[c].alias(c)
               for c in docs.columns if c != "lines"]
    return clean.select(*columns, F.struct("clean.n_lines", "clean.n_dropped").alias("lines"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document has and loses, and a hash of what stays."""
    docs = without_later_lines(read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2("text", 256).alias("kept_sha256"))
