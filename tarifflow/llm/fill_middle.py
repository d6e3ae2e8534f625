"""Rearrange documents so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix, and the middle moves to the end,
behind marks that tell the parts. Cuts are counted in words or characters, but
texts are stored as UTF-8. To convert between characters and bytes, only the
characters of several bytes matter: a sparse index records where they are and
how many bytes too many there are up to them. All between is arithmetic.
"""

from __future__ import annotations

import re
from hashlib import sha256
from struct import unpack

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import read, whole_text

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
ANY_MARK = "|".join(map(re.escape, MARKS))
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


class ByteIndex:
    """Converts positions in a UTF-8 text between characters and bytes. Of the
    text it holds only the characters of several bytes."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        first = data[self.starts]
        extra = 1 + (first >= 0xE0) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.chars = self.starts - self.excess[:-1]

    def to_bytes(self, chars):
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, at):
        return at - self.excess[np.searchsorted(self.starts, at)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Where each word ends, in bytes. Blanks belong to the word after them, and
    those at the end of the text are one more word."""
    if not len(data):
        return np.empty(0, np.int64)
    blank = BLANK[data]
    return np.append(np.flatnonzero(blank[1:] & ~blank[:-1]) + 1, len(data))


def rearranged(text: str, key: str, unit: str, percent: int, suffix_first: int,
               seed: int) -> tuple[int, str, int | None, int | None, str]:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    index = ByteIndex(data)
    ends = word_ends(data) if unit == "word" else None
    n = len(text) if ends is None else len(ends)
    one, other, whether, which = unpack(">4I", sha256(f"{seed}:{key}".encode()).digest()[:16])
    if not n or whether % 100 >= percent or any(mark in text for mark in MARKS):
        return n, PLAIN, None, None, text
    cuts = np.array(sorted((one % (n + 1), other % (n + 1))))
    if ends is None:
        chars, (a, b) = cuts, index.to_bytes(cuts)
    else:
        a, b = at = np.append(0, ends)[cuts]
        chars = index.to_chars(at)
    prefix, middle, suffix = (part.decode() for part in (raw[:a], raw[a:b], raw[b:]))
    form = SUFFIX_FIRST if which % 100 < suffix_first else PREFIX_FIRST
    parts = ((SUFFIX, suffix, PREFIX, prefix) if form == SUFFIX_FIRST
             else (PREFIX, prefix, SUFFIX, suffix))
    return n, form, int(chars[0]), int(chars[1] - chars[0]), "".join((*parts, MIDDLE, middle))


def with_middle_last(text: Column, key: Column, unit: str = "word", percent: int = 50,
                     suffix_first: int = 80, seed: int = 42) -> Column:
    """A struct of ``n`` (words or characters, by ``unit``), ``form``,
    ``prefix_chars``, ``middle_chars`` and the rearranged text as ``output``.

    ``percent`` per cent of the texts are rearranged, and of those
    ``suffix_first`` per cent begin with the suffix (``spm``), the others with
    the prefix (``psm``). All is drawn from a hash of ``seed`` and ``key``, so
    it is the same on every run; equal or null keys draw alike. Texts that are
    null (read as empty), empty or hold one of the marks stay ``plain``.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [rearranged(t, k, unit, percent, suffix_first, seed) for t, k in zip(texts, keys)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearrange(F.coalesce(text, F.lit("")), F.coalesce(key.cast("string"), F.lit("")))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, ANY_MARK)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with hashes of the new text and of the
    text restored from it."""
    docs = read(spark, root, "documents").select(
        "doc_id", with_middle_last(whole_text(), F.col("doc_id")).alias("m"))
    return docs.select(
        "doc_id", "m.n", "m.form", "m.prefix_chars", "m.middle_chars",
        F.sha2("m.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("m.output"), F.col("m.form")), 256).alias("restored_sha256"))
