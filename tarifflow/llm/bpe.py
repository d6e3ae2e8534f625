"""Encode texts to token ids with public BPE vocabularies, and decode them.

A text is cut where no token can cross: at blanks. The pieces repeat a lot, so
their ids are remembered. A long stretch without blanks is encoded by tree
concatenation: its halves are encoded side by side, and a window around the
join is encoded again, growing until it agrees with both halves.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tarifflow.llm.tables import kept, read, whole_text

VOCABULARY = "word_bpe_49k.json"
# Pieces met lately; as many older ones are kept until they are met again or pushed out.
REMEMBERED = 120_000
LONG = 2_000
# Bytes of text that are encoded at once, but for longer single texts.
SLICE = 2_000_000

# Where blanks are part of tokens, a token can start with one blank, and runs of
# white space are cut by what follows them.
BLANK_RUN = re.compile(r"[ \n]\s|\s\n")
BEFORE_WORD = re.compile(r"(?= \S)")

# Most pieces are one word of Latin letters with or without punctuation. All
# vocabularies here cut between the two, and no normalisation but lower case
# changes such a word, so the merges can be applied to it directly.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# Byte-level vocabularies write every byte as a printable character: those of
# Latin-1 that are printable as they are, the others as 256 and following.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(
    byte for byte in range(256) if byte not in _PRINTABLE)}


class Codec(dict):
    """A vocabulary file of the tokenizers library. As a dictionary, it holds
    the ids of the pieces met lately, as bytes of 32-bit integers. When it is full,
    its pieces become the older ones; those in use come back, rare ones go."""

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_blanks = not self.tokenizer.encode(" \n ", add_special_tokens=False).ids
        size = self.tokenizer.get_vocab_size()
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.numbers = [str(i) for i in range(size)]
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == \
            self.tokenizer.encode("a", add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > LONG:
            return array("i", [t[0] for t in self.unsplit(piece)]).tobytes()
        coded = self.older.get(piece) or self.merged(piece)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = coded
        return coded

    def merged(self, piece: str) -> bytes:
        """The ids of a piece that isn't remembered."""
        plain = PLAIN.fullmatch(piece)
        if plain and plain[2]:
            return self[plain[1]] + self[plain[2]]
        if plain:
            word = piece.lower() if self.lowers else piece
            return array("i", [t.id for t in self.tokenizer.model.tokenize(
                word.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        return array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def pieces(self, text: str) -> list[str]:
        if self.drops_blanks:
            return text.replace("\n", " ").split(" ")
        if "\0" in text or BLANK_RUN.search(text):
            return BEFORE_WORD.split(text)
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizers library gives for the whole text,
        without added special tokens."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizers library gives for the ids, special
        tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def unsplit(self, text: str) -> list[tuple[int, int, int]]:
        """``(id, start, end)`` of the tokens of a text, by tree concatenation."""
        cuts = [0]
        for at in range(LONG, len(text) - LONG // 2, LONG):
            cuts += [at] if _composes_apart(text, at) else []
        starts, ends = cuts, [*cuts[1:], len(text)]
        coded = self.tokenizer.encode_batch(
            [text[a:b] for a, b in zip(starts, ends)], add_special_tokens=False)
        parts = [_placed(c, a) for c, a in zip(coded, starts)]
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            parts = [self._joined(text, a, b) for a, b in pairs] + parts[len(parts) & ~1:]
        return parts[0]

    def _joined(self, text: str, left: list, right: list) -> list[tuple[int, int, int]]:
        """The tokens of two neighbouring stretches as one. Two tokens that stand
        side by side in some encoding do so in any longer one, so the halves can
        be kept up to where the window has the same token at the same place. Its
        last token may carry a word end and doesn't count."""
        reach = 8
        while reach < max(len(left), len(right)):
            a, b = left[-reach:], right[:reach]
            window = _placed(self.tokenizer.encode(
                text[a[0][1]:b[-1][2]], add_special_tokens=False), a[0][1])
            after = [i for i, t in enumerate(window[:-1]) if t in b[:-1]]
            if window and window[0] == a[0] and after:
                last = after[-1]
                return left[:-reach] + window[:last] + right[b.index(window[last]):]
            reach *= 2
        start, end = (left or right)[0][1], (right or left)[-1][2]
        return _placed(self.tokenizer.encode(text[start:end], add_special_tokens=False), start)


def _placed(encoding, start: int) -> list[tuple[int, int, int]]:
    return [(i, a + start, b + start) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _composes_apart(text: str, at: int) -> bool:
    """Whether no character before ``at`` combines with one after it."""
    before, after = text[at - 8:at], text[at:at + 8]
    return all(unicodedata.normalize(form, before + after) == unicodedata.normalize(form, before)
               + unicodedata.normalize(form, after) for form in ("NFC", "NFD"))


def codec(path: str) -> Codec:
    """The codec of a vocabulary file, with the pieces that it remembers."""
    return kept(Codec, path)


def encoded(text: Column, path: str) -> Column:
    """The token ids of a text, as an array; none for a null or empty text."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(codec(path).encode)

    return encode(F.coalesce(text, F.lit("")))


def slices(rows: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The rows in order, less than ``SLICE`` bytes of text and one more text at a time."""
    sizes = pc.fill_null(pc.binary_length(rows[text]), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE  # by where a text starts
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        yield rows.slice(start, end - start)


def with_ids(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Put the token ids of every text in place of it, as an array named ``ids``
    at the end; none for a null or empty text. Other columns stay, but for one
    of that name. Large corpora need less memory this way than with ``encoded``."""
    others = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(path)
        for batch in batches:
            for rows in slices(batch, text):
                found = [known.encode(each or "") for each in rows[text].to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([*found, np.empty(0, np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [*map(rows.column, others), pa.ListArray.from_arrays(ends, values)], [*others, ids])

    return docs.select(*others, text).mapInArrow(encode, T.StructType(
        [docs.schema[c] for c in others] + [T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decoded(ids: Column, path: str) -> Column:
    """The text of an array of token ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(codec(path).decode)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def round_trips(text: Column, path: str) -> Column:
    """``(n_tokens, ids_sha256, decoded_sha256)`` of a text: hashes of its ids in
    decimal, joined by blanks, and of the text that they decode to. Done in one
    go, so that the ids of a large corpus need not leave the worker."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = codec(path)
        for texts in batches:
            rows = []
            for ids in map(known.encode, texts):
                numbers = " ".join(map(known.numbers.__getitem__, ids.tolist()))
                rows.append((len(ids), _sha256(numbers), _sha256(known.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and hashes of ids and decoded text for every document."""
    docs = read(spark, root, "documents")
    return docs.select("doc_id", round_trips(whole_text(), default_vocabulary()).alias("t")).select(
        "doc_id", "t.*")
