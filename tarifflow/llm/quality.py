"""Quality rules on the text of documents.

Counting rules find texts that are too short or repeat themselves. The
fertility rules then look at how a public vocabulary cuts the text: prose
yields many letters for each token and varies the tokens, while shouting,
symbol noise, tables and encoded data fall outside the band of their language
or, for texts that are not in Latin letters, of their script. Words with digits, such as phone numbers, card numbers and
credentials, say nothing about prose and are left out of the letters per token,
unless most of the text is made of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import kept, read, whole_text

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
VOCABULARY = "piece_bpe_32k.model"
CACHED_WORDS = 300_000

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, letters_per_token double, byte_share double, "
            "token_entropy double")


class Band(NamedTuple):
    """What the fertility measures of an acceptable text lie within."""
    least_letters_per_token: float
    most_byte_share: float
    least_entropy_share: float


# German and English words cut into fewer tokens than Spanish and French ones;
# the band "" serves every other language in Latin letters. The vocabulary knows
# few words, and not all letters, of other scripts: their bands leave a margin of
# about a third to what ordinary prose measures. "other" stands for the scripts
# that it mostly cuts into bytes, where only the variety of the tokens tells.
BANDS = {
    "": Band(1.4, 0.2, 0.35),
    "de": Band(1.95, 0.2, 0.35),
    "en": Band(1.9, 0.2, 0.35),
    "es": Band(1.72, 0.2, 0.35),
    "fr": Band(1.7, 0.2, 0.35),
    "vi": Band(0.85, 0.2, 0.35),
    "Arabic": Band(0.55, 0.2, 0.35),
    "Armenian": Band(0.45, 0.4, 0.35),
    "Bengali": Band(0.25, 0.4, 0.35),
    "Cyrillic": Band(1.3, 0.2, 0.35),
    "Devanagari": Band(0.28, 0.3, 0.35),
    "Georgian": Band(0.55, 0.2, 0.35),
    "Greek": Band(0.55, 0.2, 0.35),
    "Han": Band(0.4, 0.5, 0.35),
    "Hangul": Band(0.32, 0.45, 0.35),
    "Hebrew": Band(0.55, 0.2, 0.35),
    "Kana": Band(0.5, 0.4, 0.35),
    "Tamil": Band(0.28, 0.3, 0.35),
    "Thai": Band(0.5, 0.2, 0.35),
    "other": Band(0.0, 1.0, 0.35),
    "other unspaced": Band(0.0, 1.0, 0.35),
}

# Where the letters of a script begin; "" is Latin, None are signs.
SCRIPTS = (
    (0x0, ""), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"),
    (0x600, "Arabic"), (0x700, "other"), (0x750, "Arabic"), (0x780, "other"), (0x8A0, "Arabic"),
    (0x900, "Devanagari"), (0x980, "Bengali"), (0xA00, "other"), (0xB80, "Tamil"), (0xC00, "other"),
    (0xE00, "Thai"), (0xE80, "other unspaced"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "other"), (0x1780, "other unspaced"), (0x1800, "other"), (0x1D00, ""), (0x1F00, "Greek"),
    (0x2000, None), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"), (0x3190, None),
    (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, None), (0xF900, "Han"),
    (0xFB00, None), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, None), (0xFE70, "Arabic"),
    (0xFF00, None), (0x20000, "Han"), (0x323B0, None))
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS], np.uint32)
# Scripts that put no blanks between words; two characters count as a word.
UNSPACED = {"Han", "Kana", "Thai", "other unspaced"}


def main_script(text: str) -> str:
    """The script of most letters of a text, "" for Latin or none."""
    if text.isascii():
        return ""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    others = codes[codes >= SCRIPT_STARTS[1]]
    if not len(others):
        return ""
    latin = codes[codes < SCRIPT_STARTS[1]]
    lower = latin | 32
    counts = {"": int(((lower >= 97) & (lower <= 122) | (latin >= 0xC0)).sum())}
    ranges, times = np.unique(np.searchsorted(SCRIPT_STARTS, others, "right") - 1, return_counts=True)
    for i, n in zip(ranges.tolist(), times.tolist()):
        if (name := SCRIPTS[i][1]) is not None:
            counts[name] = counts.get(name, 0) + n
    return max(counts, key=counts.__getitem__)


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < 20 or 100 * n_repeat_words > 30 * n_words


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text has twice
    or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs, width = one * np.uint64(0x9E3779B97F4A7C15), 1
    while width < window:  # doubles the width: window is a power of two
        runs = (runs[:-width] ^ (runs[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + runs[width:]
        width *= 2
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())


class Fertility:
    """Tokens of words by a SentencePiece vocabulary, remembered by word."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.vocab_size())
        pieces = [self.model.IdToPiece(i) for i in ids]
        self.is_byte = np.array([self.model.IsByte(i) for i in ids])
        self.letters = np.array([sum(map(str.isalpha, p)) for p in pieces])
        self.letters[self.is_byte] = 0
        self.has_digit = np.array([any(map(str.isdigit, p)) for p in pieces]) & ~self.is_byte
        self.begins_word = np.array([p.startswith("\u2581") for p in pieces])
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.known]
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            coded = self.model.encode([w.decode() for w in new], num_threads=1)
            self.known.update((w, np.array(x, np.int32).tobytes()) for w, x in zip(new, coded))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def without_numbers(self, ids: np.ndarray) -> np.ndarray:
        """The tokens of the words without digits, or all tokens if those are
        less than half of the words."""
        digits = self.has_digit[ids]
        if not digits.any():
            return ids
        word = np.cumsum(self.begins_word[ids])
        numbers = np.bincount(word, digits) > 0
        if 2 * numbers.sum() > word[-1]:
            return ids
        return ids[~numbers[word]]

    def measure(self, words: list[bytes]) -> tuple[float, float, float]:
        """Letters per token, share of byte tokens, and entropy of the tokens
        as a share of the most that so many tokens of this vocabulary can have."""
        ids = self.ids(words)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.unique(ids, return_counts=True)[1]
        entropy = np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)
        most = np.log2(min(len(ids), len(self.is_byte)))
        letters = self.letters[self.without_numbers(ids)].mean()
        return letters, self.is_byte[ids].mean(), entropy / most if most else 0.0


def measures(text: Column, vocabulary: str) -> Column:
    """A struct of the measures of a text, its main script, and whether it fails
    the counting rules when characters stand for words in scripts without blanks.
    Null counts as empty, and an empty text measures 0 throughout."""
    kind = f"{MEASURES}, script string, failed boolean"

    @F.pandas_udf(kind)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fertility = kept(Fertility, vocabulary)
        for texts in batches:
            yield pd.DataFrame([_measure(t, fertility) for t in texts],
                               columns=[m.split()[0] for m in kind.split(", ")])

    return measure(text)


def _measure(text: str, fertility: Fertility) -> tuple:
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, BLANKS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated, script = repeated_words(words), main_script(text)
    if script in UNSPACED:
        signs = [c.encode() for c in "".join(text.split())]
        failed = base_failed(len(signs) // 2, repeated_words(signs) // 2)
    else:
        failed = base_failed(len(words), repeated)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, *fertility.measure(words), script, failed)


def _within_band(m: Column, lang: Column, bands: Mapping[str, Band]) -> Column:
    """Whether the fertility measures lie within the band of the main script or, in
    Latin letters, of the language; the band ``""`` serves where there is none."""
    def within(band: Band) -> Column:
        return ((m["letters_per_token"] >= band.least_letters_per_token)
                & (m["byte_share"] <= band.most_byte_share)
                & (m["token_entropy"] >= band.least_entropy_share))

    fits = within(bands[""])
    key = F.when(m["script"] == "", lang).otherwise(m["script"])
    for name, band in bands.items():
        if name:
            fits = F.when(key == name, within(band)).otherwise(fits)
    return fits


def is_good(text: Column, lang: Column, vocabulary: str,
            bands: Mapping[str, Band] = BANDS) -> Column:
    """Whether a text passes all rules. In scripts without blanks between words, two
    characters count as a word. Null and empty texts don't pass."""
    m = measures(F.coalesce(text, F.lit("")), vocabulary)
    return ~m["failed"] & _within_band(m, lang, bands)


def judged(docs: DataFrame, vocabulary: str, bands: Mapping[str, Band] = BANDS,
           text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the measures, ``base_failed``, ``kept`` and ``good`` to every document.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    runs. ``kept``: not ``base_failed``, and the fertility measures lie within
    their band. ``good``: what ``is_good`` says, which differs from ``kept`` only in
    scripts without blanks between words. Columns of the same names in the input
    are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), measures(whole_text(text), vocabulary).alias("m"))
    m = F.col("m")
    fits = _within_band(m, F.col("row")[lang], bands)
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    added = {x.split()[0]: m[x.split()[0]] for x in MEASURES.split(", ")}
    added |= {"base_failed": failed, "kept": ~failed & fits, "good": ~m["failed"] & fits}
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added),
                       *(c.alias(name) for name, c in added.items()))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    return judged(docs, default_vocabulary()).drop("text", "lang")
