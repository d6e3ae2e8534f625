"""Line deduplication, fill-in-the-middle and resampling, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarifflow.llm import fill_middle, line_dedup, resampling
from tarifflow.llm.tables import join_facts

BLANKS = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def lined(spark, words):
    """``(doc_id, text)``: invented lines, some in many documents, with odd ones."""
    rng = random.Random(11)
    common = [" ".join(rng.choices(words, k=4)) for _ in range(40)] + ["ÄÖÜ éèê 中文字符", "short"]
    texts = []
    for _ in range(300):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(rng.randint(0, 5))]
        lines += rng.choices(common, k=rng.randint(0, 4)) + rng.choices([common[0].upper(), ""], k=1)
        rng.shuffle(lines)
        texts.append("\n".join(rng.choice(["", "\t ", "\r"]) + line + rng.choice(["", " \v"])
                               for line in lines))
    texts += [None, "", "\n\n", "same line twice\nsame line twice", "x" * 50_000, texts[0], "中文字符中文字符中"]
    return list(enumerate(texts, 5))


def plain_line_dedup(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    kept = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        kept[doc_id] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return kept


@pytest.mark.parametrize("often", [1, 50, 2_000])
def test_lines_of_earlier_documents_are_dropped(spark, lined, monkeypatch, often):
    monkeypatch.setattr(line_dedup, "join_facts", partial(join_facts, often=often))
    docs = spark.createDataFrame(lined, "doc_id long, text string").withColumns(
        {"lines": F.lit("clash"), "id": F.lit(1), "row": F.lit(2), "drop": F.lit(3)}).repartition(5)
    found = line_dedup.without_later_lines(docs)
    assert found.columns == ["doc_id", "text", "id", "row", "drop", "lines"]
    rows = found.collect()
    assert len(rows) == len(lined) and {(r.id, r.row, r.drop) for r in rows} == {(1, 2, 3)}
    want = plain_line_dedup(lined)
    assert {r.doc_id: (*r.lines, r.text) for r in rows} == want
    assert sum(n for _, n, _ in want.values()) > 300


def test_a_full_filter_changes_nothing(spark, lined, monkeypatch):
    monkeypatch.setattr(line_dedup, "SEGMENT", 16)
    monkeypatch.setattr(line_dedup, "SEGMENTS", 1)
    found = line_dedup.without_later_lines(spark.createDataFrame(lined, "doc_id long, text string"))
    assert {r.doc_id: (*r.lines, r.text) for r in found.collect()} == plain_line_dedup(lined)


def test_only_repeated_lines_are_suspected(spark):
    rows = [(i, f"a line of its own, number {i}") for i in range(5_000)]
    rows += [(i, "a line that two documents have") for i in (1, 2)]
    found = line_dedup.line_addresses(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    again = line_dedup.seen_twice(found, line_dedup.SEGMENT)
    suspects = line_dedup.suspected(found, again).collect()
    shared = line_dedup.address(b"a line that two documents have")
    assert sum(r.line == shared for r in suspects) == 2 and len(suspects) < 1_000


def test_lines_of_odd_rows(spark):
    text = "a line that is repeated\nanother"
    rows = [(None, text), (3, text), (3, text), (7, text), (None, None)]
    found = line_dedup.without_later_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        [(None, text), (3, text), (3, text), (7, "another"), (None, "")], key=str)
    none = line_dedup.without_later_lines(spark.createDataFrame([], "doc_id long, text string"))
    assert none.collect() == []


TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_middle(doc_id, text, units):
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["word", "char"])
def test_middles_move_and_come_back(spark, texts, no_documents, unit):
    odd = ["a <P> b", "a<", "> b", "<P", " lead", "trail \n", "中 😀é\tß", "😀" * 50, *texts]
    rows = list(enumerate(odd * 3))
    found = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", fill_middle.with_middle_last(F.col("text"), F.col("doc_id"), unit).alias("m"))
    found = found.withColumn("back", fill_middle.restored(F.col("m.output"), F.col("m.form")))
    forms = Counter()
    for row in found.collect():
        text = row.text or ""
        units = TOKEN.findall(text) if unit == "word" else list(text)
        assert tuple(row.m) == plain_middle(row.doc_id, text, units)
        assert row.back == text
        forms[row.m.form] += 1
    assert min(forms["psm"], forms["spm"], forms["plain"]) > 5
    assert no_documents.select(fill_middle.with_middle_last(F.col("text"), F.col("node"))).collect() == []


def test_byte_index():
    text = "aé中😀b" * 3 + "é"
    index = fill_middle.ByteIndex(np.frombuffer(text.encode(), np.uint8))
    places = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == places
    assert index.to_chars(np.array(places)).tolist() == list(range(len(text) + 1))


def plain_resampling(rows, target, percent=10, least=20):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def bucket(word):
        return zlib.crc32(word.encode()) % 10_000
    corpus = Counter(bucket(w) for _, text in rows for w in features(text))
    wanted = Counter(bucket(w) for text in target for w in features(text))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    found = {}
    for doc_id, text in rows:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
                     for b in map(bucket, features(text)))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc_id] = [len(features(text)), weight, score, None]
    eligible = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(eligible[:percent * len(eligible) // 100], 1):
        found[i][3] = rank
    return {i: tuple(v) for i, v in found.items()}


def test_resampling_draws_the_likest(spark, documents, texts, words):
    target = [" ".join(words[:60]), None, "", "É 1x"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resampled(documents, table, percent=30).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == \
        plain_resampling(list(enumerate(texts)), target, 30)
    assert len(found) == len(texts)


def test_resampling_without_enough_documents(spark, documents, no_documents):
    few = resampling.resampled(documents.limit(3), no_documents).collect()
    assert len(few) == 3 and {r["rank"] for r in few} == {None}
    assert resampling.resampled(no_documents, documents).collect() == []


def test_repeated_rows_take_a_rank_each(spark):
    rows = [(i, "w " * 20) for i in [None, None, 1, 1, 1, 1, 2, 3, 4, 5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (10, 30, 50, 100):
        ranks = [r["rank"] for r in resampling.resampled(docs, docs, percent).collect()]
        assert sorted(r for r in ranks if r) == list(range(1, percent // 10 + 1)) and len(ranks) == 10


def test_brackets_hold_the_cutoff(spark):
    scores = spark.range(20_000).select(F.floor(F.pow(F.col("id") % 997, 1.5)).alias("score")).cache()
    ordered = sorted((r.score for r in scores.collect()), reverse=True)
    for wanted in (1, 2_000, 19_999, 20_000):
        low, high, above = resampling.bracket(scores, wanted, 20_000)
        assert low <= ordered[wanted - 1] <= high and above == sum(s > high for s in ordered)


def test_runs_of_words():
    n, buckets = resampling.Buckets(1 << 30, 2).of("A b, c")
    assert (n, buckets.tolist()) == (3, [zlib.crc32(f) % (1 << 30) for f in (b"a", b"b", b"c", b"a b", b"b c")])
