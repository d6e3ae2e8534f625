"""Trained operators by what they get right, mixing and search by exact rules."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarifflow.llm import licences, mixing, neighbours, toxicity, url_filter
from tarifflow.llm.tables import sample_by_hash


def test_url_rules_and_classifier(spark):
    rows = [(1, "http://a.example.org/en/12", "example.org/en/1", "block"),
            (2, "HTTPS://WWW.Example.ORG/fr/1?x=/es/", "org/", "allow"),
            (3, "https://casino-bonus.example.net/en/5", None, "block"),
            (4, "https://city-library.example.net/en/5", None, "allow"),
            (5, "https://badexample.com/de/1", "com/de/", "block"),
            (6, None, None, "allow"), (7, "no address", None, "allow"), (8, "", None, "allow"),
            (9, "x://" + "long-" * 5_000 + ".net/", None, "allow")]
    urls = spark.createDataFrame([r[:2] for r in rows], "id long, url string").selectExpr(
        "*", "'clash' AS verdict", "1.0D AS label")
    model = url_filter.train(url_filter.labelled_urls(spark))
    found = url_filter.judge(urls, model).orderBy("id").collect()
    assert [(r.id, r.url, r.rule, r.verdict) for r in found] == rows
    assert (found[1].host, found[1].path) == ("www.example.org", "/fr/1")
    assert url_filter.judge(urls.limit(0), model).count() == 0


def test_licence_notices(spark):
    ordinary = ["The weather is fine today.", "Trains run late under the bridge."]
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT License."), (2, "All rights reserved."), (3, None),
        (4, "This program is licensed under the GNU General Public License, version 2."), (5, "")],
        "doc_id long, text string")
    found = licences.notices(docs, licences.train(spark, ordinary)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(1, 1, "MIT"), (4, 0, "GPL")]
    assert found[0].confirmed


def test_wrapped_licence_notices(spark):
    mit = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software and associated documentation files (the "Software"),
# to deal in the Software without restriction, including without limitation"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    gpl = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or"""
    both = "Released under the MIT License.\nReleased under the BSD License."
    docs = spark.createDataFrame(
        [(i, f"A first line.\n\n{t}\n\nint main") for i, t in enumerate([mit, bsd, gpl, both])],
        "doc_id long, text string")
    model = licences.train(spark, ["The weather is fine today.", "Trains run late under the bridge."])
    found = licences.notices(docs, model).orderBy("doc_id", "paragraph").collect()
    assert [(r.doc_id, r.paragraph, r.family, r.confirmed) for r in found] == [
        (0, 2, "MIT", True), (1, 2, "BSD", True), (2, 2, "GPL", True),
        (3, 2, "MIT", True), (3, 3, "BSD", True)]


def test_notices_with_few_words_a_line(spark):
    mit = licences.NOTICES["MIT"][2].split()
    ordinary = ["The weather is fine today.", "Trains run late under the bridge."]
    model = licences.train(spark, ordinary)
    texts = ["\n".join(mit), "\n".join(" ".join(mit[i:i + 2]) for i in range(0, len(mit), 2)),
             "\n".join([*mit, *"the weather of the day is fine and trains run late".split() * 40])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.notices(docs, model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.paragraph, r.family, r.confirmed) for r in found] == [
        (i, 0, "MIT", True) for i in range(3)]


def test_samples_have_the_least_hashes(spark):
    rows = spark.range(40_000).withColumnRenamed("id", "key")
    least = rows.orderBy(F.xxhash64(F.lit(3), "key"), "key").limit(500).collect()
    assert sample_by_hash(rows, 40_000, 500, "key", 3).collect() == least
    assert sample_by_hash(rows.limit(7), 7, 500, "key").count() == 7
    assert sample_by_hash(rows.limit(0), 0, 500, "key").count() == 0


def test_a_notice_among_ordinary_paragraphs_hides_no_others(spark):
    notice = "Released under CC BY 4.0."
    ordinary = ["The weather is fine today.", notice, "Trains run late under the bridge."]
    model = licences.train(spark, ordinary)
    assert model.judge(notice)[0] == "CC"
    assert model.judge("Released under the MIT License.")[0] == "MIT"


def test_toxicity_on_held_out_rows(spark, words):
    rng = random.Random(3)
    rows = []
    for i in range(900):  # made-up texts; every fourth insults its reader
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[rng.randrange(40):0] = ["you", rng.choice(["idiot", "st*pid", "zzkrumpel"])]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    rows += [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.scored(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95
    unlabelled = toxicity.scored(table.drop("toxic"), table.select("doc_id", "toxic").limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_targets_stop_at_twice_the_size(spark):
    def targets(**sizes):
        sized = spark.createDataFrame([(None if s == "none" else s, n) for s, n in sizes.items()],
                                      "source string, size long")
        return [r.target for r in mixing.source_targets(sized).orderBy(
            F.col("source").asc_nulls_last()).collect()]

    assert targets(none=100, a=10, b=100) == pytest.approx([20, 295 / 3, 590 / 3])
    assert targets(a=0, b=10) == [0, 15]


def test_mix_reaches_targets(spark, documents, no_documents):
    sized = mixing.sized_documents(documents)
    targets = mixing.source_targets(sized)
    rows = mixing.taken_words(sized, targets).collect()
    again = mixing.taken_words(sized.repartition(5), targets).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    assert len(rows) == documents.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for target in targets.collect():
        taken = sum(r.taken for r in rows if r.source == target.source)
        assert abs(taken - target.target) <= 3 * mixing.SLOT_WORDS
    assert mixing.source_targets(mixing.sized_documents(no_documents)).collect() == []


@pytest.mark.parametrize("large", [mixing.LARGE, 2])
def test_small_sources_reach_their_targets(spark, monkeypatch, large):
    monkeypatch.setattr(mixing, "LARGE", large)
    rows = [(i, "large", 1_000) for i in range(300)]
    rows += [(1_000 + i, f"small {i // 2}", 20 + i % 90) for i in range(1_200)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for part in (sized, sized.where("doc_id = 1007")):
        targets = mixing.source_targets(part)
        taken = {r.source: r.taken for r in mixing.taken_words(part, targets)
                 .groupBy("source").agg({"taken": "sum"}).toDF("source", "taken").collect()}
        assert all(abs(taken[t.source] - t.target) <= 1 for t in targets.collect())


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 8)).round(1)]
    vectors[20:40] = [vectors[0]] * 20
    odd = [None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)],
                                  "id long, vector array<double>")
    usable = neighbours.usable(table, "id", "vector")
    found = neighbours.nearest(usable.where("id % 50 = 0"), usable, share=1.0).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    for query in range(0, 300, 50):
        score = (unit @ unit[query]).round(12)
        score[query] = -9
        best = np.lexsort((np.arange(300), -score))[:5].tolist()
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert neighbours.nearest(usable.limit(0), usable.limit(0)).collect() == []


def test_few_leaves_hold_most_neighbours(spark, monkeypatch):
    """Parts of 200 vectors, and queries that come in many batches."""
    monkeypatch.setattr(neighbours, "ROWS", 200)
    monkeypatch.setattr(neighbours, "LEAF", 32)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 16)), 30, axis=0) + rng.normal(size=(3_000, 16)) / 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "id long, vector array<double>")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    found = neighbours.nearest(table.where("id % 20 = 0"), table).collect()
    spark.conf.set(batch, before)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = unit[::20] @ unit.T
    best[np.arange(150), np.arange(0, 3_000, 20)] = -9
    expected = {(20 * q, int(v)) for q, row in enumerate(best) for v in np.argsort(-row)[:5]}
    assert len(found) == 750 == len({(r.query_id, r["rank"]) for r in found})
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 for r in found)
    assert len(expected & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(expected)
