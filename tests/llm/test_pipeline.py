"""The stages of the corpus pipeline, on made-up documents whose extra columns are
named like those that the operators use inside."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHES = ("kept", "good", "secrets", "times", "_m", "_blob", "blob", "row", "slot", "place", "found",
           "size", "start", "address", "component_id")


@pytest.fixture(scope="module")
def docs(spark, words):
    rng = random.Random(9)
    prose = ("the library opens every day at nine and visitors can borrow books for three weeks or "
             "read the newspapers in the large hall on the first floor of the old building").split()
    texts = [" ".join(rng.sample(prose, len(prose))) for _ in range(60)]
    texts += [texts[0], texts[0] + " again", texts[1] + " password = made-up-99", "short", None, "",
              "%% ## 12 " * 40]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        {c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHES})


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES[:-1]])
def test_stages_keep_all_columns(spark, docs, name):
    found = dict(pipeline.STAGES)[name](spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHES)
    assert dict(pipeline.STAGES)[name](spark, docs.limit(0), "").collect() == []


def test_what_the_stages_do(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}

    def kept(stage):
        return {r.doc_id: r.text for r in stage(spark, docs, "").collect()}

    assert set(kept(pipeline.keep_good_text)) == set(range(63))
    assert set(texts) - set(kept(pipeline.keep_one_of_each_group)) == {60, 61, 62}
    masked = kept(pipeline.mask_secrets)
    assert {i for i in texts if masked[i] != texts[i]} == {62}
    assert masked[62] == texts[1] + " [assign]"


def test_the_mix_is_in_the_order_of_its_slots(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 300).alias("text"),
                                   F.element_at(F.array(*map(F.lit, ["a", "b", None])),
                                                (F.col("id") % 3 + 1).cast("int")).alias("source"))
    mixed = pipeline.mix_sources(spark, docs, "")
    order = [r.source for r in mixed.select("source").collect()]
    half = order[:len(order) // 2]
    for source in ("a", "b", None):
        assert abs(half.count(source) / len(half) - order.count(source) / len(order)) < 0.15
    tokens = pipeline.tokenize(spark, mixed, "")
    assert tokens.columns == ["doc_id", "source", "ids"] and tokens.where("size(ids) = 0").count() == 0
