"""Laws of the extracts and generated-input checks of the operators."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarifflow.functions.columns import text_equals
from tarifflow.operators.joins import latest_per_group

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


TEXT = st.text(alphabet=list("bB1 áÁaA\tã"), max_size=6)


@SETTINGS
@given(stored=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=12), literal=TEXT)
def test_text_comparison_ignores_case_and_trailing_spaces(spark, stored, literal):
    df = spark.createDataFrame([(s,) for s in stored], "s string")
    got = [r[0] for r in df.select(text_equals("s", literal)).collect()]
    want = [None if s is None else s.rstrip(" ").lower() == literal.rstrip(" ").lower()
            for s in stored]
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 4)),
                               st.booleans()), min_size=1, max_size=30))
def test_latest_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, ok boolean")
    got = Counter(tuple(r) for r in latest_per_group(df, ["k"], "t", F.col("ok")).collect())
    best = {}
    for k, t, ok in rows:
        if ok and t is not None:
            best[k] = max(best.get(k, t), t)
    want = Counter((k, t, ok) for k, t, ok in rows if k in best and t == best[k])
    assert got == want
