"""Rows for the tests of the training-data operators. All texts are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string"


@pytest.fixture(scope="session")
def words() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(900)]


@pytest.fixture(scope="session")
def texts(words) -> list[str | None]:
    """Copies, near copies, blank, null, very long and odd texts."""
    rng = random.Random(7)
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    base = rng.choices(words, k=150)
    near = []
    for i in range(30):
        changed = list(base)
        for at in rng.sample(range(150), i % 6):
            changed[at] = rng.choice(words)
        near.append(" ".join(changed))
    odd = [None, None, "", " \n ", "one", "ONE", "a b", "a\tb\n\nc  d", "x" * 30_000,
           " ".join(rng.choices(words, k=20_000)), "é ß 中文 \x00 end", "<|endoftext|> don't"]
    return prose + near + near[:5] * 3 + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    """``node`` is a column that some operators also use inside."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "b"][i % 4], None, "kept")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
