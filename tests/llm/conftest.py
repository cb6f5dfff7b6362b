"""Rows the text operators are tested on, all made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, words string, kept string"


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


def rows_with(texts):
    """Documents with ids in order, and columns whose names operators use inside."""
    return [(i, text, ["en", "de", None][i % 3], ["a", "b", None][i % 3], 1, "x", "y") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty, tiny and long texts, copies, near copies and a repeated row."""
    base, long = prose(1, 300), prose(2, 5000)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, base.upper(), " ".join(near), long, None, "", "a", "123 !!", long + " end", prose(3, 60), "é É ñ"]
    return spark.createDataFrame([*rows_with(texts), rows_with(texts)[0]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
