"""Small document tables, made up for the tests."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, n bigint"


def word_maker():
    rng = random.Random(7)
    return lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="session")
def words():
    """A maker of random words, the same in every run."""
    return word_maker()


@pytest.fixture(scope="session")
def chained_pages():
    """Pages of one template in 40 chains of 4: neighbours in a chain are 0.84 alike, all other pages 0.71."""
    words, pages = word_maker(), []
    template = words(300)
    for _ in range(40):
        parts = [words(30) for _ in range(5)]
        pages += [" ".join(template + parts[k] + parts[k + 1]) for k in range(4)]
    return pages


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text) pairs or longer rows; ``key`` and ``n`` clash with names used inside the operators."""
    def make(rows):
        full = [(*row, *(None, None)[len(row) - 2:]) if len(row) < 4 else row for row in rows]
        return spark.createDataFrame([(*row, "x", 1) for row in full], SCHEMA)
    return make
