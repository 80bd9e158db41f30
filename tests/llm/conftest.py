"""Small document tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, size int"


@pytest.fixture(scope="session")
def prose():
    """``prose(n, seed)``: n invented words."""
    def write(count: int, seed: int) -> str:
        pick = random.Random(seed)
        syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "or", "ni", "dep"]
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(count))
    return write


@pytest.fixture()
def documents(spark):
    """A table from (id, text, source) rows, with extra columns that clash with inner names."""
    def make(rows):
        return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return make
