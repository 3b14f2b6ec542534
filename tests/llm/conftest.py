"""Small hand-made tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents: copies, near copies, null, empty and blank texts, repeated rows and ids, one very long text."""
    rng = random.Random(3)
    words = ["the", "of", "and", "river", "stone", "Light", "paper", "garden", "seven", "quiet", "open", "road", "small"]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))

    base = text(80)
    rows = [(i, text(rng.randrange(3, 120)), "en", f"s{i % 3}", None) for i in range(40)]
    rows += [(100, base, "en", "s0", 1), (101, base, None, "s1", 1), (102, base.upper(), "en", None, 1),
             (103, base.rsplit(" ", 2)[0], "en", "s0", 1), (104, base.replace(" ", "\n", 40), "en", "s1", 1)]
    rows += [(200, None, "en", "s0", None), (201, "", "en", "s0", 0), (202, " \t\n ", "en", None, 4), (None, text(30), None, "s2", 1),
             (None, None, None, None, None), (203, "one two", "en", "s2", 7), (204, "One  TWO", "en", "s2", 8)]
    rows += [rows[0], rows[0], (1, text(25), "en", "s1", 3), (300, text(20_000), "en", "s2", 9)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
