"""Small documents with odd rows, made up for the tests."""

import random

import pytest

WORDS = [a + b for a in ("ka", "to", "mi", "re", "su", "lo", "ne", "vi") for b in ("ran", "tel", "mos", "dip", "gul", "fex", "hob", "jas")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=words)) + "."


@pytest.fixture(scope="session")
def odd_documents(spark):
    """(doc_id, text, lang, source, n_chars, and columns named like those that the operators use)."""
    rows = [(k, prose(k, 80), "en", f"s{k % 3}") for k in range(40)]
    rows += [(50, None, None, None), (51, "", "en", "s0"), (52, " \n\t ", "en", None), (53, "one", "en", "s1"), (54, prose(1, 80), "en", "s1"),
             (55, prose(2, 80) + " Mail kim@mail.example.org now", None, "s2"), (56, prose(9, 30_000), "en", "s2"), (56, prose(9, 30_000), "en", "s2"),
             (None, prose(3, 90), "en", "s0")]
    rows = [(*r, None if r[1] is None else len(r[1]), "x", 1, 2, 3, "y") for r in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id int, size int, line int, block string")
