"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: random prose, copies with and without changes, and odd ones."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    found: dict[int, str | None] = {}
    for i in range(60):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 30))) for _ in range(rng.randint(1, 6))]
        found[i] = "\n".join(lines)
    for i in range(60, 80):
        copied = found[i - 60].split(" ")
        copied[len(copied) // 2] = "changed"
        found[i] = " ".join(copied)
    found[80] = found[3]
    odd = [None, "", " \n\t ", "one", "One", "one two", "a a a a a a a", "x\x0by\x0cz\r\n\n x y z", "\x1fno break\x85here"]
    found |= {90 + i: text for i, text in enumerate(odd)}
    found[120] = " ".join(rng.choices(vocabulary, k=30_000))
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, text, "en" if i % 9 else None, f"s{i % 3}" if i % 10 else None) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
