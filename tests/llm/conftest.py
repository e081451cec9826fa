"""Small made-up documents with odd rows, and ways to compare results."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, start string"


def made_up_rows() -> list[tuple]:
    """Texts of invented words: plain ones, copies, shared passages, one very long, blank, empty and NULL."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    passage = prose(40)
    texts = [prose(rng.randint(5, 90)) + "\n" + prose(rng.randint(5, 60)) for _ in range(30)]
    texts += [texts[0], texts[0], texts[1] + " More.", prose(8) + passage + prose(9), passage + "\n" + prose(30), prose(20) + passage]
    texts += ["ab " * 150, "x" * 5000, prose(8000), "", " \n\t ", None, "é€😀 ▁ñ " * 30, "12 34 %% 56", "a"]
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"src{i % 3}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, (None, "No id here. " * 12, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
