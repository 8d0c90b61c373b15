"""Small documents that the tests of the text operators share; all texts are made up."""

from __future__ import annotations

import random

import pytest


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, lang, source) with copies, near copies, shared passages and odd rows."""
    shared, base = sentence(1, 70), sentence(2, 300)
    edited = base.split(" ")
    edited[20] = edited[200] = "edited"
    texts = [
        base, base, " ".join(edited), base.upper(), f"{sentence(3, 40)}\n{shared} {sentence(4, 5)}", f"{sentence(5, 9)} {shared}", shared, sentence(6, 4), sentence(6, 4),
        None, "", " \n\t ", "é ñ\u00a0ü ﬁ 中文", "same line\nsame line\nsame line\n", sentence(7, 20_000), f"{sentence(7, 20_000)} {sentence(8, 50)}", "a b c " * 40,
    ]
    made = [(10 + 3 * i, text, "en", None if i % 5 == 0 else f"s{i % 3}") for i, text in enumerate(texts)]
    return made + [made[4]]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows as a table, with columns whose names the operators use inside."""
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.selectExpr("*", "length(text) AS n_chars", "'x' AS node", "'x' AS key", "'x' AS size", "'x' AS starts", "'x' AS score").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def labels(spark, rows):
    return spark.createDataFrame([(row[0], row[0] % 2, int(row[0] % 4 == 0)) for row in rows[:-1]], "doc_id long, quality int, toxic int")
