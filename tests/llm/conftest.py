"""Small documents made up for the tests, with odd rows among them."""

import random

import pytest

SCHEMA = "doc_id long, text string, n_chars int, key string, row int, bucket int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    passage = text(30)
    rows = [(k, text(pick.randint(1, 160))) for k in range(10, 60)]
    rows += [(60 + k, f"{text(20)} {passage} {text(20)}") for k in range(6)]
    long = text(200)
    rows += [(70, long), (71, long), (72, long.replace(" a", " b", 1)), (73, long.upper()), (74, text(9000))]
    return rows + [(80, ""), (81, None), (82, " \n\t "), (83, "one"), (84, "one"), (85, "a b c d"), (86, "a" * 120), (87, "a" * 49)]


@pytest.fixture(scope="session")
def rows():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The made-up texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, len(t or ""), "k", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated(spark, docs):
    """The texts again, with repeated rows and a row without an id."""
    odd = spark.createDataFrame([(None, "no id at all", 12, None, None, None)], SCHEMA)
    return docs.unionByName(docs.where("doc_id in (12, 70, 80)")).unionByName(odd)
