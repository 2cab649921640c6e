import random

import pytest


def _prose(seed, words):
    random.seed(seed)
    return " ".join(random.choice("ka lo mi re su ta ve zo".split()) + random.choice("nd st rk lm".split()) + str(random.randint(0, 99))
                    for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Invented documents with nulls, empty and long texts, repeated rows and ids, copies and near-copies.

    The identifiers and secrets in them are made up for the tests.
    """
    a, b, c = _prose(1, 120), _prose(2, 90), _prose(3, 60)
    long = _prose(4, 30_000)
    near = a.split()
    near[60] = "changed"
    return [
        (1, a), (2, a.upper()), (3, " ".join(near)), (4, b), (5, c + " " + b + "\n" + c[::-1]), (6, None), (7, ""), (8, " \t\n"),
        (9, "one two"), (10, "One  two"), (11, long), (11, long), (12, "x" * 50_000), (None, a), (None, None), (13, b), (13, c),
        (14, "mail me@example.org, or 10.0.0.256 and 10.0.0.25. call +1 (555) 010-9999 now"), (15, "4111 1111 1111 1111 \U0001f600 a@b.co"),
        (16, "Password = 'hunter22' token:abc AKIA" + "Z9" * 8 + " " + "0af3" * 7), (17, "a \U0001f600 é ß 中文 don't WE'LL  go\r\n\r\n"),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with extra columns whose names the operations use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", n, "v", n) for n, (i, t) in enumerate(rows)],
        "doc_id long, text string, value string, row long, name string, size long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
