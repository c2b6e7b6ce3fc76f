"""Small tables with the rows that corpora really hold: nulls, blanks, copies, very long texts."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, copies string, toxicity string, template string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


def texts() -> list[str | None]:
    base = prose(1, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    boilerplate = "all rights reserved by the owners of this site since 1999"
    return [
        base, base, " ".join(edited), base.upper(), None, "", "   ", "\n", "one", "two words", "one two three", "a b c d",
        f"{prose(2, 60)}\n{boilerplate}\n{prose(3, 60)}", f"{prose(4, 60)}\n{boilerplate.replace('1999', '2004')}", f"{prose(5, 70)}\n{boilerplate}",
        prose(6, 30_000), "語 " * 80, "x" * 5000, "tab\tand no-break  space \r\n end ", "é́ \U0001f600 <|endoftext|> ▁x",
        "same line\nsame line\nother\n\n\n", "spam " * 90,
    ]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    found = [(10 * k + 3, t, "en", [None, "b", "a", "c"][k % 4], len(t or ""), "x", "y", "z", "w") for k, t in enumerate(texts())]
    return [*found, found[0]]  # a row that was delivered twice


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
