from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, _id string, n_lines string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up texts with copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(7)
    base, line, passage = sentence(rng, 90), "A Common Line of text", sentence(rng, 60)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[40], "changed", 1)), (4, None), (5, ""), (6, "one two"), (7, "One  TWO")]
    rows += [(8, f"{line}\nshort\n{sentence(rng, 12)}"), (9, f"\t{line.upper()} \nshort\n"), (10, f"{sentence(rng, 9)} {passage}"), (11, f"é {passage} {sentence(rng, 30)}")]
    rows += [(12, "ü" * 9 + "\n" + "ü" * 9), (13, "ü" * 10), (14, "Ü" * 10 + "\n" + "ü" * 10), (15, f"{passage} {passage}"), (16, "\n\n"), (17, sentence(rng, 4000))]
    return spark.createDataFrame([(i, text, "en", "clashing name") for i, text in rows], SCHEMA)


@pytest.fixture(scope="session")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}
