"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river and a stone of cold light that moves over old towns with slow grey carts for salt wine wool".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ",", "."]) for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Missing, empty, blank, very short, repeated, near-equal and very long texts."""
    rng = random.Random(seed)
    base = sentence(rng, 120)
    near = [" ".join("changed" if i == k else w for i, w in enumerate(base.split())) for k in (3, 50, 90)]
    long = "\n".join(sentence(rng, 60) for _ in range(900))
    return [
        None, "", " \t\n\x0b\f\r ", "one", "one two three four", "ONE two  three\nfour", base, base, base.upper(), *near,
        " ".join(base.split()[:95]), "same line here\n" * 9 + "end", "# * $ % & | < >" * 5, "naïve Größe señor \u3000 wide", long,
        "\n".join(near), long + " tail", *[sentence(rng, rng.randint(5, 80)) for _ in range(30)],
    ]


def documents(spark, texts: list[str | None] | None = None):
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, ["en", "de", None][i % 3], ["web", "books", "web", None][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
