"""Small document tables with the oddities that real corpora have."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "document string, `key` int, `row` string, counts int, removed int, kind string")


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up rows: NULLs, empty and long texts, repeats, near copies, and columns named like the operators' own."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 160))) for _ in range(40)]
    texts += [texts[0], texts[1] + " tail", texts[2][:300] + "\nshared line\n" + texts[3][:400], None, "", "   \n ",
              "one", "ÀÉ ß 日本 \U0001f642", "x" * 5000, " ".join(texts) * 3, "na " * 300,
              "write to ann.lee@mail.example.org or +1 (555) 010-2345, 4111 1111 1111 1111, 10.0.0.256 and 10.0.0.25"]
    texts += [t + "\nshared line" for t in texts[4:20]]
    rows = [(i, t, "en" if i % 5 else None, f"site{i % 12}" if i % 7 else None, None, "d", 1, "r", 2, 3, "k")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[5]], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
