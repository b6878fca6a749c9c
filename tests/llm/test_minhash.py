"""Groups of similar documents against brute force over whole shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from plotspark.llm import minhash


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(rows):
    """Component of every row, comparing each text with every other."""
    texts = list({r.text for r in rows})
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    of = dict(zip(texts, group))
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[of[r.text]] = min(r.doc_id, first.get(of[r.text], r.doc_id))
    return [(r.doc_id, len(shingles(r.text)), first.get(of[r.text]) if shingles(r.text) else r.doc_id) for r in rows]


def check(docs):
    expected = brute_force(docs.select("doc_id", "text").collect())
    found = [tuple(r) for r in minhash.group_similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    return found


def test_groups_equal_brute_force(corpus, no_documents, spark):
    check(corpus)
    odd = spark.createDataFrame([(None, "a b c d e f"), (3, "A B c d e f"), (3, "quite another text altogether"), (4, None),
                                 (None, None), (None, "alone without an id"), (5, "a b"), (6, "a  B"), (7, "b a")],
                                "doc_id long, text string")
    check(odd)
    assert minhash.group_similar_documents(no_documents).count() == 0


def test_near_copies_around_the_threshold(spark, monkeypatch):
    """A large group of copies with a few to many changed words, cut into several blocks at both steps."""
    monkeypatch.setattr(minhash, "TEXTS_AT_ONCE", 50)
    monkeypatch.setattr(minhash, "SHINGLES_AT_ONCE", 9000)
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(160)]
    passage = " ".join(f"p{i}" for i in range(60))
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(rng.randrange(14)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, passage + " " + " ".join(f"y{rng.randrange(10**9)}" for _ in range(100))) for i in range(200)]
    found = check(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert len({component for _, _, component in found}) > 220


def test_search_connects_without_all_pairs():
    asked = []

    def similar(x, others):
        asked.append(len(others))
        return others % 3 == x % 3

    links = minhash.spanning_links(3000, similar)
    assert len(links) == 2997 and sum(asked) < 10 * 3000 ** 2 / 3
    assert all(a % 3 == b % 3 for a, b in links)


def test_groups_run_across_batches():
    rows = pa.table({"k": [1, 1, 1, 2, 3, 3, 3, 3, 4], "v": list(range(9))})
    groups = minhash.sorted_groups(iter(rows.to_batches(max_chunksize=2)), 1)
    assert [g["v"].to_pylist() for g in groups] == [[0, 1, 2], [3], [4, 5, 6, 7], [8]]


def test_minima_estimate_the_similarity():
    rng, equal = np.random.default_rng(5), []
    for _ in range(200):
        shared, *own = (rng.integers(0, 1 << 63, n, np.uint64) for n in (1000, 250, 250))
        a, b = (minhash.minima(np.r_[shared, part]) for part in own)
        equal.append(np.mean(a == b))
    assert abs(np.mean(equal) - 1000 / 1500) < 0.02
