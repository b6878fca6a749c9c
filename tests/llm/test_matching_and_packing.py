"""Near duplicates, repeated passages, vector search and packing against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from plotspark.llm import packing, repeated_passages, simhash, vector_search
from plotspark.llm.components import connected_components


def test_lookup_keys_meet_within_three_bits():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 2000, np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 4, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    several, one = (set(zip(*(x.tolist() for x in simhash.lookup_keys(p, many)))) for p, many in ((a, True), (b, False)))
    assert {owner for owner, _ in several & one} == set(range(len(a)))


def test_groups(corpus, no_documents):
    rows = simhash.group_near_duplicates(corpus).collect()
    prints = np.array([r["print"] for r in rows], np.int64).view(np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    first = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in group}
    assert [r.component_id for r in rows] == [first[g] for g in group]
    assert simhash.keep_one_of_each(no_documents).count() == 0


def test_one_row_of_each_group_stays(corpus, spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(80)) for letter in "abc")
    # Ids that repeat with another text, rows without an id, and a row that comes three times.
    rows = [(5, a), (5, b), (9, a), (9, b), (None, c), (None, c), (7, b), (5, a), (5, a), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(5, a), (5, b), (None, c), (3, "")], key=str)
    groups = {r.component_id for r in simhash.group_near_duplicates(corpus).collect()}
    found = simhash.keep_one_of_each(corpus)
    assert found.columns == corpus.columns
    assert sorted(r.doc_id for r in found.collect()) == sorted(groups)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 300) if i % 100 != 99] + [(500, 400)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    sizes = Counter(found.values())
    assert sorted(sizes.values()) == [2, 100, 100, 100]
    assert all(found[a] == found[b] for a, b in links)


def test_repeated_passages(corpus, no_documents):
    texts = [(r.doc_id, (r.text or "").encode()) for r in corpus.collect()]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id, kept, len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())] += 1
    found = repeated_passages.remove_repeated_passages(corpus).collect()
    assert Counter((r.doc_id, bytes(r.kept), *r[2:]) for r in found) == expected
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0


def test_vector_search(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 0.1]) for _ in range(6)], 0) for i in range(300)]
    odd = [(1000, None, 0), (1001, [0.1, None], 0), (1002, [float("nan")] * 6, 0), (1003, [float("inf")] * 6, 0)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    whole = {r.vec_id: np.array(r.weights) for r in vectors.collect()}
    assert set(whole) == set(range(300))
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.search(vectors.where("vec_id % 50 = 0"), vectors).collect()} == expected
    assert vector_search.search(vectors.limit(0), vectors).count() == 0


def test_plans_hold_every_piece():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([10, 30, 100])
        counts = {s: rng.randint(1, 9) for s in range(1, capacity + 1) if rng.random() < 0.5}
        planned = Counter()
        for many, held in packing.plan_sequences(counts, capacity):
            assert sum(held) <= capacity
            planned.update({s: many * n for s, n in Counter(held).items()})
        assert planned == Counter(counts)


def test_packed_documents_decode_in_place(corpus, no_documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(corpus, capacity=256).collect()
    expected = Counter()
    for r in corpus.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        expected.update((r.doc_id, i // 256, tuple(ids[i:i + 256])) for i in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.piece, tuple(r.ids)) for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(no_documents).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tables_tiny):
    docs = spark.read.parquet(os.path.join(tables_tiny, "documents.parquet"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables_tiny)
        assert after.columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, tables_tiny).select("doc_id").distinct().count() < before
