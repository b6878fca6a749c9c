"""Near-duplicate documents: texts whose sets of word shingles largely overlap.

Candidates are found by tensored MinHash banding.  Ordinary banding computes
new minima for every table of lookup keys.  Here there are two collections of
``HASHES`` hashes each, and every pair of one hash from each is the key of a
table: ``HASHES`` squared tables from twice ``HASHES`` hashes.  Two texts are
candidates if they agree in any table.  Rows travel by the first part of the
key, once per hash of the first collection; the second part is compared where
they meet.

Candidates are verified on their whole shingle sets.  Neither step lists all
pairs of a group: a search starts at one text, takes every similar one out of
those not reached yet, and goes on from there.  What it returns is enough to
connect the group, and no text is left out that any other would reach.

At a similarity of exactly 0.8 the keys miss one pair in 100,000, at 0.9 one in
200 million; a missed pair only matters if no other text links the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table, stored
from plotspark.llm.components import connected_components
from plotspark.session import ensure_importable

SHINGLE = 4
PERCENT = 80
# Hashes in a collection, and minima (4 bytes each) in a hash.
HASHES, MINIMA = 12, 2
MULTIPLIERS = np.random.default_rng(1).integers(0, 1 << 63, 2 * HASHES * MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
# Sizes of the blocks that large groups are cut into: texts by their minima, and shingles.
TEXTS_AT_ONCE, SHINGLES_AT_ONCE = 2048, 1 << 18


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the different shingles; a shorter text is one shingle, one without words has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts))), np.uint64))


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set that isn't empty."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096, None] * MULTIPLIERS
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def spanning_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of ``0 .. count - 1`` that similar pairs connect.

    ``similar(x, others)`` says which of ``others`` are similar to ``x``.
    """
    links, left = [], np.arange(count)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = similar(x, left)
            if near.any():
                found = left[near].tolist()
                links += [(x, y) for y in found]
                reached += found
                left = left[~near]
    return links


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """One table for each run of equal values in the first ``keys`` columns, also across batches."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        changes = np.zeros(table.num_rows - 1, bool)
        for column in table.columns[:keys]:
            values = column.to_numpy()
            changes |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, stop in zip(starts, starts[1:]):
            yield table.slice(start, stop - start)
        held = table.slice(starts[-1])
    if held is not None:
        yield held


def sketches(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``set_key`` (NULL without words) and ``minima`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, row_keys, texts = batch.columns
            sizes, keys, least = [], [], []
            for text in texts:
                found = shingle_set(text.as_py(), shingle)
                sizes.append(len(found))
                keys.append(set_key(found) if len(found) else None)
                least.append(minima(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [ids, row_keys, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(least, pa.binary())],
                names=["doc_id", "row_key", "n_shingles", "set_key", "minima"])

    return docs.mapInArrow(run, "doc_id long, row_key long, n_shingles long, set_key binary, minima binary")


def in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """``rows`` repeated so that any two of a group meet in some pair of its ``blocks``, sorted by ``group``, ``low``, ``high``."""
    own = F.pmod(F.xxhash64("set_key"), F.col(blocks))
    others = F.when(F.col(blocks) == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda b: b != own))
    met = rows.withColumn("other", F.explode(others))
    return (met.select(group, F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"),
                       *[c for c in rows.columns if c not in (group, blocks)])
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def candidate_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``a`` and ``b``, keys of sets that agree in a table and in most of the minima that similar sets share.

    They connect all candidates of a group without listing every pair.
    """
    width = 4 * MINIMA
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("minima", 1 + i * width, width)) for i in range(HASHES)])
    placed = sets.select("set_key", F.explode(keys).alias("key"))
    met = (placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
           .select("key", F.ceil(F.col("n") / TEXTS_AT_ONCE).alias("blocks")))
    rows = placed.join(met, "key").join(sets.select("set_key", "n_shingles", "minima"), "set_key")
    # Five eighths of the average: for a similarity of 0.8 that is five standard errors below it.
    least_equal = round(len(MULTIPLIERS) * percent / 160)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, 3):
            names = group["set_key"].to_pylist()
            sizes = group["n_shingles"].to_numpy()
            values = np.frombuffer(b"".join(group["minima"].to_pylist()), "<u4").reshape(len(names), -1)
            second = values[:, HASHES * MINIMA:].reshape(len(names), HASHES, MINIMA)

            def similar(x: int, others: np.ndarray) -> np.ndarray:
                near = (second[others] == second[x]).all(2).any(1)
                near &= 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
                near[near] = (values[others[near]] == values[x]).sum(1) >= least_equal
                return near

            for x, y in spanning_links(len(names), similar):
                a.append(names[x])
                b.append(names[y])
            if len(a) >= 10000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    return in_blocks(rows, "key", "blocks").mapInArrow(run, "a binary, b binary").distinct()


def verified_links(members: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``a`` and ``b``, keys of sets that are similar, enough of them to connect all that are.

    ``members`` has ``family`` (only texts of one family are compared),
    ``set_key``, ``n_shingles`` and ``text``.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / SHINGLES_AT_ONCE).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            sets = {}
            for name, text in zip(group["set_key"], group["text"]):
                found = shingle_set(text.as_py(), shingle)
                # Another text may share the id by which this one was looked up.
                if len(found) and set_key(found) == name.as_py():
                    sets[name.as_py()] = found
            if len(sets) < 2:
                continue
            names, lengths = list(sets), np.array([len(s) for s in sets.values()])
            starts = np.r_[0, lengths.cumsum()]
            every, numbers = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
            inside = np.zeros(len(every), np.uint8)

            def similar(x: int, others: np.ndarray) -> np.ndarray:
                mine = numbers[starts[x]:starts[x + 1]]
                inside[mine] = 1
                shared = np.add.reduceat(inside[numbers], starts[:-1], dtype=np.int64)[others]
                inside[mine] = 0
                return 100 * shared >= percent * (lengths[x] + lengths[others] - shared)

            links = spanning_links(len(names), similar)
            yield pa.RecordBatch.from_arrays([pa.array([names[link[end]] for link in links], pa.binary()) for end in (0, 1)],
                                             names=["a", "b"])

    return in_blocks(members.join(sizes, "family"), "family", "blocks").mapInArrow(run, "a binary, b binary")


def group_similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among all documents linked directly or in steps.

    Two documents are linked if ``100 * shared >= percent * all`` holds for the
    different shingles that they share and have between them.  Texts with equal
    sets are compared once, however many there are.  NULL, empty and blank texts
    have no shingles and link with nothing.  Rows without an id take part, but
    never name a group unless all of it lacks ids.  Repeated rows get equal
    results; other columns are ignored.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"),
                       "text")
    found = stored(sketches(docs, shingle), "shingle-sketches")
    sets = stored(found.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("minima").alias("minima")), "shingle-sets")
    families = connected_components(stored(candidate_links(sets, percent), "candidate-links"))
    members = (families.select(F.col("node").alias("set_key"), F.xxhash64("root").alias("family"))
               .join(sets.select("set_key", "row_key", "n_shingles"), "set_key"))
    # Only texts that have candidates are fetched again.
    members = members.join(docs.select("row_key", "text"), "row_key").drop("row_key")
    roots = connected_components(stored(verified_links(members, shingle, percent), "similar-links"))
    named = sets.select("set_key", "first").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "first", F.coalesce("root", "set_key").alias("root"))
    components = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "set_key", "component_id")
    return found.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Size of the shingle set and near-duplicate group of every document, and whether it stays when one of each does."""
    groups = group_similar_documents(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
