"""Near-duplicate documents by SimHash fingerprints and Golay-code lookup keys.

Every fingerprint is cut into three segments of at most 23 bits.  The binary
Golay code assigns each 23-bit word to exactly one codeword within three bits,
so the codewords that a word and its one-bit neighbours are assigned to (one or
six of them) serve as its keys: of two words that differ in at most one bit,
the own codeword of one is always among the keys of the other.

If two fingerprints differ in at most three bits, then either

* one segment is equal and another differs in at most one bit, or
* each segment differs in exactly one bit, so that one half of the third is equal,

and lookup keys built from these parts bring the two together.  Candidate pairs
are verified by counting their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table, stored
from plotspark.llm.components import connected_components
from plotspark.session import ensure_importable

MAX_DISTANCE = 3
SHINGLE = 3
SEED = 42

# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR, CHECK_BITS, LENGTH = 0b110001110101, 11, 23


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority vote of the shingles' hashes per bit; 0 for texts without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(SEED)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of the division by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: the error to take off, all changes that lead to a key, and how many there are."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(LENGTH), n)])
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    nearest[_syndrome(errors)] = errors
    flips = np.array([0] + [1 << b for b in range(LENGTH)])
    every = np.arange(1 << CHECK_BITS)
    changes = nearest[every[:, None] ^ _syndrome(flips)[None, :]] ^ flips[None, :]
    found = [list(dict.fromkeys(row)) for row in changes.tolist()]
    most = max(map(len, found))
    table = np.array([row + [row[0]] * (most - len(row)) for row in found])
    return nearest, table, np.array([len(row) for row in found])


def lookup_keys(prints: np.ndarray, several: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(index of the fingerprint, key)`` pairs; ``several`` also takes the neighbours' codewords."""
    nearest, table, count = golay_tables()
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows = np.arange(len(prints))
    codes = []
    for part in parts:
        syndrome = _syndrome(part)
        if several:
            words, n = (part[:, None] ^ table[syndrome]) >> CHECK_BITS, count[syndrome]
        else:
            words, n = ((part ^ nearest[syndrome]) >> CHECK_BITS)[:, None], np.ones(len(part), np.int64)
        codes.append((words, np.arange(words.shape[1])[None, :] < n[:, None]))
    owners, keys = [], []

    def add(kind: int, exact: np.ndarray, words: np.ndarray, valid: np.ndarray) -> None:
        owners.append(np.broadcast_to(rows[:, None], words.shape)[valid])
        keys.append(((kind << 58) | (exact[:, None] << 24) | words)[valid])

    for i in range(3):
        for j in range(3):
            if i != j:
                add(3 * i + j, parts[i], *codes[j])
    (a, a_valid), (b, b_valid) = codes[0], codes[1]
    both = ((a[:, :, None] << 12) | b[:, None, :]).reshape(len(prints), -1)
    valid = (a_valid[:, :, None] & b_valid[:, None, :]).reshape(len(prints), -1)
    add(9, parts[2] & 0x3FF, both, valid)
    add(10, parts[2] >> 10, both, valid)
    return np.concatenate(owners), np.concatenate(keys)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``print`` (64 bits as a signed number) in place of ``text``."""
    ensure_importable(docs.sparkSession)
    others = docs.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(batch.num_columns - 1)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))],
                                             names=[*batch.schema.names[:-1], "print"])

    return docs.select(*others.columns, "text").mapInArrow(run, others.schema.add("print", "long"))


def close_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``print`` that differ in at most ``max_distance`` (up to 3) bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the lookup keys find at most {MAX_DISTANCE} differing bits")

    def keys(several: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False)
                for at in range(0, len(values), 4096):
                    part = values[at:at + 4096]
                    owner, key = lookup_keys(part.view(np.uint64), several)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[owner])], names=["key", "print"])

        return prints.select("print").mapInArrow(run, "key long, print long")

    many, one = keys(True).withColumnRenamed("print", "a"), keys(False).withColumnRenamed("print", "b")
    return (many.join(one, "key").where((F.col("a") < F.col("b"))
                                        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b").distinct())


def link_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``prints`` (one row per ``print``) with ``root``, which fingerprints linked directly or in steps share."""
    links = stored(close_prints(prints, max_distance), "fingerprint-links")
    roots = connected_components(links)
    return prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``text_key`` (a hash) and ``print`` of every row, and the ``root`` of every ``print``."""
    found = stored(fingerprints(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"), shingle),
                   "fingerprints")
    return found, link_prints(found.groupBy("print").agg(F.min("doc_id").alias("first")), max_distance)


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id among all documents linked directly or in steps.

    NULL and empty texts share fingerprint 0, which links like any other.  Rows
    without an id take part, but never name a group unless all of it lacks
    ids.  Repeated rows get equal results; other columns are ignored.
    """
    found, groups = _grouped(docs, shingle, max_distance)
    named = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = groups.select("print", "root").join(named, "root").select("print", "component_id")
    return found.join(by_print, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Exactly one row of every group of near duplicates, with all its columns as they came.

    It is the row with the smallest id; rows without an id come last, and a hash
    of the text decides between rows that share an id.
    """
    found, groups = _grouped(docs, shingle, max_distance)
    # For each different id and text of a group, whether it is the first one.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    rows = found.join(groups.select("print", "root"), "print").groupBy("root", "doc_id", "text_key").agg(
        F.count(F.lit(1)).alias("n"))
    chosen = rows.groupBy("root").agg(F.min(order).alias("chosen")).select(
        F.col("chosen.doc_id").alias("_doc_id"), F.col("chosen.text_key").alias("_text_key"), F.lit(True).alias("first"))
    # Joined by row and not by group, so that a large group is spread over tasks.
    same = rows["doc_id"].eqNullSafe(chosen["_doc_id"]) & (rows["text_key"] == chosen["_text_key"])
    rows = stored(rows.join(chosen, same, "left").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "n", F.coalesce("first", F.lit(False)).alias("first")),
        "group-rows")

    def among(keys: DataFrame) -> Column:
        return F.col("doc_id").cast("long").eqNullSafe(keys["_doc_id"]) & F.xxhash64("text").eqNullSafe(keys["_text_key"])

    extra, repeated = rows.where("NOT first"), rows.where("first AND n > 1")
    kept = docs.join(extra, among(extra), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, among(repeated), "left_semi").withColumn("_text_key", F.xxhash64("text"))
    return kept.join(repeated, among(repeated), "left_anti").unionByName(
        once.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(read_corpus_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
