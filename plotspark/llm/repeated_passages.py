"""Remove passages that occur more than once anywhere in the corpus, exactly and by bytes.

Every position of every text starts a string of ``threshold`` bytes, and all
bytes of strings that also start elsewhere go.  Strings are compared by 64-bit
fingerprints, which come straight from prefix sums over the text, so that tasks
agree on them without numbering or sorting all strings.

To keep the tables far smaller than the text, neighbouring positions are judged
together as long as they share their fate:

1. The string at a position is represented by the lowest-hashed ``GRAM`` bytes
   in it, its anchor.  Equal strings have the same anchor at the same place, and
   about eighty positions in a row share one.  Such a run drops out if no other
   run has an equal anchor, and goes as a whole if all runs with that anchor
   also agree in all bytes that their strings cover.
2. Other runs are cut into blocks of 16 positions, which are ranked by the bytes
   that all of their strings share, and decided in the same way.
3. What is still undecided is ranked position by position, by the whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table, stored
from plotspark.session import ensure_importable

THRESHOLD = 200
GRAM = 32
BLOCKS = (16, 1)

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 18
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
_LENGTH = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    found = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps))
    return found[0], found[1]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random odd number per byte value."""
    return np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Ranks:
    """Fingerprints of any substring of a text, in constant time each."""

    def __init__(self, text: bytes):
        self.size = len(text)
        up, self.down = _powers(max(1 << 17, 1 << self.size.bit_length()))
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_letters()[np.frombuffer(text, np.uint8)] * up[:self.size], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64) * _LENGTH
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return x ^ (x >> np.uint64(29))


def anchor_runs(text: bytes, threshold: int = THRESHOLD) -> tuple[np.ndarray, ...]:
    """First and last position, anchor, and ranks of anchor and covered bytes of each run."""
    count = len(text) - threshold + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    ranks, width = Ranks(text), threshold - GRAM + 1
    at = np.arange(len(text) - GRAM + 1)
    grams = ranks.of(at, at + GRAM)
    anchors = np.empty(count, np.int64)
    step = (1 << _PLACE_BITS) - width
    for first in range(0, count, step):
        positions = min(step, count - first)
        part = grams[first:first + positions + width - 1]
        # The lowest of each window: of the rest of one block and the beginning of the next.
        keyed = np.full(-(-len(part) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
        keyed[:len(part)] = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        keyed = keyed.reshape(-1, width)
        begun = np.minimum.accumulate(keyed, 1).ravel()
        rest = np.minimum.accumulate(keyed[:, ::-1], 1)[:, ::-1].ravel()
        lowest = np.minimum(rest[:positions], begun[width - 1:width - 1 + positions])
        anchors[first:first + positions] = first + (lowest & _PLACE).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchors)) + 1
    low, high = np.concatenate([[0], cuts]), np.concatenate([cuts, [count]]) - 1
    return low, high, anchors[low], grams[anchors[low]], ranks.of(low, high + threshold)


def block_ranks(text: bytes, low: np.ndarray, high: np.ndarray, at: np.ndarray, block: int,
                threshold: int = THRESHOLD) -> tuple[np.ndarray, ...]:
    """Cut runs into blocks by distance from the anchor.

    Returns positions and anchor of each block, the rank of the bytes that all
    its strings share, and the rank of all bytes that they cover (0 for blocks
    that a run's end cuts short).
    """
    ranks = Ranks(text)
    first = (at - high) // block
    many = (at - low) // block - first + 1
    run = np.repeat(np.arange(len(low)), many)
    number = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    last_start = at[run] - number * block
    first_start = last_start - block + 1
    shared = ranks.of(last_start, first_start + threshold)
    whole = (first_start >= low[run]) & (last_start <= high[run])
    covered = np.zeros(len(run), np.uint64)
    covered[whole] = ranks.of(first_start[whole], last_start[whole] + threshold)
    return np.maximum(low[run], first_start), np.minimum(high[run], last_start), at[run], shared, covered


RUNS = "document long, low int, high int, at int, rank long, covered long"


def _batch(key: list[int], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)]
    owner = np.repeat(np.array(key, np.int64), [len(p[0]) for p in parts])
    return pa.RecordBatch.from_arrays(
        [pa.array(owner), *[pa.array(c.astype(np.int32)) for c in columns[:3]],
         *[pa.array(c.view(np.int64)) for c in columns[3:]]],
        names=["document", "low", "high", "at", "rank", "covered"])


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64("doc_id", text).alias("document"), text.cast("binary").alias("text"))


def _all_runs(texts: DataFrame, threshold: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("document").to_pylist()
            for at in range(0, len(keys), 500):
                parts = [anchor_runs(t.as_py(), threshold) for t in batch.column("text")[at:at + 500]]
                yield _batch(keys[at:at + 500], parts)

    return texts.select("document", "text").where(F.length("text") >= threshold).mapInArrow(run, RUNS)


def _blocks(texts: DataFrame, runs: DataFrame, block: int, threshold: int) -> DataFrame:
    listed = runs.groupBy("document").agg(F.collect_list(F.struct("low", "high", "at")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*(batch.column(c) for c in ("document", "text", "runs"))):
                fields = found.values.flatten()
                low, high, at = (f.to_numpy(zero_copy_only=False).astype(np.int64) for f in fields)
                yield _batch([key.as_py()], [block_ranks(text.as_py(), low, high, at, block, threshold)])

    return texts.join(listed, "document").select("document", "text", "runs").mapInArrow(run, RUNS)


def _judged(runs: DataFrame) -> DataFrame:
    """Runs whose rank isn't unique; ``same`` if all runs of that rank cover the same bytes.

    The summary per rank is stored, which lets Spark split the join's tasks at
    ranks that very many runs share.
    """
    classes = stored(
        runs.groupBy("rank").agg(F.count("*").alias("n"), F.min("covered").alias("least"), F.max("covered").alias("most"))
        .where("n > 1").select("rank", ((F.col("least") == F.col("most")) & (F.col("least") != 0)).alias("same")),
        "passage-ranks")
    return runs.join(classes, "rank")


def repeated_positions(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``document`` and ranges ``low`` to ``high`` of positions whose string also starts elsewhere."""
    texts = _texts(docs)
    runs = stored(_judged(_all_runs(texts, threshold)), "passage-runs")
    found = [runs.where("same")]
    # Of runs that agree in all bytes, one stands for the others from here on.
    mixed = runs.where("not same")
    distinct = stored(mixed.groupBy("rank", "covered").agg(
        F.count("*").alias("n"), F.min(F.struct("document", "low", "high", "at")).alias("first")), "passage-variants")
    found.append(mixed.join(distinct.where("n > 1").select("rank", "covered"), ["rank", "covered"]))
    undecided = distinct.select("first.*")
    for block in BLOCKS:
        blocks = stored(_blocks(texts, undecided, block, threshold), "passage-blocks")
        judged = stored(_judged(blocks), "passage-judged")
        found.append(judged.where("same"))
        undecided = judged.where("not same")
    result = found[0].select("document", "low", "high")
    for part in found[1:]:
        result = result.unionByName(part.select("document", "low", "high"))
    return result


def removed_ranges(low: np.ndarray, high: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Maximal byte ranges that the strings at the given ranges of positions cover."""
    order = np.argsort(low, kind="stable")
    start, end = low[order], np.maximum.accumulate(high[order] + threshold) if len(low) else high
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])) if len(low) else []
    last = np.concatenate([new[1:] - 1, [len(start) - 1]]) if len(low) else []
    return [(int(start[a]), int(end[b])) for a, b in zip(new, last)]


RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def remove_repeated_passages(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id``, the bytes ``kept``, and ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    All copies of a repeated string go, the first one included.  Matches never
    cross texts; NULL counts as an empty text; a repeated row repeats all of its
    strings; removal may cut a multi-byte character, so the result is binary.
    Other columns are ignored.
    """
    ensure_importable(docs.sparkSession)
    ranges = repeated_positions(docs, threshold).groupBy("document").agg(
        F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, low, high in zip(*(batch.column(c) for c in ("doc_id", "text", "low", "high"))):
                whole, kept, at, gone = text.as_py(), [], 0, []
                if low.is_valid:
                    gone = removed_ranges(*(c.values.to_numpy().astype(np.int64) for c in (low, high)), threshold)
                for start, end in gone:
                    kept.append(whole[at:start])
                    at = end
                rest = b"".join([*kept, whole[at:]])
                rows.append((doc_id.as_py(), rest, len(whole), len(whole) - len(rest), len(gone)))
            if rows:
                types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = _texts(docs).join(ranges, "document", "left")
    return joined.select(F.col("doc_id").cast("long"), "text", "low", "high").mapInArrow(run, RESULT)


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without repeated passages, as sizes and a digest."""
    left = remove_repeated_passages(read_corpus_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
