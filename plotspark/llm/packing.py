"""Pack tokenised documents into fixed-length training sequences with little waste.

Only the lengths of the pieces matter for packing, and there are at most
``capacity`` different ones.  So the packing is planned on a histogram of
lengths, whatever the size of the corpus: pieces over a third of the capacity
fit at most twice into a sequence and are matched greedily, each with the
longest partner that still fits; smaller pieces then go, longest first, into the
smallest gap that holds them.  Equal sequences are planned as one pattern with a
count.  Afterwards every piece takes the place that its rank among the pieces
of its length stands for.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table, stored
from plotspark.session import ensure_importable

CAPACITY = 2048
SEPARATOR_ID = 0
# Pieces of one length that a task puts in order, about 80 MB if they carry their ids.
PIECES_AT_ONCE = 10_000


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(number of equal sequences, lengths in each)`` for ``{length: pieces}``."""
    left = {size: n for size, n in counts.items() if n > 0}
    open_by_gap: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large.pop()
        while left.get(size):
            at = bisect.bisect_right(large, capacity - size) - 1
            partner = size if 2 * size <= capacity and left[size] > 1 else large[at] if at >= 0 else None
            if partner is None:
                open_by_gap[capacity - size].append((left.pop(size), [size]))
            elif partner == size:
                open_by_gap[capacity - 2 * size].append((left[size] // 2, [size, size]))
                left[size] %= 2
            else:
                n = min(left[size], left[partner])
                open_by_gap[capacity - size - partner].append((n, [size, partner]))
                left[size] -= n
                left[partner] -= n
                if not left[partner]:
                    large.remove(partner)
    gaps = sorted(open_by_gap)
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        n = left[size]
        while n:
            at = bisect.bisect_left(gaps, size)
            if at == len(gaps):
                fit = capacity // size
                whole, rest = divmod(n, fit)
                fresh = [(whole, [size] * fit)] if whole else []
                fresh += [(1, [size] * rest)] if rest else []
                n = 0
            else:
                gap = gaps[at]
                many, held = open_by_gap[gap].pop()
                fit = gap // size
                whole, rest = divmod(n, fit)
                if whole >= many:
                    fresh, n = [(many, held + [size] * fit)], n - many * fit
                else:
                    fresh = [(whole, held + [size] * fit)] if whole else []
                    fresh += [(1, held + [size] * rest)] if rest else []
                    untouched = many - whole - (1 if rest else 0)
                    if untouched:
                        open_by_gap[gap].append((untouched, held))
                    n = 0
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                    gaps.pop(at)
            for many, held in fresh:
                gap = capacity - sum(held)
                if not open_by_gap.get(gap):
                    bisect.insort(gaps, gap)
                open_by_gap[gap].append((many, held))
    return [pattern for gap in gaps for pattern in open_by_gap[gap]]


def _places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Per run of equal places: length, first and last rank, first sequence, places per sequence, offset."""
    used: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for many, held in patterns:
        offset = 0
        for size in dict.fromkeys(held):
            each = held.count(size)
            rows.append((size, used[size], used[size] + many * each, first, each, offset))
            used[size] += many * each
            offset += size * each
        first += many
    return rows


# Byte-level vocabularies spell a byte that isn't printable as the next letter from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Token ids of white-space separated chunks as packed bytes, worked out once per chunk.

    The tokenizer drops white space and never joins text across it, so the ids
    of a text are those of its chunks in a row.  For plain Latin words, which
    are most chunks, case and a final point or comma are taken off first, so
    that fewer different strings need the tokenizer.
    """

    LIMIT = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.lower: dict[str, bytes] = {}

    def _encode(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def _known(self, word: str) -> bytes:
        """Ids of a lower-case word or a single mark, straight from the vocabulary's merges."""
        ids = self.lower.get(word)
        if ids is None:
            spelled = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
            if len(self.lower) < self.LIMIT:
                self.lower[word] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        word, tail = (chunk[:-1], chunk[-1]) if chunk[-1:] in (".", ",") else (chunk, "")
        if word.isalpha() and max(word) < "\u0130":
            ids = self._known(word.lower()) + (self._known(tail) if tail else b"")
        else:
            ids = self._encode(chunk)
        if len(self) < self.LIMIT:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache per Python worker, kept between its tasks."""
    return WordIds(path)


PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long"


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                    with_ids: bool = False) -> DataFrame:
    """Token ids of each text and a closing separator, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, on
    request, ``ids``.
    """
    ensure_importable(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        end = np.array([SEPARATOR_ID], "<u4")
        for batch in batches:
            rows: list[tuple] = []
            ids: list[np.ndarray] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.concatenate([words.of(text.as_py() or ""), end])
                for i, start in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[start:start + capacity]
                    rows.append((doc_id, i, start, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(part)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))] if rows else []
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if rows and with_ids:
                ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)))
                names.append("ids")
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECE + (", ids array<int>" if with_ids else ""))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Ranks within a length are counted per salt.  A length has as many salts as
    it takes to leave ``PIECES_AT_ONCE`` pieces to a task, however many share it.
    ``pieces`` is read several times and has to be stored.
    """
    spark = pieces.sparkSession
    # At most one row per length.
    salts = pieces.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / PIECES_AT_ONCE).alias("salts"))
    salted = pieces.join(F.broadcast(salts), "length").select(
        *pieces.columns, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("salts")).cast("int").alias("salt"))
    cells = sorted((r["length"], r["salt"], r["count"]) for r in salted.groupBy("length", "salt").count().collect())
    totals: dict[int, int] = defaultdict(int)
    before = []
    for size, salt, n in cells:
        before.append((size, salt, totals[size]))
        totals[size] += n
    places = _places(plan_sequences(totals, capacity))
    starts = spark.createDataFrame(before, "length int, salt int, before long")
    # One row per length with its runs in rank order: a piece looks its run up by rank.
    runs: dict[int, list] = defaultdict(list)
    for size, low, high, first, each, offset in sorted(places):
        runs[size].append((low, high, first, each, offset))
    run_table = spark.createDataFrame(
        [(size, *r) for size, found in runs.items() for r in found],
        "length int, low long, high long, first long, each int, at int")
    in_salt = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("rank", F.row_number().over(in_salt) - 1)
              .join(F.broadcast(starts), ["length", "salt"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "salt"))
    within = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(run_table), "length")
            .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .withColumn("sequence_id", F.col("first") + F.floor(within / F.col("each")))
            .withColumn("offset", (F.col("at") + within % F.col("each") * F.col("length")).cast("long"))
            .select(*pieces.columns, "sequence_id", "offset"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its ids and its place.

    NULL and empty texts are a lone separator; longer documents than
    ``capacity`` are cut, others stay whole; repeated rows are packed like any
    other; an empty table gives an empty result; other columns are ignored.
    """
    pieces = tokenize_pieces(docs, tokenizer_path or default_tokenizer(), capacity, with_ids)
    return pack_pieces(stored(pieces, "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its token ids."""
    packed = pack_documents(read_corpus_table(spark, tables, "documents"), with_ids=False)
    return packed.withColumn("length", F.col("length").cast("long"))
