"""Fill-in-the-middle transformation: texts cut at line ends, so that a model learns to fill gaps.

Where a text's lines end is kept as a compressed set of offsets.  Every 65,536
characters have a container of their own, stored in whichever of three ways is
smallest: a sorted array, a bitmap, or runs of neighbouring offsets.  Running
totals over the containers lead to the one that holds the k-th line end, and a
selection inside that container gives its offset.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table
from plotspark.session import ensure_importable

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
ROWS_AT_ONCE = 256
RESULT = "doc_id long, text string, form string, n_lines long, prefix_chars long, middle_chars long"


class ArrayContainer:
    """Sorted offsets, two bytes each."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class BitmapContainer:
    """One bit for every offset."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[places] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, k: int) -> int:
        totals = np.bitwise_count(self.words).cumsum(dtype=np.int64)
        word = int(np.searchsorted(totals, k, "right"))
        before = int(totals[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[k - before])


class RunContainer:
    """First offset of every run, and how many offsets the runs up to it hold."""

    def __init__(self, places: np.ndarray):
        starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        self.starts = places[starts].astype(np.uint16)
        self.before = starts.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(places: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below 65,536."""
    runs = 1 + int(np.count_nonzero(np.diff(places) != 1))
    sizes = {ArrayContainer: 2 * len(places), BitmapContainer: CONTAINER // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.__getitem__)(places)


class LineEnds:
    """The last character of every line of a text; text after the last line feed is a line too."""

    def __init__(self, text: str):
        self.firsts: list[int] = []
        self.containers: list[ArrayContainer | BitmapContainer | RunContainer] = []
        self.totals = [0]
        for first in range(0, len(text), CONTAINER):
            letters = np.frombuffer(text[first:first + CONTAINER].encode("utf-32-le"), "<u4")
            ends = letters == ord("\n")
            if first + len(letters) == len(text):
                ends[-1] = True
            places = np.flatnonzero(ends)
            if len(places):
                self.firsts.append(first)
                self.containers.append(container(places))
                self.totals.append(self.totals[-1] + len(places))

    def __len__(self) -> int:
        return self.totals[-1]

    def offset_after(self, lines: int) -> int:
        """How many characters the first ``lines`` lines have."""
        if not lines:
            return 0
        at = bisect_left(self.totals, lines) - 1
        return self.firsts[at] + self.containers[at].select(lines - self.totals[at] - 1) + 1


def transform(text: str, key: str, rate: int, spm_share: int) -> tuple[str, str, int, int | None, int | None]:
    """Transformed text, form, number of lines, and the characters in prefix and middle."""
    ends = LineEnds(text)
    digest = sha256(key.encode()).hexdigest()
    one, two, chosen, kind = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= rate:
        return text, "plain", len(ends), None, None
    start, stop = (ends.offset_after(n) for n in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if kind % 100 < spm_share:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", len(ends), start, stop - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", len(ends), start, stop - start


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_share: int = 50) -> DataFrame:
    """Cut every text at two line ends and put the middle last, behind a mark, as the part to predict.

    ``rate`` percent of the texts are transformed, ``spm_share`` percent of
    those with the suffix first.  Both choices and the cuts depend on ``seed``
    and ``doc_id`` alone, so a rerun gives the same texts.  Returns ``doc_id``,
    ``text``, ``form`` (``psm``, ``spm`` or ``plain``), ``n_lines``,
    ``prefix_chars`` and ``middle_chars``; other columns are ignored.

    Empty texts and texts that hold a mark stay ``plain``, without lengths.  A
    NULL text counts as empty and a NULL id as an empty id.  Repeated rows get
    equal results.
    """
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = batch.slice(at, ROWS_AT_ONCE).columns
                rows = [transform(text or "", f"{seed}:{'' if doc_id is None else doc_id}", rate, spm_share)
                        for doc_id, text in zip(ids.to_pylist(), texts.to_pylist())]
                text, form, *counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(text, pa.string()), pa.array(form, pa.string()), *(pa.array(c, pa.int64()) for c in counts)],
                    names=["doc_id", "text", "form", "n_lines", "prefix_chars", "middle_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


def restored_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``text``."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def document_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """Form, cuts and digests of every document's transformed text and of the text restored from it."""
    cut = fill_in_middle(read_corpus_table(spark, tables, "documents"))
    return cut.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
