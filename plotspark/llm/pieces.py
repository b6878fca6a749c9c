"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton reports, for each position of a text, every vocabulary piece that
ends there.  One pass over the positions then relaxes the best way to reach
each of them:

* Unigram vocabularies: the way with the highest sum of piece scores.
* BPE vocabularies: scores are merge priorities there and can't be summed.  Of
  the pieces that end at a position, the one counts that merging would leave
  next to the piece before it; no other way to the position is consistent.

Text is worked on in chunks that no piece can span, and chunks are remembered,
so frequent words cost one look-up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from plotspark.llm.common import read_corpus_table
from plotspark.session import ensure_importable

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
# Scores this low mark pieces that merging only forms from runs of spaces.
UNKNOWN_PENALTY = 10.0


class PieceCoder:
    """Encoder and decoder for one model file.

    Models have to keep text as it is apart from marking spaces (no
    normalisation rules, no removal of extra spaces).
    """

    LIMIT = 600_000

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model changes texts before it encodes them")
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.bpe = proto.trainer_spec.model_type == BPE
        self.dummy_prefix = SPACE if rules.add_dummy_prefix else ""
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.unknown, self.bytes = 0, [0] * 256
        self.texts: list[bytes] = []
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(proto.pieces):
            text = piece.piece.replace(SPACE, " ").encode()
            if piece.type in (NORMAL, USER_DEFINED):
                self.scores[piece.piece], self.ids[piece.piece] = piece.score, i
                self.automaton.add_word(piece.piece, piece.piece)
            elif piece.type == UNKNOWN:
                self.unknown, text = i, " ⁇ ".encode()
            elif piece.type == BYTE:
                self.bytes[int(piece.piece[3:-1], 16)] = i
                text = bytes([int(piece.piece[3:-1], 16)])
            else:
                text = b""
            self.texts.append(text)
        self.automaton.make_automaton()
        self.byte_fallback = proto.trainer_spec.byte_fallback
        self.lowest = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.chunks: dict[str, np.ndarray] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        # A space can only start a piece, and a line feed is in none: both end a chunk.
        inner = any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.scores)
        self.chunk = re.compile(f".+" if inner else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", re.DOTALL)

        self.longest_run = self._longest_run()

    def _longest_run(self) -> int:
        """Longest run of spaces that is a piece, if longer runs split off one such piece after another; else 0.

        For that, spaces have to merge with each other after everything else.
        """
        runs = {len(piece): score for piece, score in self.scores.items() if len(piece) > 1 and set(piece) == {SPACE}}
        others = [piece for piece in self.scores if set(piece) != {SPACE}]
        if not runs or any(piece.startswith(SPACE * 2) for piece in others):
            return 0
        longest = max(runs)
        last = max(runs.values()) < min((self.scores[piece] for piece in others), default=0.0)
        return longest if last and all(self._merged(SPACE * n) == [SPACE * longest, *self._merged(SPACE * (n - longest))]
                                       for n in range(longest + 1, 4 * longest)) else 0

    def _merged(self, text: str) -> list[str]:
        """Pieces that are left when the best-scoring neighbours are merged until none fit."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def _adjacent(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` ends with just these two pieces."""
        known = self.neighbours.get((before, piece))
        if known is None:
            known = self._merged(before + piece) == [before, piece]
            if len(self.neighbours) < self.LIMIT:
                self.neighbours[before, piece] = known
        return known

    def segment(self, text: str) -> list[str]:
        """The pieces of a chunk; characters outside the vocabulary stand alone."""
        size = len(text)
        last: list[str | None] = [""] + [None] * size
        score = [0.0] + [-np.inf] * size
        position = 0

        def unknown_up_to(end: int) -> None:
            nonlocal position
            while position < end:
                position += 1
                if last[position] is None:
                    last[position], score[position] = text[position - 1], score[position - 1] + self.lowest

        for end, piece in self.automaton.iter(text):
            end += 1
            unknown_up_to(end - 1)
            start = end - len(piece)
            before = last[start]
            if self.bpe:
                if last[end] is None and (not before or before not in self.scores or self._adjacent(before, piece)) \
                        and (len(piece) == 1 or self._whole(piece)):
                    last[end] = piece
            elif score[start] + self.scores[piece] > score[end]:
                last[end], score[end] = piece, score[start] + self.scores[piece]
        unknown_up_to(size)
        parts = []
        while size:
            parts.append(last[size])
            size -= len(last[size])
        return parts[::-1]

    def _spaced(self, chunk: str) -> list[str]:
        """The pieces of a chunk that starts with several spaces."""
        if not self.longest_run:
            return self._merged(chunk)
        word = chunk.lstrip(SPACE)
        spaces, parts = len(chunk) - len(word), []
        if word:
            # The word takes the space before it, if it can, before spaces merge with each other.
            parts = self.segment(SPACE + word)
            if parts[0] == SPACE:
                parts = parts[1:]
            else:
                spaces -= 1
        full, rest = divmod(spaces, self.longest_run)
        return [SPACE * self.longest_run] * full + (self._merged(SPACE * rest) if rest else []) + parts

    @lru_cache(maxsize=None)
    def _whole(self, piece: str) -> bool:
        """Whether merging its characters gives the piece itself."""
        return self._merged(piece) == [piece]

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        # Runs of spaces are pieces of equal priority, which the neighbours alone don't put in order.
        parts = self._spaced(chunk) if self.bpe and chunk.startswith(SPACE * 2) else self.segment(chunk)
        found: list[int] = []
        for part in parts:
            if part in self.ids:
                found.append(self.ids[part])
            elif self.byte_fallback:
                found.extend(self.bytes[b] for b in part.encode())
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return np.array(found, "<i4")

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if not text:
            return np.zeros(0, "<i4")
        found = []
        for chunk in self.chunk.findall((self.dummy_prefix + text).replace(" ", SPACE)):
            ids = self.chunks.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk).tobytes()
                if len(self.chunks) < self.LIMIT:
                    self.chunks[chunk] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; bytes that aren't valid UTF-8 become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """One coder per Python worker, kept between its tasks."""
    with open(path, "rb") as f:
        return PieceCoder(f.read())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``round_trip`` (whether decoding gives the text back) of every row.

    NULL and empty texts have no ids; repeated rows give equal results; other
    columns are ignored.
    """
    ensure_importable(docs.sparkSession)
    path = model_path or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(path)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            ids = [coder.encode(t) for t in texts]
            same = [coder.decode(i) == t for i, t in zip(ids, texts)]
            ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, "<i4")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(same, pa.bool_())],
                                             names=["doc_id", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The piece ids of every document, their number, and whether they decode to its text."""
    coded = encode_documents(read_corpus_table(spark, tables, "documents"))
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "round_trip")
