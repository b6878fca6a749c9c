"""Band values packed by raster block, so that they travel and are stored in little space.

A packed row holds the values that one task met of a block.  Each value comes with
its band and its cell in the block, and all values of a band lie together, which
compresses them to a fraction of a row per cell and band.  Values with few decimals
are kept as whole numbers, without loss, which takes half the space of their bits.  Rows of a block are put
together again where they meet, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plotspark import vocabularies as V
from plotspark.session import ensure_importable

PACKED_SCHEMA = "tile string, brow long, bcol long, n int, packed binary"
# Values that are gathered before they are packed.
GATHERED = 1_000_000
# Added to the band number of a value that is NULL.
NULL = 1 << 15
# Counts the decimals in a band number's upper bits; ``BITS`` stands there for values kept as they are.
DECIMALS = 1 << 12
BITS = 7
POWERS = 10.0 ** np.arange(4)


def squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays compressed together, first bytes of all values before second ones and so on."""
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unsqueeze(held: bytes, *parts: tuple[int, str]) -> list[np.ndarray]:
    """The arrays again, from the length and type of each."""
    kinds = [(n, np.dtype(kind)) for n, kind in parts]
    planes = np.frombuffer(pa.decompress(held, sum(n * k.itemsize for n, k in kinds), codec="zstd"), np.uint8)
    found, at = [], 0
    for n, kind in kinds:
        part = planes[at:at + n * kind.itemsize].reshape(kind.itemsize, n)
        found.append(np.ascontiguousarray(part.T).reshape(-1).view(kind))
        at += n * kind.itemsize
    return found


def to_whole(values: np.ndarray, decimals: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Single-precision values as whole numbers of their last decimal, and which of them ``from_whole`` gives back exactly.

    The sign is the lowest bit, which keeps the upper bytes of small numbers alike and tells -0.0 from 0.0.
    """
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.rint(np.abs(values) * POWERS[decimals])
        exact = ((scaled / POWERS[decimals]).astype("float32") == np.abs(values)) & (scaled < 1 << 30)
    return np.where(exact, scaled, 0).astype("int64") * 2 + np.signbit(values), exact


def from_whole(whole: np.ndarray, decimals: np.ndarray | int) -> np.ndarray:
    values = ((whole >> 1) / POWERS[decimals]).astype("float32").astype("float64")
    return np.where(whole & 1, -values, values)


def _shorten(band: np.ndarray, known: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the values, with band, decimals and whether NULL, and whole numbers, or the bits of a band's values that aren't short."""
    value = np.where(known, value, 0.0)
    bands = int(band.max(initial=0)) + 1
    decimals = np.full(bands, BITS)
    for d in reversed(range(len(POWERS))):
        _, exact = to_whole(value, d)
        decimals[np.bincount(band, ~exact, bands) == 0] = d
    each = decimals[band]
    bits = each == BITS
    whole, _ = to_whole(value, np.where(bits, 0, each))
    return (band + each * DECIMALS + NULL * ~known).astype("uint16"), np.where(bits, value.view("int64"), whole)


def _places(batch: pa.RecordBatch | pa.Table, size: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tile names, a number for the block of each row (tile, brow and bcol, 20 bits each for the last two), and its cell."""
    tiles = pc.dictionary_encode(batch.column("tile"))
    tiles = tiles.combine_chunks() if isinstance(tiles, pa.ChunkedArray) else tiles
    col, row = batch.column("col").to_numpy(), batch.column("row").to_numpy()
    block = tiles.indices.to_numpy().astype("int64") << 40 | row // size << 20 | col // size
    return tiles.dictionary.to_pylist(), block, (row % size * size + col % size).astype("uint16")


def _packed(tiles: list[str], blocks: list[int], counts: list[int], held: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([tiles[b >> 40] for b in blocks], pa.string()), pa.array([b >> 20 & 0xFFFFF for b in blocks], pa.int64()),
         pa.array([b & 0xFFFFF for b in blocks], pa.int64()), pa.array(counts, pa.int32()), pa.array(held, pa.binary())],
        names=["tile", "brow", "bcol", "n", "packed"])


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return zip(edges[:-1], edges[1:])


def pack_cells(cells: DataFrame, bands: list[str], size: int) -> DataFrame:
    """Packed rows of wide cells ``(tile, col, row, <bands>)``, for blocks of ``size`` x ``size`` cells."""
    ensure_importable(cells.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles, block, cell = _places(batch, size)
            columns = [batch.column(band) for band in bands]
            values = np.stack([c.to_numpy(zero_copy_only=False).astype("float64") for c in columns])
            known = np.stack([pc.is_valid(c).to_numpy(zero_copy_only=False) for c in columns])
            band = np.repeat(np.arange(len(bands)), batch.num_rows)
            codes, whole = (a.reshape(values.shape) for a in _shorten(band, known.reshape(-1), values.reshape(-1)))
            order = np.argsort(block, kind="stable")
            blocks, counts, held = [], [], []
            for a, b in _runs(block[order]):
                rows = order[a:b]
                blocks.append(int(block[rows[0]]))
                counts.append(len(rows) * len(bands))
                held.append(squeeze(np.tile(cell[rows], len(bands)), codes[:, rows].reshape(-1), whole[:, rows].reshape(-1)))
            yield _packed(tiles, blocks, counts, held)

    return cells.select("tile", "col", "row", *bands).mapInArrow(pack, PACKED_SCHEMA)


def pack_values(values: DataFrame, bands: list[str], size: int) -> DataFrame:
    """Packed rows of long band values ``(tile, col, row, band, value)``; other bands' values are left out."""
    ensure_importable(values.sparkSession)
    names = pa.array(bands, pa.string())

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        tiles, block, cell = _places(rows, size)
        band = pc.index_in(rows.column("band"), value_set=names).to_numpy().astype("int64")
        value = rows.column("value").to_numpy().astype("float64")
        codes, whole = _shorten(band, pc.is_valid(rows.column("value")).to_numpy(), value)
        order = np.lexsort((band, block))
        blocks, counts, held = [], [], []
        for a, b in _runs(block[order]):
            part = order[a:b]
            blocks.append(int(block[part[0]]))
            counts.append(len(part))
            held.append(squeeze(cell[part], codes[part], whole[part]))
        return _packed(tiles, blocks, counts, held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.RecordBatch] = []
        for batch in batches:
            gathered.append(batch.filter(pc.is_in(batch.column("band"), value_set=names)))
            if sum(b.num_rows for b in gathered) >= GATHERED:
                yield packed(gathered)
                gathered = []
        if sum(b.num_rows for b in gathered):
            yield packed(gathered)

    return values.select("tile", "col", "row", "band", "value").mapInArrow(pack, PACKED_SCHEMA)


@dataclass
class Block:
    """One block: per band and cell the value, whether there is one, and whether the cell is stored at all."""

    tile: str
    brow: int
    bcol: int
    values: np.ndarray
    filled: np.ndarray
    stored: np.ndarray

    def add(self, held: bytes, n: int) -> None:
        """Put packed values in their places; a cell with two different values for one band fails."""
        cell, code, whole = unsqueeze(held, (n, "uint16"), (n, "uint16"), (n, "int64"))
        decimals = code // DECIMALS % 8
        value = np.where(decimals == BITS, whole.view("float64"), from_whole(whole, decimals % BITS))
        place = (code & DECIMALS - 1).astype("int64") * self.values.shape[1] + cell
        self.stored.reshape(-1)[place] = True
        known = code < NULL
        place, value = place[known], value[known]
        values, filled = self.values.reshape(-1), self.filled.reshape(-1)

        def clash(old: np.ndarray) -> np.ndarray:
            return (old != value) & ~(np.isnan(old) & np.isnan(value))

        before = filled[place] & clash(values[place])
        values[place], filled[place] = value, True
        if before.any() or clash(values[place]).any():
            raise ValueError("misaligned band layers")


def unpack_blocks(batches: Iterator[pa.RecordBatch], bands: int, size: int) -> Iterator[Block]:
    """Whole blocks from packed rows that come sorted by tile, brow and bcol."""
    block = None
    for batch in batches:
        for tile, brow, bcol, n, held in zip(*[batch.column(i).to_pylist() for i in range(5)]):
            if block is None or (block.tile, block.brow, block.bcol) != (tile, brow, bcol):
                if block is not None:
                    yield block
                shape = bands, size * size
                block = Block(tile, brow, bcol, np.full(shape, np.nan), np.zeros(shape, bool), np.zeros(shape, bool))
            block.add(held, n)
    if block is not None:
        yield block


def cell_schema(bands: list[str]) -> T.StructType:
    fields = [T.StructField("tile", T.StringType()), T.StructField("col", T.LongType()),
              T.StructField("row", T.LongType())]
    for band in bands:
        dtype = T.IntegerType() if band == V.FIRE_BAND else T.FloatType()
        fields.append(T.StructField(band, dtype))
    return T.StructType(fields)


def cell_rows(block: Block, bands: list[str], size: int) -> pa.RecordBatch:
    """A wide row for each cell that some band stores."""
    keep = np.flatnonzero(block.stored.any(axis=0))
    arrays = [pa.array([block.tile] * len(keep), pa.string()),
              pa.array(block.bcol * size + keep % size, pa.int64()),
              pa.array(block.brow * size + keep // size, pa.int64())]
    for band, values, filled in zip(bands, block.values[:, keep], block.filled[:, keep]):
        if band == V.FIRE_BAND:
            arrays.append(pa.array(np.where(filled, values, 0).astype("int32"), mask=~filled))
        else:
            arrays.append(pa.array(values.astype("float32"), mask=~filled))
    return pa.RecordBatch.from_arrays(arrays, names=["tile", "col", "row", *bands])
