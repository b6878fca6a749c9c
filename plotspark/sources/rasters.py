"""Raster band files: catalogue, band names and windowed decoding into cells.

Band images are stored per tile and layer under
``<root>/<theme>/Grid_<tile>/<layer>_AKALB_Grid_<tile>.<ext>``, optionally
split into parts ``...<tile>.p<k>.<ext>`` that each hold some of the blocks.  The
catalogue lists paths only (file contents are never loaded into a
DataFrame), names each file's theme, tile, layer and short band name, and
checks that every tile has all 65 layers.

Decoding works on blocks of ``BLOCK_CELLS`` x ``BLOCK_CELLS`` raster cells.
Only blocks that some footprint touches are requested.  Requests that lie
together go to one task, which reads just those blocks, by their offset in each
band file, and returns wide cell rows (one column per band), so stacking the
bands needs no shuffle.  The file format is pluggable through a
``BlockDecoder``; the default reads block files (see ``write_block_file`` and
``BlockFileWriter``), which also tell a stored cell without data from a cell that
isn't there.
"""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotspark import vocabularies as V
from plotspark.operators.blocks import BITS, POWERS, Block, cell_rows, cell_schema, from_whole, squeeze, to_whole, unsqueeze
from plotspark.operators.raster import BLOCK_CELLS
from plotspark.session import ensure_importable, local_path

LAYER_PATTERN = (r"([^/]+)/Grid_([A-Z][0-9]{2})/([^/]+?)_AKALB_Grid_([A-Z][0-9]{2})"
                 r"(?:\.p[0-9]+)?\.[A-Za-z0-9]+$")


# Neighbouring blocks of a block row that are decoded by one task.
COLUMNS_TOGETHER = 32


def raster_catalog(spark: SparkSession, roots: str | list[str], extension: str = "blocks") -> DataFrame:
    """One row per band file: path, theme, tile, layer and short band name.

    Only file paths are read.  A layer name outside the band vocabulary gets
    a NULL band.
    """
    paths = [roots] if isinstance(roots, str) else list(roots)
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*.{extension}")
             .load(paths)
             .select("path"))
    parts = [F.regexp_extract("path", LAYER_PATTERN, i) for i in range(1, 5)]
    named = files.select("path", parts[0].alias("theme"), parts[1].alias("tile"),
                         parts[2].alias("layer"), parts[3].alias("layer_tile"))
    named = named.where((F.col("tile") != "") & (F.col("tile") == F.col("layer_tile")))
    return canonical_bands(named.drop("layer_tile"))


def canonical_bands(catalog: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Add the short band name of each catalogued layer (NULL if the layer is unknown)."""
    names = names or V.layer_band_names()
    literal = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return catalog.withColumn("band", F.try_element_at(literal, F.col("layer")))


def missing_layers(catalog: DataFrame, bands: list[str] = V.ALL_BANDS) -> DataFrame:
    """(tile, band) pairs of catalogued tiles that lack a layer for a band."""
    tiles = catalog.select("tile").distinct()
    wanted = tiles.select("tile", F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"))
    have = catalog.where(F.col("band").isNotNull()).select("tile", "band").distinct()
    return wanted.join(have, ["tile", "band"], "left_anti")


def require_all_layers(catalog: DataFrame, bands: list[str] = V.ALL_BANDS) -> DataFrame:
    """``catalog`` unchanged, after failing if any tile lacks a layer.

    At most 20 offending (tile, band) pairs are fetched for the message.
    """
    missing = missing_layers(catalog, bands).limit(20).collect()
    if missing:
        listed = ", ".join(f"{r['tile']}:{r['band']}" for r in missing)
        raise ValueError(f"raster layers missing: {listed}")
    return catalog


# A block decoder gets all files (parts) of one tile's layer and returns the
# block as two BLOCK_CELLS x BLOCK_CELLS arrays, values (NaN for nodata) and
# whether the cell is stored, or None when no file has the block.
BlockDecoder = Callable[[list[str], int, int], "tuple[np.ndarray, np.ndarray] | None"]


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a local path or a URI of any file system that pyarrow supports."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), local_path(uri)
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def write_block_file(uri: str, blocks: np.ndarray, data: np.ndarray, nodata: float,
                     stored: np.ndarray | None = None) -> None:
    """Write blocks (keys: n x 2, bcol and brow; values: n x B x B) so that each can be read alone.

    ``stored`` marks the cells that exist, by default those with data.  The file
    is four NumPy arrays one after another: keys, nodata value, marks as bits,
    and values.
    """
    marks = np.packbits((data != nodata if stored is None else stored).reshape(len(data), -1), axis=1)
    files, path = file_system(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    with files.open_output_stream(path) as out:
        for part in (blocks.astype("int64"), np.array([nodata]), marks, np.ascontiguousarray(data)):
            held = io.BytesIO()
            np.save(held, part)
            out.write(held.getbuffer())


class BlockFileWriter:
    """Writes a band file block by block, for layers that cover few of a block's cells.

    A block takes the space of its stored cells only, compressed, and values with few
    decimals are kept as whole numbers, without loss.  Where each block
    lies comes last, followed by the nodata value, the width of a block and the
    place of this list.
    """

    START = b"PACKED02"

    def __init__(self, uri: str, nodata: float, block_cells: int = BLOCK_CELLS):
        files, path = file_system(uri)
        files.create_dir(os.path.dirname(path), recursive=True)
        self.out = files.open_output_stream(path, buffer_size=1 << 16)
        self.out.write(self.START)
        self.at, self.nodata, self.cells = len(self.START), nodata, block_cells
        self.blocks: list[tuple[int, int, int, int, int]] = []
        self.decimals = 0

    def add(self, bcol: int, brow: int, values: np.ndarray, stored: np.ndarray) -> None:
        """Append a block; values of cells that aren't ``stored`` are left out."""
        kept = values[stored].astype("float32")
        whole, exact = to_whole(kept, self.decimals)
        while not exact.all() and self.decimals < len(POWERS) - 1:
            self.decimals += 1
            whole, exact = to_whole(kept, self.decimals)
        short = exact.all()
        held = squeeze(np.packbits(stored), np.array([self.decimals if short else BITS], "uint8"),
                       whole.astype("int32") if short else kept.view("int32"))
        self.out.write(held)
        self.blocks.append((bcol, brow, self.at, len(held), len(kept)))
        self.at += len(held)

    def close(self) -> None:
        for part in (np.array(self.blocks, "int64").reshape(-1, 5), np.array([self.nodata, self.cells], "float64")):
            held = io.BytesIO()
            np.save(held, part)
            self.out.write(held.getbuffer())
        self.out.write(self.at.to_bytes(8, "little"))
        self.out.close()


@dataclass
class BlockFile:
    """Where the blocks of an open file lie; ``packed`` has place, length and number of cells of compressed ones."""

    source: pa.NativeFile
    places: dict[tuple[int, int], int]
    nodata: float
    marks_at: int = 0
    values_at: int = 0
    values_type: np.dtype = np.dtype("float32")
    packed: np.ndarray | None = None


class BlockFileReader:
    """Reads single blocks; keeps the last files open, and which blocks each file has, but no data.

    Bands of one part mostly have the same blocks, so these are kept once for all of them.
    """

    OPEN_FILES = 256

    def __init__(self, block_cells: int = BLOCK_CELLS):
        self.cells = block_cells
        self._open: dict[str, BlockFile] = {}
        self._known: dict[str, dict[tuple[int, int], int]] = {}
        self._shared: dict[bytes, dict[tuple[int, int], int]] = {}

    def _places(self, keys: np.ndarray) -> dict[tuple[int, int], int]:
        held = keys.tobytes()
        if held not in self._shared:
            self._shared[held] = {(c, r): i for i, (c, r) in enumerate(keys.tolist())}
        return self._shared[held]

    def _packed(self, source: pa.NativeFile) -> BlockFile | None:
        source.seek(source.size() - 8)
        source.seek(int.from_bytes(source.read(8), "little"))
        blocks, (nodata, cells) = np.load(source), np.load(source)
        places = self._places(blocks[:, :2])
        return BlockFile(source, places, float(nodata), packed=blocks[:, 2:]) if cells == self.cells else None

    def _plain(self, source: pa.NativeFile) -> BlockFile | None:
        source.seek(0)
        keys, nodata = np.load(source), np.load(source)
        np.lib.format.read_magic(source)
        shape, _, _ = np.lib.format.read_array_header_1_0(source)
        marks_at = source.tell()
        source.seek(marks_at + math.prod(shape))
        np.lib.format.read_magic(source)
        shape, _, kind = np.lib.format.read_array_header_1_0(source)
        places = self._places(keys)
        found = BlockFile(source, places, float(nodata[0]), marks_at, source.tell(), kind)
        return found if shape[1:] == (self.cells, self.cells) else None

    def _file(self, uri: str) -> BlockFile:
        found = self._open.pop(uri, None)
        if found is None:
            files, path = file_system(uri)
            source = files.open_input_file(path)
            packed = source.read(len(BlockFileWriter.START)) == BlockFileWriter.START
            found = self._packed(source) if packed else self._plain(source)
            if found is None:
                raise ValueError(f"misaligned blocks in {uri}")
            if len(self._open) >= self.OPEN_FILES:
                self._open.pop(next(iter(self._open))).source.close()
        self._open[uri] = found
        self._known[uri] = found.places
        return found

    def __call__(self, paths: list[str], bcol: int, brow: int) -> tuple[np.ndarray, np.ndarray] | None:
        size = self.cells * self.cells
        for path in paths:
            if (bcol, brow) not in self._known.get(path, [(bcol, brow)]):
                continue
            file = self._file(path)
            place = file.places.get((bcol, brow))
            if place is not None and file.packed is not None:
                at, length, n = file.packed[place].tolist()
                file.source.seek(at)
                marks, decimals, whole = unsqueeze(file.source.read(length), (size + 7 >> 3, "uint8"), (1, "uint8"), (n, "int32"))
                kept = whole.view("float32") if decimals[0] == BITS else from_whole(whole, decimals[0]).astype("float32")
                marks, values = np.unpackbits(marks, count=size).astype(bool), np.full(size, np.nan)
                values[marks] = np.where(kept == file.nodata, np.nan, kept)
                return values.reshape(self.cells, -1), marks.reshape(self.cells, -1)
            if place is not None:
                file.source.seek(file.marks_at + place * (size + 7 >> 3))
                marks = np.unpackbits(np.frombuffer(file.source.read(size + 7 >> 3), np.uint8), count=size)
                file.source.seek(file.values_at + place * size * file.values_type.itemsize)
                values = np.frombuffer(file.source.read(size * file.values_type.itemsize), file.values_type).astype("float64")
                values[values == file.nodata] = np.nan
                return values.reshape(self.cells, -1), marks.astype(bool).reshape(self.cells, -1)
        return None


def ingest_rasters(catalog: DataFrame, blocks: DataFrame, bands: list[str] = V.ALL_BANDS,
                   decoder_factory: Callable[[], BlockDecoder] = BlockFileReader,
                   block_cells: int = BLOCK_CELLS, rows_together: int = 16) -> DataFrame:
    """Decode the requested blocks of every tile into wide cell rows ``(tile, col, row, <bands>)``.

    ``catalog`` comes from ``raster_catalog``; ``blocks`` holds
    ``(tile, bcol, brow)`` requests, e.g. ``raster.footprint_blocks``.  Every
    cell that some band stores is returned; nodata becomes NULL, also in all
    bands.  Requests of ``rows_together`` block rows go to one task, ideally as
    many as a part of the band files has.
    """
    ensure_importable(catalog.sparkSession)
    per_layer = (catalog.where(F.col("band").isin(bands))
                 .groupBy("tile", "band").agg(F.sort_array(F.collect_list("path")).alias("files")))
    layers = (per_layer.groupBy("tile")
              .agg(F.map_from_entries(F.collect_list(F.struct("band", "files"))).alias("paths")))
    # Requests that lie together share one row, so that a tile's many paths aren't repeated for every block.
    near = [F.floor(F.col("brow") / rows_together).alias("_rows"), F.floor(F.col("bcol") / COLUMNS_TOGETHER).alias("_columns")]
    together = blocks.groupBy("tile", *near).agg(F.sort_array(F.collect_list(F.struct("brow", "bcol"))).alias("wanted"))
    tasks = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests = together.join(layers, "tile", "inner").repartition(tasks, "tile", "_rows", "_columns").select("tile", "wanted", "paths")
    size = block_cells

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = decoder_factory()
        for batch in batches:
            for at in range(batch.num_rows):
                req = batch.slice(at, 1).to_pylist()[0]
                paths = {band: list(files) for band, files in req["paths"]}
                for place in req["wanted"]:
                    values = np.full((len(bands), size * size), np.nan)
                    stored = np.zeros(values.shape, bool)
                    for i, band in enumerate(bands):
                        found = reader(paths[band], place["bcol"], place["brow"])
                        if found is not None:
                            values[i], stored[i] = found[0].reshape(-1), found[1].reshape(-1)
                    if stored.any():
                        yield cell_rows(Block(req["tile"], place["brow"], place["bcol"], values, ~np.isnan(values), stored), bands, size)

    return requests.mapInArrow(decode, cell_schema(bands))
