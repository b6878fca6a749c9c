"""Exact top-k search by inner product, one term at a time.

Vectors become whole numbers per dimension ("term").  For a block of candidates,
each term has a list of postings: the candidates with a weight other than zero.
A block of queries adds its weights times the postings' into a dense table of
scores, term after term.  The best of every block are then selected and merged.

Queries and candidates meet in blocks of bounded size: the work is one task per
pair of blocks, and only the best candidates of each leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotspark.llm.common import read_corpus_table
from plotspark.session import ensure_importable

TOP = 5
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
QUERIES_AT_ONCE = 256
RESULT = "query_id long, vec_id long, score long"


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates (columns) for all queries (rows), from arrays of whole numbers."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        postings = np.flatnonzero(candidates[:, term])
        rows = np.flatnonzero(queries[:, term])
        if len(postings) == len(candidates) and len(rows) == len(queries):
            scores += queries[:, term, None] * candidates[None, :, term]
        elif len(postings) and len(rows):
            scores[np.ix_(rows, postings)] += queries[rows, term, None] * candidates[None, postings, term]
    return scores


def select_top(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, top: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id, among the allowed places."""
    places = np.flatnonzero(allowed)
    if len(places) > top:
        least = np.partition(scores[places], len(places) - top)[len(places) - top]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column as a table, short ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    table = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    table[np.arange(table.shape[1])[None, :] < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return table


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``weights``, ``floor(scale * x)`` per component; vectors with a NULL or non-finite one are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("weights"))


def search(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best candidates of every query (all, if there are fewer), except the query itself.

    Both tables have ``vec_id`` and ``weights``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    Vectors of unequal length are compared on the dimensions they share.  Rows
    that repeat an id are candidates of their own; repeated queries count once.
    """
    ensure_importable(queries.sparkSession)
    queries = queries.dropDuplicates(["vec_id"])
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "weights", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)).groupBy(
            "query_block", "candidate_block")

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if asked.num_rows and held.num_rows:
            query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            wanted, table = _matrix(asked["weights"]), np.asfortranarray(_matrix(held["weights"]))
            for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                scores = accumulate(wanted[at:at + QUERIES_AT_ONCE], table)
                for query, row in zip(query_ids[at:at + QUERIES_AT_ONCE].tolist(), scores):
                    for place in select_top(row, ids, ids != query, top):
                        found.append((query, int(ids[place]), int(row[place])))
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    pairs = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks).cogroup(
        dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)).applyInArrow(best, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best partners of every fiftieth vector of the ``embeddings`` table."""
    vectors = whole_vectors(read_corpus_table(spark, tables, "embeddings"))
    return search(vectors.where(F.col("vec_id") % 50 == 0), vectors)
