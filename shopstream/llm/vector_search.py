"""Exact nearest vectors by inner product, with a uniform threshold in three phases.

The components of a vector are divided into parts, each of which gives a partial score. A vector
can only reach a score of s if one of its p partial scores reaches s / p. So, for every query:

1. each block of vectors gathers the best entries of its lists of partial scores; the k-th best
   full score among all gathered vectors is a safe cutoff, which the k best vectors reach;
2. the cutoff is sent to all blocks, and each collects the entries of its lists that reach the
   cutoff's share of one part;
3. the remaining parts of the collected vectors are added exactly, and those that reach the cutoff
   are ranked.

Vectors and queries are stored in blocks of bounded size, and every block of queries meets every
block of vectors in a task of its own. Scores are sums of integers and never rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .tables import saved

BEST = 5
SCALE = 256
PARTS = 2
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 256

# Whole numbers up to this size are exact as doubles.
_EXACT = 2.0**53


def _parts(queries: np.ndarray, vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """A matrix of partial scores (queries by vectors) for each part of the components."""
    width = queries.shape[1]
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    kind = np.float64 if largest < _EXACT else np.int64
    ends = np.linspace(0, width, parts + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T for a, b in zip(ends, ends[1:])]


def gathered(lists: list[np.ndarray], own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best entries of every query in every list: their queries and vectors, once each.

    `own` marks pairs that take no part."""
    chosen = np.zeros(own.shape, bool)
    for scores in lists:
        # A query's own rows may be among the best, so as many more are taken.
        n = min(scores.shape[1], k + int(own.sum(axis=1).max(initial=0)))
        best = np.argpartition(scores, scores.shape[1] - n, axis=1)[:, scores.shape[1] - n :]
        np.put_along_axis(chosen, best, True, axis=1)
    return np.nonzero(chosen & ~own)


def collected(lists: list[np.ndarray], own: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of every query that reach its cutoff's share of one part in any list."""
    chosen = np.zeros(own.shape, bool)
    for scores in lists:
        chosen |= scores * len(lists) >= cutoffs[:, None]
    return np.nonzero(chosen & ~own)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = np.asarray(vectors.value_lengths())
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def _searched(batches: Iterator[pa.RecordBatch], k: int, parts: int, final: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            queries, vectors = (batch.column(c).slice(i, 1).flatten() for c in ("queries", "vectors"))
            query_ids, ids = (np.asarray(x.field("vec_id")) for x in (queries, vectors))
            widths = [x.field("vector").value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for x in (queries, vectors)]
            width = int(max(widths))
            lists = _parts(_matrix(queries.field("vector"), width), _matrix(vectors.field("vector"), width), parts)
            own = query_ids[:, None] == ids
            if final:
                cutoffs = np.asarray(queries.field("cutoff").fill_null(np.iinfo(np.int64).min))
                q, v = collected(lists, own, cutoffs)
            else:
                q, v = gathered(lists, own, k)
            scores = sum(x[q, v].astype(np.int64) for x in lists)
            if final:
                held = scores >= cutoffs[q]
                q, v, scores = q[held], v[held], scores[held]
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(scores)], ["query_id", "vec_id", "score"])


def _usable(vector: Column) -> Column:
    """True for a vector whose components are all finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, is_query: Callable[[Column], Column], k: int = BEST, scale: int = SCALE, parts: int = PARTS,
    id: str = "vec_id", vector: str = "embedding", vectors_per_block: int = VECTORS_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """The `k` rows with the greatest inner product for every row whose id satisfies `is_query`:
    `query_id`, `rank` from 1, `vec_id`, `score`.

    Components are turned into floor(scale * x), and scores are exact sums of their products, which
    must fit a long. Equal scores are ranked by id. A row is no neighbour of its own id. Queries with fewer
    than `k` other rows get them all.

    Vectors that are NULL or hold NULL, NaN or infinite components take no part, nor do rows without an
    id. A shorter vector counts as if it ended in zeros. Rows that repeat an id count once, with the
    greatest of their vectors. Other columns are ignored, and an empty table gives no rows.
    """
    given = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    given = given.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    whole = given.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    rows = saved(whole.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    queries = rows.where(is_query(F.col("vec_id")))
    n_blocks = max(1, -(-rows.count() // vectors_per_block))
    n_queries = max(1, -(-queries.count() // queries_per_block))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block")

    blocks = saved(rows.groupBy(block(n_blocks)).agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors")), "vector-blocks")

    def search(queries: DataFrame, final: bool) -> DataFrame:
        grouped = queries.groupBy(block(n_queries)).agg(F.collect_list(F.struct(*queries.columns)).alias("queries"))
        met = grouped.select("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))
        # The queries come once for every block of vectors. Spark judges them by their size before that and might broadcast them all.
        pairs = met.join(blocks.hint("merge"), "block").select("queries", "vectors")
        return pairs.mapInArrow(partial(_searched, k=k, parts=parts, final=final), "query_id long, vec_id long, score long")

    best = _ranked(search(queries, final=False), k)
    cutoffs = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    found = search(queries.join(cutoffs, "vec_id", "left"), final=True)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest of all `embeddings` for every fiftieth of them."""
    return nearest(load_table(spark, sf_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)
