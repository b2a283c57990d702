"""Nearest vectors by inner product: rotated one-bit codes choose what is compared exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.storage import stored
from payguard.sources.tables import read_table

NEIGHBOURS = 20
QUERY_STEP = 20
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
#: Width of the error bound in standard deviations: about 3 in 100 estimates lie outside it.
BOUND_WIDTH = 1.9


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and how well each code fits its vector."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def _nearest(ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, lengths: np.ndarray, fit: np.ndarray,
             queries: np.ndarray, query_ids: np.ndarray, count: int, width: float) -> list[tuple]:
    """The best `count` vectors of one block for each query of another, with exact scores."""
    size = vectors.shape[1]
    signs = (2.0 * np.unpackbits(bits, axis=1, count=size) - 1) / np.sqrt(size)
    estimates = (queries @ rotation(size)) @ signs.T * (lengths / fit)
    spread = lengths * np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit * width / np.sqrt(max(1, size - 1))
    rows = []
    for query_id, query, estimate in zip(query_ids, queries, estimates):
        estimate[ids == query_id] = -np.inf
        others = np.flatnonzero(estimate > -np.inf)
        if len(others) > count:
            first = np.argpartition(-estimate, count - 1)[:count]
            least = (vectors[first] * query).sum(axis=1).min()
            reach = spread * np.linalg.norm(query) + 1e-9 * (1 + abs(least))
            others = np.union1d(first, np.flatnonzero(estimate + reach >= least))
        scores = (vectors[others] * query).sum(axis=1)
        best = np.lexsort((ids[others], -scores))[:count]
        rows += zip([query_id] * len(best), ids[others][best], scores[best])
    return rows


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, width: float = BOUND_WIDTH,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `count` vectors of largest inner product with each query: (query_id, rank, vec_id, score).

    A vector's code is the signs of its components after a random rotation; with its length and the
    code's fit it estimates any inner product within a known error.  Vectors whose bound reaches the
    best exact scores so far are compared exactly, in double precision.  Every block of queries meets
    every block of vectors in a task of its own.  A query isn't its own neighbour; ties go to the
    smaller id.  Null ids, and vectors that are null, zero, or hold null or non-finite components, take
    no part; of several vectors under one id the smallest counts; shorter vectors end in zeros.
    """

    def valid(df: DataFrame) -> DataFrame:
        good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & good).groupBy("id").agg(F.min("vector").alias("vector")))

    vectors, queries = stored(valid(vectors), "vectors"), stored(valid(queries), "queries")
    size = max(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (vectors, queries))
    blocks = [max(1, -(-df.count() // most)) for df, most in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES))]

    def matrix(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        frame = frame.sort_values("id")
        return frame.id.to_numpy(), np.array([np.pad(v, (0, size - len(v))) for v in frame.vector])

    def coded(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        ids, values = matrix(frame)
        bits, lengths, fit = _codes(values)
        return pd.DataFrame([(key[0], *(x.tobytes() for x in (ids, values, bits, lengths, fit)))])

    def asked(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        ids, values = matrix(frame)
        return pd.DataFrame([(key[0], ids.tobytes(), values.tobytes())])

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        row, rows = frame.iloc[0], []
        ids, lengths, fit = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("lengths", float), ("fit", float)))
        found = _nearest(ids, np.frombuffer(row.vectors).reshape(len(ids), size),
                         np.frombuffer(row.bits, np.uint8).reshape(len(ids), -1), lengths, fit,
                         np.frombuffer(row.queries).reshape(-1, size), np.frombuffer(row.query_ids, np.int64), count, width)
        return pd.DataFrame(rows + found, columns=["query_id", "vec_id", "score"])

    base = (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks[0])).alias("block"))
            .applyInPandas(coded, "block long, ids binary, vectors binary, bits binary, lengths binary, fit binary"))
    wanted = (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks[1])).alias("part"))
              .applyInPandas(asked, "part long, query_ids binary, queries binary"))
    met = base.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[1] - 1).cast("long")))).join(wanted, "part")
    found = met.groupBy("block", "part").applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours of every twentieth row of `embeddings`, by id, among all its rows."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
