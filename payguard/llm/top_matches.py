"""Exact top-k search over whole-number vectors with MaxScore.

A dimension is a term; a vector's components are its weights in the terms' postings.  Each shard keeps
postings by block, with the largest and smallest weight of every term in the block.  For a query these
bound what a term can add.  Terms whose bounds together stay under the score to beat can't bring in a
vector on their own: only the postings of the others, the essential terms, are traversed.  The
remaining terms are looked up, strongest first, for vectors that can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.columns import fixed_point
from payguard.llm.storage import stored
from payguard.sources.tables import read_table

MATCHES = 5
QUERY_STEP = 50
SCALE = 256
SHARD_VECTORS = 16_384
BLOCK_VECTORS = 2_048
#: Larger components could bring a score beyond a long.
LARGEST = 1 << 26


class Block:
    """Some vectors of a shard, and their postings; one that holds most of them is kept as a whole column."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self.high, self.low = values.max(axis=0), values.min(axis=0)
        self.postings = []
        for column in np.ascontiguousarray(values.T):
            rows = np.flatnonzero(column)
            rows = rows if 2 * len(rows) < len(column) else slice(None)
            self.postings.append((rows, column[rows]))

    def scores(self, query_id: int, query: np.ndarray, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors but the query's that reach `least`; of all, without one."""
        adds = np.maximum(0, np.maximum(query * self.high, query * self.low))
        terms = np.argsort(-adds, kind="stable")
        reach = np.r_[adds[terms][::-1].cumsum()[::-1], 0]
        if least is None or least <= 0:
            essential, seen = len(terms), np.ones(len(self.ids), dtype=bool)
        else:
            essential, seen = int((reach >= least).sum()), np.zeros(len(self.ids), dtype=bool)
        total = np.zeros(len(self.ids), dtype=np.int64)
        for term in terms[:essential]:
            rows, weights = self.postings[term]
            total[rows] += query[term] * weights
            seen[rows] = True
        rows = np.flatnonzero(seen & (self.ids != query_id))
        for place in range(essential, len(terms)):
            rows = rows[total[rows] + reach[place] >= least]
            if not len(rows):
                break
            total[rows] += query[terms[place]] * self.values[rows, terms[place]]
        if least is not None:
            rows = rows[total[rows] >= least]
        return self.ids[rows], total[rows]


def best(blocks: list[Block], query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the `count` best vectors of a shard, best first, ties to the smaller id."""
    ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for block in blocks:
        more = block.scores(query_id, query, scores[-1] if len(scores) == count else None)
        ids, scores = np.r_[ids, more[0]], np.r_[scores, more[1]]
        order = np.lexsort((ids, -scores))[:count]
        ids, scores = ids[order], scores[order]
    return ids, scores


def top_matches(vectors: DataFrame, queries: DataFrame, count: int = MATCHES, id_col: str = "vec_id",
                vector_col: str = "vector") -> DataFrame:
    """The `count` vectors of largest inner product with each query: (query_id, rank, vec_id, score), exactly.

    Vectors hold whole numbers.  They are dealt into shards by id; every query visits each shard, which
    answers it from its own index, and the answers are merged.  A query isn't its own match; ties go to
    the smaller id; a query with fewer candidates gets them all.  Null ids, and vectors that are null,
    hold a null or a component of 2^26 or more, take no part; of several vectors under one id the
    smallest counts; shorter vectors end in zeros.  Without vectors or queries the result is empty.
    """

    def valid(df: DataFrame) -> DataFrame:
        small = F.forall("vector", lambda x: x.isNotNull() & (x > -LARGEST) & (x < LARGEST))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
                .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & small).groupBy("id").agg(F.min("vector").alias("vector")))

    vectors, queries = stored(valid(vectors), "vectors"), stored(valid(queries), "queries")
    size = max(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))

    def matrix(parts: list[pd.Series]) -> np.ndarray:
        return np.array([np.pad(v, (0, size - len(v))) for part in parts for v in part], dtype=np.int64).reshape(-1, size)

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, parts, blocks = None, [], []
        for frame in frames:
            found = [(np.empty(0, dtype=np.int64),) * 3]
            for (shard, asks), rows in frame.groupby(["shard", "asks"]):
                if shard != held:
                    held, parts, blocks = shard, [], []
                if not asks:
                    parts.append(rows)
                    continue
                if parts:
                    ids, values = np.concatenate([p.id for p in parts]), matrix([p.vector for p in parts])
                    blocks = [Block(ids[k:k + BLOCK_VECTORS], values[k:k + BLOCK_VECTORS]) for k in range(0, len(ids), BLOCK_VECTORS)]
                    parts = []
                for query_id, query in zip(rows.id, matrix([rows.vector])):
                    ids, scores = best(blocks, query_id, query, count)
                    found.append((np.full(len(ids), query_id), ids, scores))
            yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = (vectors.select(shard.alias("shard"), F.lit(0).alias("asks"), "id", "vector")
             .unionByName(queries.select(every.alias("shard"), F.lit(1).alias("asks"), "id", "vector"))
             .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "asks", "id"))
    found = dealt.mapInPandas(answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best matches of every fiftieth row of `embeddings`, by id, among all its rows, in steps of 1/256."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), SCALE).alias("vector"))
    return top_matches(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
