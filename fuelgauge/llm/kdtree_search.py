"""Exact search for the vectors with the largest inner product, with one KD-tree per shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgauge.llm.vectors import is_finite_vector
from fuelgauge.session import shared_dir, ship_package

EXACT_DOUBLE = 1 << 53


class KdTree:
    """Median splits along the widest side, with the tight bounding box of every node."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int = 256):
        order = np.arange(len(points))
        self.low, self.high, self.children, self.span = [], [], [], []
        todo = [(0, len(points), None)]
        while todo:
            a, b, parent = todo.pop()
            mine = points[order[a:b]]
            low, high = mine.min(axis=0), mine.max(axis=0)
            node = len(self.low)
            self.low.append(low)
            self.high.append(high)
            self.span.append((a, b))
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            widest = int(np.argmax(high - low))
            if b - a > leaf_rows and high[widest] > low[widest]:
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(mine[:, widest], middle)]
                todo += [(a, a + middle, node), (a + middle, b, node)]
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.points, self.ids = points[order], ids[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query could have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, floor: float) -> list[tuple]:
        """The best ``(-score, id)`` of at least ``floor``, visiting boxes from the most promising on.

        A box whose bound equals the kth score is still opened: it may hold a smaller id.
        """
        best: list[tuple] = []
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            a, b = self.span[node]
            scores, ids = self.points[a:b] @ query, self.ids[a:b]
            good = np.flatnonzero((scores >= floor) & (ids != own_id))
            if len(good) > k:
                good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            if len(good):
                best = heapq.nsmallest(k, best + [(-int(scores[i]), int(ids[i])) for i in good])
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
        return best


def _search_shard(k: int, leaf_rows: int):
    columns = ["query_id", "vec_id", "score"]

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(queries):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        points = points.drop_duplicates("id")
        codes, asked = (np.array(x["codes"].tolist(), np.int64) for x in (points, queries))
        most = int(np.abs(codes).max()) * int(np.abs(asked).max()) * codes.shape[1]
        exact = np.float64 if most < EXACT_DOUBLE else object
        codes, asked = codes.astype(exact), asked.astype(exact)
        tree = KdTree(codes, points["id"].to_numpy(), leaf_rows)
        bounds = tree.bounds(asked)
        rows = []
        for i, (own, floor) in enumerate(zip(queries["id"], queries["floor"])):
            found = tree.search(asked[i], own, bounds[i], k, -math.inf if pd.isna(floor) else floor)
            rows += [(own, vec_id, -score) for score, vec_id in found]
        return pd.DataFrame(rows, columns=columns, dtype="int64")

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       codes_col: str = "codes", shard_rows: int = 8192, block_rows: int = 4096,
                       leaf_rows: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` rows of largest inner product.

    ``codes_col`` holds integer vectors.  Every row but the query's own is a candidate;
    equal scores rank by smaller id.  Rows are dealt into shards by a hash of the id.  Each
    query first searches its own shard; the kth score found there is the floor with which it
    enters all other shards, so most of their boxes are never opened and only rows that can
    still rank come back.  Queries come to a shard in blocks, so a task holds at most
    ``shard_rows`` candidates and ``block_rows`` queries, about.

    Rows with a null id or vector take no part, and a repeated id counts once.  Vectors are
    compared with those of their own length only.  Tables without queries give an empty result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(codes_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"), F.col(codes_col).alias("codes"), is_query.alias("asks"),
                    F.size(codes_col).alias("dim")))
    counts = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(counts[0] / shard_rows)), max(1, math.ceil(counts[1] / block_rows))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asked = rows.where("asks").dropDuplicates(["id"]).drop("asks").withColumn("floor", F.lit(None).cast("double"))
    search, schema = _search_shard(k, leaf_rows), "query_id bigint, vec_id bigint, score bigint"
    home = (rows.groupBy("shard", "dim").cogroup(asked.groupBy("shard", "dim")).applyInPandas(search, schema)
            .checkpoint())
    floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    ids = lambda n: F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))
    visits = (asked.drop("floor").join(floors, F.col("id") == F.col("query_id"), "left").drop("query_id")
              .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
              .withColumn("home", F.col("shard")).withColumn("shard", F.explode(ids(shards)))
              .where("shard != home").drop("home"))
    visits = visits.toDF(*visits.columns)  # columns of its own: both sides of the cogroup come from `rows`
    away = (rows.withColumn("block", F.explode(ids(blocks))).groupBy("shard", "block", "dim")
            .cogroup(visits.groupBy("shard", "block", "dim")).applyInPandas(search, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (home.union(away).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def with_codes(vectors: DataFrame, vec_col: str = "embedding", steps: int = 256) -> DataFrame:
    """``vectors`` with ``codes``: each component as floor(steps * x); null where the vector is not finite."""
    codes = F.transform(vec_col, lambda x: F.floor(x.cast("double") * steps))
    return vectors.withColumn("codes", F.when(is_finite_vector(vec_col), codes))
