"""Exact search for the vectors with the highest inner product, through distances to pivots.

Every vector is kept under its nearest pivot and its distance to it, in rings around the pivot. What is known of a
ring bounds the inner product of a query with anything inside, by the triangle inequality. A query first visits its most
promising rings; the k-th best score found there rules out all rings whose bound is lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fdspark.llm.tables import stored

INDEX = "vec_id long, vector binary, pivot int, distance double, norm double"
VISITS = "query_id long, vector binary, ring int, least double"
HITS = "query_id long, vec_id long, score long"


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors kept as 32-bit integers, one a row. Inner products are exact up to 2 ** 53."""
    return np.frombuffer(b"".join(vectors), dtype="<i4").reshape(len(vectors), -1).astype(np.float64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0))


def keyed_by_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The nearest pivot of every vector, its distance and the vector's length. Arrays become bytes."""

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                packed = [np.asarray(v, dtype="<i4").tobytes() for v in rows["vector"]]
                own = matrix(pd.Series(packed))
                far = distances(own, pivots)
                nearest = far.argmin(axis=1)
                yield pd.DataFrame({"vec_id": rows["vec_id"], "vector": packed, "pivot": nearest, "distance": far.min(axis=1), "norm": np.linalg.norm(own, axis=1)})

    return vectors.mapInPandas(key, INDEX)


def ring_bounds(queries: np.ndarray, pivots: np.ndarray, rings: pd.DataFrame) -> np.ndarray:
    """An upper bound on the inner product of every query with the vectors of every ring."""
    norms = np.linalg.norm(queries, axis=1)[:, None]
    to_pivot = distances(queries, pivots)[:, rings["pivot"]]
    near, far, longest = (rings[c].to_numpy()[None] for c in ("near", "far", "longest"))
    gap = np.maximum(np.maximum(to_pivot - far, near - to_pivot), 0)  # no vector of the ring is closer to the query
    by_distance = (norms**2 + longest**2 - gap**2) / 2
    by_pivot = (queries @ pivots.T)[:, rings["pivot"]] + norms * far
    return np.minimum(np.minimum(by_distance, by_pivot), norms * longest) + 1e-3


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best scores of each query in one block that reach the query's least score, ties to the smaller id."""
    block = block.sort_values("vec_id", ascending=False, ignore_index=True)
    ids = block["vec_id"].to_numpy()
    out = []
    for at in range(0, len(queries), 1024):
        part = queries.iloc[at : at + 1024]
        scores = (matrix(part["vector"]) @ matrix(block["vector"]).T).round().astype(np.int64)
        own = part["query_id"].to_numpy()[:, None] == ids[None]
        ranked = scores * len(ids) + np.arange(len(ids))  # a smaller id stands later, so it wins a tie
        ranked[own | (scores < part["least"].to_numpy()[:, None])] = np.iinfo(np.int64).min
        if len(ids) > k:
            best = np.argpartition(ranked, -k, axis=1)[:, -k:]
        else:
            best = np.broadcast_to(np.arange(len(ids)), ranked.shape)
        kept = np.take_along_axis(ranked, best, axis=1) > np.iinfo(np.int64).min
        rows = np.broadcast_to(np.arange(len(part))[:, None], best.shape)[kept]
        out.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[rows], "vec_id": ids[best[kept]], "score": scores[rows, best[kept]]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_products(vectors: DataFrame, every: int = 20, k: int = 20, pivots: int = 32, rings: int = 4, block_rows: int = 20_000) -> DataFrame:
    """For each vector whose vec_id is divisible by `every`, the k others with the highest inner product.

    `vectors` has vec_id and vector, an array of integers. Null vectors, vectors with null elements, and those of another
    length than the first pivot take no part. Ties go to the smaller vec_id. Returns query_id, rank (from 1), vec_id and score.
    A ring of many vectors, or of many copies of one, is searched in blocks of about `block_rows`.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<int>")).where(
        "vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    )
    drawn = usable.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length = len(drawn[0]["vector"])
    centres = np.array([r["vector"] for r in drawn if len(r["vector"]) == length], dtype=np.float64)
    index = stored(keyed_by_pivot(usable.where(F.size("vector") == length), centres), "pivot_distances")

    edges = index.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)], 1000).alias("edges"))
    ring = F.col("pivot") * rings + F.size(F.filter("edges", lambda e: e < F.col("distance")))
    ringed = stored(index.join(F.broadcast(edges), "pivot").withColumn("ring", ring).drop("edges"), "rings")  # a row per pivot
    known = ringed.groupBy("ring").agg(
        F.first("pivot").alias("pivot"), F.count(F.lit(1)).alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("longest")
    ).toPandas()  # at most pivots * rings rows
    blocks = {int(r): math.ceil(n / block_rows) for r, n in zip(known["ring"], known["n"])}
    block_count = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("ring"))
    groups = math.ceil(int(known["n"].sum()) / every / block_rows)
    data = ringed.select("vec_id", "vector", "ring", F.pmod(F.xxhash64("vec_id"), block_count).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def visits(first: bool):
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for at in range(0, len(rows), 1024):
                    part = rows.iloc[at : at + 1024]
                    bounds = ring_bounds(matrix(part["vector"]), centres, known)
                    order = np.argsort(-bounds, axis=1, kind="stable")
                    before = np.cumsum(known["n"].to_numpy()[order], axis=1) - known["n"].to_numpy()[order]
                    opening = np.zeros(bounds.shape, bool)
                    np.put_along_axis(opening, order, before < k + 1, axis=1)  # enough for k others
                    chosen = opening if first else ~opening & (bounds >= part["least"].to_numpy()[:, None])
                    query, place = np.nonzero(chosen)
                    yield pd.DataFrame({
                        "query_id": part["vec_id"].to_numpy()[query], "vector": part["vector"].to_numpy()[query],
                        "ring": known["ring"].to_numpy()[place], "least": part["least"].to_numpy()[query],
                    })

        return choose

    def search(queries: DataFrame, first: bool) -> DataFrame:
        chosen = queries.mapInPandas(visits(first), VISITS).withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
        chosen = chosen.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), block_count - 1)))
        keys = ["ring", "block", "group"]
        return chosen.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(lambda q, d: best_in_block(q, d, k), HITS)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = ringed.where(F.col("vec_id") % every == 0).select("vec_id", "vector").dropDuplicates(["vec_id"])
    opened = stored(search(asked.withColumn("least", F.lit(float("-inf"))), True), "first_rings")
    ranked = opened.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    least = ranked.select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    rest = search(asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))), False)
    return opened.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, factor: int = 64) -> DataFrame:
    """vec_id and vector: every component times `factor`, rounded down. Vectors with null or non-finite components become null."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.select("vec_id", F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("int"))).alias("vector"))
