"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Each vector is turned by a random rotation into more dimensions, where only the
signs stay, as packed bits, with two numbers that correct the estimate. A bound
on the estimate's error tells which vectors could be among the nearest; only for
those the inner product is computed. Queries and vectors meet in blocks of
bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import stored

BITS = 256
#: Standard errors by which an estimate may be wrong. At 3, about one in 700 is further off.
ERRORS = 3.0
BLOCK = 32_768


def nearest(vectors: DataFrame, asked: str, count: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row that the condition ``asked`` holds for, the ``count`` others of the largest inner product.

    Ties go to the smaller id. Rows without id take no part, nor do vectors that
    are null, empty, all zero, or hold a null or a non-finite number. Vectors only
    meet vectors of their own length. Of equal vectors, those with the smallest
    ids are enough to fill any answer, so a vector that very many rows share costs
    no more than others. Repeated ids can come back more than once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).alias("id"), F.expr(asked).alias("asked"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    queries = rows.where("asked").select(F.col("id").alias("query_id"), "v").dropDuplicates(["query_id"])
    rows = rows.select("id", "v").withColumn("same", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("same") <= count + 1).drop("same")
    rows, queries = stored(rows), stored(queries)
    row_blocks, query_blocks = (max(1, -(-x.count() // BLOCK)) for x in (rows, queries))
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    rows = rows.select("*", F.size("v").alias("size"), block("id", row_blocks).alias("rows"), every(query_blocks).alias("queries"))
    queries = queries.select("*", F.size("v").alias("size"), every(row_blocks).alias("rows"), block("query_id", query_blocks).alias("queries"))
    kind = vectors.schema[id_column].dataType.simpleString()
    keys = ["size", "rows", "queries"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(lambda q, r: _of_block(q, r, count), f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")


def encoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, the factor that makes a product with the signs an estimate, and the estimate's standard error for a query of length 1."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors @ _rotation(vectors.shape[1])
    bits = turned.shape[1]
    kept = np.abs(turned).sum(1) / np.sqrt(bits) / norms  # cosine of the angle between a vector and its signs
    return np.packbits(turned > 0, axis=1), norms / kept / np.sqrt(bits), norms * np.sqrt((1 - kept**2).clip(0) / kept**2 / (bits - 1))


def _rotation(size: int) -> np.ndarray:
    """Turns vectors of ``size`` numbers into BITS dimensions, or their own if they have more; the same each time."""
    bits = max(BITS, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(size).standard_normal((bits, size)))[0].T


def _of_block(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The nearest of the block's rows for each of its queries."""
    out: list[tuple] = []
    if len(rows) and len(queries):
        rows = rows.sort_values("id")
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy())
        codes, factor, error = encoded(vectors)
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        asked, points = queries["query_id"].to_numpy(), np.stack(queries["v"].to_numpy())
        turned = (points @ _rotation(points.shape[1])).astype(np.float32)
        lengths = np.linalg.norm(points, axis=1)
        few = min(len(ids), 2 * count + 1)
        for start in range(0, len(asked), 128):
            estimates = (turned[start : start + 128] @ signs.T) * factor
            for k, estimate in enumerate(estimates, start):
                own = ids == asked[k]
                estimate[own] = -np.inf
                # The count-th of some exact products is a sure lower limit for the nearest ones.
                near = np.argpartition(-estimate, few - 1)[:few]
                sure = np.sort(np.where(own[near], -np.inf, _products(vectors[near], points[k])))[::-1]
                limit = sure[count - 1] if few > count else -np.inf
                near = np.flatnonzero((estimate + ERRORS * lengths[k] * error >= limit) & ~own)
                scores = _products(vectors[near], points[k])
                best = np.lexsort((ids[near], -scores))[:count]
                out += zip([asked[k]] * len(best), ids[near][best], scores[best], strict=True)
    return pd.DataFrame(out, columns=["query_id", "id", "score"])


def _products(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Inner products, added up in one order for every vector, so that equal vectors tie."""
    return np.einsum("ij,j->i", vectors, point)
