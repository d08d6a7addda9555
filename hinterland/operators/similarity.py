"""Exact nearest neighbours among feature vectors, without comparing all pairs.

Vectors are projected onto their three leading principal axes. Projection
onto orthonormal axes never lengthens a distance, so every vector within
``R`` of a query lies within ``R`` of it in the projection too. Projected
points are bucketed into cubes of side ``R`` and joined on neighbouring
cubes (the same cell join as the geographic distance join); the exact
distance then keeps pairs within ``R``. A query with at least ``n``
neighbours within ``R`` has its exact top ``n``. Queries that do not are
retried with ``R`` doubled, until ``R`` exceeds the diameter of the data.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.operators.kmeans import squared_distance
from hinterland.operators.spatial import cell_join
from hinterland.session import ensure_checkpoint_dir

PROJECTED_DIMS = 3


def _principal_axes(points: DataFrame, vec: str, dim: int) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Mean, top axes (rows), bounding-box diameter and count, from one aggregate."""
    v = F.col(vec)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dim):
        aggs += [F.avg(v[i]).alias(f"m{i}"), F.min(v[i]).alias(f"lo{i}"), F.max(v[i]).alias(f"hi{i}")]
        for j in range(i, dim):
            aggs.append(F.sum(v[i] * v[j]).alias(f"p{i}_{j}"))
    row = points.agg(*aggs).collect()[0]
    n = row["n"]
    if n == 0:
        return np.zeros(dim), np.eye(dim)[:PROJECTED_DIMS], 0.0, 0
    mean = np.array([row[f"m{i}"] for i in range(dim)])
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    axes = vectors[:, np.argsort(values)[::-1]].T[: min(PROJECTED_DIMS, dim)]
    if axes.shape[0] < PROJECTED_DIMS:
        axes = np.vstack([axes, np.zeros((PROJECTED_DIMS - axes.shape[0], dim))])
    diameter = math.sqrt(sum((row[f"hi{i}"] - row[f"lo{i}"]) ** 2 for i in range(dim)))
    return mean, axes, diameter, n


def _project(vec: Column, axes: np.ndarray, mean: np.ndarray) -> list[Column]:
    out = []
    for a in axes:
        s = F.lit(0.0)
        for i, (w, m) in enumerate(zip(a, mean)):
            if w != 0:
                s = s + (vec[i] - F.lit(float(m))) * F.lit(float(w))
        out.append(s)
    return out


def nearest_vectors(
    points: DataFrame,
    key: str,
    vec: str,
    n: int = 5,
    start_fraction: float = 1.0 / 64.0,
) -> DataFrame:
    """``key, rank, neighbour, distance``: each point's ``n`` nearest other points.

    Euclidean distance; ties by neighbour key ascending; a point is never
    its own neighbour; fewer rows when there are fewer other points.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    first = points.select(F.size(F.col(vec)).alias("d")).limit(1).collect()
    if not first:
        return spark.createDataFrame([], f"{key} string, rank bigint, neighbour string, distance double")
    dim = first[0]["d"]
    mean, axes, diameter, count = _principal_axes(points, vec, dim)
    target = min(n, count - 1)
    if target <= 0:
        return spark.createDataFrame([], f"{key} string, rank bigint, neighbour string, distance double")
    proj = _project(F.col(vec), axes, mean)
    cands = points.select(F.col(key).alias("_c"), F.col(vec).alias("_cv"), *[p.alias(f"_cp{i}") for i, p in enumerate(proj)])
    cands = cands.checkpoint()
    queries = cands.select(F.col("_c").alias("_q"), F.col("_cv").alias("_qv"), *[F.col(f"_cp{i}").alias(f"_qp{i}") for i in range(PROJECTED_DIMS)])
    radius = max(diameter * start_fraction, 1e-9)
    done: list[DataFrame] = []
    while True:
        final = radius >= diameter
        size = max(radius, 1e-9) * (1 + 1e-9)
        pairs = cell_join(
            queries,
            cands,
            [F.col(f"_qp{i}") for i in range(PROJECTED_DIMS)],
            [F.col(f"_cp{i}") for i in range(PROJECTED_DIMS)],
            size,
            "_c",
        )
        pairs = pairs.where(F.col("_q") != F.col("_c")).withColumn(
            "distance", F.sqrt(squared_distance(F.col("_qv"), F.col("_cv")))
        )
        if not final:
            pairs = pairs.where(F.col("distance") <= F.lit(float(radius)))
        w = Window.partitionBy("_q").orderBy(F.col("distance"), F.col("_c"))
        top = (
            pairs.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= n)
            .select(F.col("_q").alias(key), "rank", F.col("_c").alias("neighbour"), "distance")
            .checkpoint()
        )
        if final:
            done.append(top)
            break
        full = top.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= target).select(key)
        done.append(top.join(full, key, "left_semi"))
        queries = queries.join(full.withColumnRenamed(key, "_q"), "_q", "left_anti").checkpoint()
        if queries.isEmpty():
            break
        radius *= 2.0
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out
