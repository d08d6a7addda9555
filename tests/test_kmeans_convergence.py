"""k-means runs until its centres are the means of their members."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hinterland.operators import kmeans
from hinterland.operators.kmeans import fit_kmeans


def test_centres_are_means_after_many_rounds(spark):
    rows = spark.range(1500).select(
        F.col("id").cast("string").alias("site"), *[(F.abs(F.xxhash64("id", F.lit(j))) % 1_000_003).cast("double").alias(f"f{j}") for j in range(2)]
    )
    model = fit_kmeans(rows, "site", ["f0", "f1"], k=6, standardize=False, seed=1)
    members = {c: [] for c in range(6)}
    for r in rows.collect():
        point = (r.f0, r.f1)
        members[min(range(6), key=lambda c: sum((a - b) ** 2 for a, b in zip(point, model.centres[c])))].append(point)
    for c, points in members.items():
        assert model.centres[c] == pytest.approx([sum(x) / len(points) for x in zip(*points)], rel=1e-9)
    with pytest.raises(RuntimeError):
        fit_kmeans(rows, "site", ["f0", "f1"], k=6, standardize=False, seed=1, max_iter=2)


def test_late_rounds_compare_few_points_and_stay_exact(spark, monkeypatch):
    passes, narrow = [], kmeans._narrow
    monkeypatch.setattr(kmeans, "_narrow", lambda *args: passes.append(1) or narrow(*args))
    rng = np.random.default_rng(5)
    points = {"a": rng.random((9000, 3)), "b": rng.random((5000, 3))}
    rows = [(f"{g}{i}", g, v.tolist()) for g, vs in points.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "_id string, _group string, _v array<double>")
    found, rounds = kmeans.lloyd(df, {g: vs[:12].tolist() for g, vs in points.items()})
    assert len(passes) < rounds / 2
    for group, vectors in points.items():
        centres = vectors[:12].copy()
        for _ in range(rounds):
            nearest = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        assert np.allclose(found[group], centres, rtol=0, atol=1e-9)
