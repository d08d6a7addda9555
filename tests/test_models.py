"""K-means, PCA, Davies-Bouldin and nearest vectors against NumPy and hand answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hinterland.operators.kmeans import (
    assignment_stats,
    davies_bouldin,
    fit_kmeans,
    fit_standardizer,
    identity_standardizer,
    model_points,
    seed_centres,
)
from hinterland.operators.pca import fit_pca
from hinterland.operators.similarity import nearest_vectors

COLS = ["f1", "f2", "f3"]


@pytest.fixture()
def square(spark):
    return spark.createDataFrame(
        [("p1", 0.0, 0.0, 5.0), ("p2", 0.0, 2.0, 5.0), ("p3", 10.0, 0.0, 5.0), ("p4", 10.0, 2.0, 5.0)],
        "id string, f1 double, f2 double, f3 double",
    )


def test_standardized_first_row(square):
    std = fit_standardizer(square, COLS)
    z = std.transform(square).where(F.col("id") == "p1").collect()[0]
    assert (z["f1"], z["f2"], z["f3"]) == pytest.approx((-0.866025, -0.866025, 0.0), abs=1e-6)


def test_unscaled_two_clusters(square):
    model = fit_kmeans(square, "id", COLS, k=2, standardize=False, seed=1)
    centres = sorted(model.centres)
    assert centres[0] == pytest.approx((0.0, 1.0, 5.0))
    assert centres[1] == pytest.approx((10.0, 1.0, 5.0))
    stats = assignment_stats(model, square)
    assert sum(s[2] for s in stats.values()) == pytest.approx(4.0)
    n, db = davies_bouldin(model, square)
    assert n == 2 and db == pytest.approx(0.2)


def test_pca_scores_and_variance_shares(square):
    model = fit_pca(square, COLS, 2, standardize=False)
    scores = sorted(tuple(round(x, 9) for x in r) for r in model.project(square).collect())
    assert scores == [(-5.0, -1.0), (-5.0, 1.0), (5.0, -1.0), (5.0, 1.0)]
    total = sum(model.all_eigenvalues)
    assert model.variances[0] / total == pytest.approx(25 / 26)
    assert model.variances[1] / total == pytest.approx(1 / 26)


def _random_points(spark, n=200, d=5, seed=3, dup=10):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)) * np.arange(1, d + 1)
    x[-dup:] = x[0]  # repeated vectors
    rows = [(f"r{i:04d}", *map(float, v)) for i, v in enumerate(x)]
    cols = [f"f{j}" for j in range(d)]
    return spark.createDataFrame(rows, "id string, " + ", ".join(f"{c} double" for c in cols)), cols, x


def test_kmeans_laws_hold(spark):
    df, cols, x = _random_points(spark)
    model = fit_kmeans(df, "id", cols, k=6, seed=7)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    c = np.array(model.centres)
    labels = np.argmin(((z[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    for j in range(len(c)):
        members = z[labels == j]
        if len(members):
            assert np.allclose(members.mean(axis=0), c[j], atol=1e-9)
    pred = {r["id"]: r["CENTROID_ID"] for r in model.predict(df).collect()}
    assert [pred[f"r{i:04d}"] - 1 for i in range(len(x))] == list(labels)


def test_seeding_ignores_partitioning_and_never_repeats_a_vector(spark):
    df, cols, _ = _random_points(spark)
    pts = model_points(df, "id", identity_standardizer(cols))
    a = seed_centres(pts, 8, seed=5)["__all__"]
    b = seed_centres(pts.repartition(7), 8, seed=5)["__all__"]
    assert a == b
    vectors = [tuple(v) for _, v in a]
    assert len(set(vectors)) == len(vectors)


def test_too_few_distinct_vectors_fails(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "id string, f1 double")
    with pytest.raises(ValueError):
        fit_kmeans(df, "id", ["f1"], k=3, standardize=False)


def test_pca_matches_numpy_eigh(spark):
    df, cols, x = _random_points(spark, n=300, d=6)
    model = fit_pca(df, cols, 3)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(values)[::-1]
    assert np.allclose(model.all_eigenvalues, values[order], atol=1e-9)
    for i in range(3):
        v = vectors[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(model.loadings[i], v, atol=1e-8)
        assert np.isclose(np.linalg.norm(model.loadings[i]), 1.0)


def test_nearest_vectors_match_brute_force(spark):
    df, cols, x = _random_points(spark, n=150, d=4)
    pts = df.select(F.col("id"), F.array(*[F.col(c) for c in cols]).alias("v"))
    got = {(r["id"], r["rank"]): (r["neighbour"], r["distance"]) for r in nearest_vectors(pts, "id", "v", 5).collect()}
    ids = [f"r{i:04d}" for i in range(len(x))]
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    for i, qid in enumerate(ids):
        order = sorted((d[i, j], ids[j]) for j in range(len(x)) if j != i)[:5]
        for rank, (dist, nid) in enumerate(order, start=1):
            g = got[(qid, rank)]
            assert g[1] == pytest.approx(dist, abs=1e-9)
            assert g[0] == nid


def test_parallel_seeding_obeys_the_laws(spark):
    df, cols, x = _random_points(spark, n=200, d=4)
    model = fit_kmeans(df, "id", cols, k=5, init="parallel", seed=3)
    assert model.k == 5
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    c = np.array(model.centres)
    labels = np.argmin(((z[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    for j in range(len(c)):
        members = z[labels == j]
        if len(members):
            assert np.allclose(members.mean(axis=0), c[j], atol=1e-6)


def test_sweep_has_every_combination_once(spark, data_dir):
    from hinterland.plans.models import kmeans_sweep

    rows = kmeans_sweep(spark, str(data_dir / "sf0.01")).collect()
    keys = {(r["k"], r["standardized"], r["init"]) for r in rows}
    assert len(rows) == len(keys) == 44
    assert all(r["cost"] is not None and r["cost"] >= 0 for r in rows)
    for std in (True, False):
        for init in ("kmeans++", "random"):
            costs = [r["cost"] for r in sorted(rows, key=lambda r: r["k"]) if r["standardized"] == std and r["init"] == init]
            assert costs[-1] <= costs[0]
