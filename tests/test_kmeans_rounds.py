"""k-means rounds on rows made up for the tests, against NumPy, and with many centres."""

import time

import numpy as np

from hinterland.operators.kmeans import assignment_stats, fit_kmeans_by_group, identity_standardizer, KMeansModel


def test_groups_are_fitted_apart(spark):
    draw = np.random.default_rng(3)
    rows = [(f"{g}{i}", g, float(x), float(y)) for g in ("a", "b", None) for i, (x, y) in enumerate(draw.normal(size=(60, 2)))]
    models = fit_kmeans_by_group(spark.createDataFrame(rows, "id string, g string, x double, y double"), "id", "g", ["x", "y"], k=3)
    assert set(models) == {"a", "b", None}
    for group, model in models.items():
        values = np.array([(x, y) for _, g, x, y in rows if g == group])
        scaled = (values - model.standardizer.means) / model.standardizer.scales
        nearest = ((scaled[:, None] - np.array(model.centres)) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([scaled[nearest == i].mean(axis=0) for i in range(3)])
        assert np.allclose(means, model.centres, atol=1e-9)


def test_many_centres_take_little_time(spark):
    centres = tuple((i / 100, i / 100) for i in range(100))
    model = KMeansModel(identity_standardizer(["x", "y"]), centres)
    rows = spark.range(300_000).selectExpr("(id % 100) / 100D as x", "(id % 100) / 100D as y")
    start = time.monotonic()
    stats = assignment_stats(model, rows)
    classes = model.predict(rows, "class").groupBy("class").count().collect()
    assert time.monotonic() - start < 60
    assert sorted(stats) == list(range(1, 101)) and {n for n, *_ in stats.values()} == {3000}
    assert {r["count"] for r in classes} == {3000} and len(classes) == 100
