"""Area classes obey the laws of k-means, checked with NumPy."""

import numpy as np
import pytest

from hinterland.operators.kmeans import fit_kmeans
from hinterland.plans.area_classes import area_variables, classify_census_areas, kmeans_parallel_seeding
from hinterland.plans.geography import reproject_area_centroids
from hinterland.sources.workspace import Workspace


def _nearest(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def test_classes_are_the_nearest_of_their_means(spark, data_dir):
    found = classify_census_areas(spark, str(data_dir / "sf0.001")).toPandas()
    variables = found[list(area_variables())]
    complete = variables.notna().all(axis=1)
    assert (found["area_class"].notna() == complete).all()
    assert np.allclose(variables.min(), 0) and np.allclose(variables.max(), 1)
    points, classes = variables[complete].to_numpy(), found["area_class"][complete].to_numpy(int)
    centres = np.array([points[classes == c].mean(axis=0) for c in range(1, 11)])
    assert (_nearest(points, centres) + 1 == classes).all()


def test_many_classes_are_means_of_their_members(spark, data_dir):
    ws = Workspace.fresh(spark, "fine")
    rows = kmeans_parallel_seeding(spark, str(data_dir / "sf0.01"), ws).orderBy("centroid_id").toPandas()
    assert rows["centroid_id"].tolist() == list(range(1, 101))
    points = ws.table("area_variables_scaled").toPandas()[list(area_variables())].dropna().to_numpy()
    centres = np.array(rows["centre"].tolist())
    nearest = _nearest(points, centres)
    assert np.bincount(nearest, minlength=100).tolist() == rows["n_areas"].tolist()
    for i in np.unique(nearest):
        assert np.abs(points[nearest == i].mean(axis=0) - centres[i]).max() < 1e-9


@pytest.mark.parametrize("distinct", [20, 23])
def test_barely_enough_distinct_vectors_are_fitted(spark, distinct):
    rows = spark.range(distinct * 30).selectExpr("cast(id as string) as id", f"double(pow(id % {distinct}, 2)) as x", "1.0d as y")
    model = fit_kmeans(rows, "id", ["x", "y"], k=20, standardize=False, init="parallel", seed=1)
    points = np.unique(np.array(rows.select("x", "y").collect()), axis=0)
    assert len(np.unique(_nearest(points, np.array(model.centres)))) == len(model.centres) == 20
    with pytest.raises(ValueError):
        fit_kmeans(rows, "id", ["x", "y"], k=distinct + 1, standardize=False, init="parallel", seed=1)


def test_reprojected_centroids_are_written(spark, data_dir):
    ws = Workspace.fresh(spark, "centroids")
    returned = reproject_area_centroids(spark, str(data_dir / "sf0.001"), ws)
    written = ws.table("area_centroids")
    assert {"x", "y", "latitude", "longitude"} <= set(written.columns)
    assert written.count() == returned.count() > 0
