"""Jobs about the site segments, each computed again with NumPy from the standardised features."""

import numpy as np
import pandas as pd
import pytest

from hinterland.plans import models
from hinterland.sources.workspace import Workspace


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def ws(spark):
    return Workspace.fresh(spark, "segments")


@pytest.fixture(scope="module")
def scaled(spark, base):
    """Standardised features by site."""
    return models.standardize_site_features(spark, base).toPandas().set_index("Store").astype(float).sort_index()


@pytest.fixture(scope="module")
def centres(spark, base, ws):
    found = models.train_kmeans_segments(spark, base, ws).toPandas()
    return pd.DataFrame(found["centre"].tolist(), found["centroid_id"], models.FEATURES).sort_index()


@pytest.fixture(scope="module")
def distances(scaled, centres):
    """Distance of every complete site to every centre, by centre id."""
    complete = scaled.dropna()
    apart = complete.to_numpy()[:, None] - centres[complete.columns].to_numpy()
    return pd.DataFrame(np.sqrt((apart**2).sum(axis=2)), complete.index, centres.index)


def test_features_have_mean_zero_and_deviation_one(scaled):
    assert np.allclose(scaled.mean(), 0, atol=1e-9)
    deviations = scaled.std()
    assert (np.isclose(deviations, 1) | np.isclose(deviations, 0)).all()


def test_sites_belong_to_the_nearest_centre(spark, base, ws, scaled, centres, distances):
    found = models.apply_kmeans_segments(spark, base, ws).toPandas().set_index("Store")
    segments = found["CENTROID_ID"].dropna().astype(int)
    nearest = distances.idxmin(axis=1)
    assert segments.sort_index().to_dict() == nearest.to_dict()
    means = scaled.loc[nearest.index].groupby(nearest).mean()
    assert np.allclose(means, centres.loc[means.index, means.columns])


def test_nearest_centres_in_order(spark, base, ws, distances):
    found = models.site_centroid_distances(spark, base, 3, ws).toPandas()
    assert len(found) == 3 * len(distances)
    for store, rows in found.sort_values("rank").groupby("Store"):
        expected = distances.loc[store].sort_values(kind="stable").head(3)
        assert rows["rank"].tolist() == [1, 2, 3] and rows["centroid_id"].tolist() == expected.index.tolist()
        assert np.allclose(rows["distance"], expected)


def test_cost_and_separation_of_segments(spark, base, ws, centres, distances):
    nearest = distances.idxmin(axis=1)
    cost = (distances.min(axis=1) ** 2).groupby(nearest).agg(["size", "sum"])
    found = models.kmeans_within_cost(spark, base, ws).toPandas().set_index("centroid_id").sort_index()
    assert found.index.tolist() == cost.index.tolist() and found["n_sites"].tolist() == cost["size"].tolist()
    assert np.allclose(found["sse"], cost["sum"])
    spread = distances.min(axis=1).groupby(nearest).mean()
    worst = [
        max((spread[i] + spread[j]) / np.linalg.norm(centres.loc[i] - centres.loc[j]) for j in spread.index if j != i)
        for i in spread.index
    ]
    row = models.davies_bouldin_index(spark, base, ws).first()
    assert row["n_clusters"] == len(spread) and row["davies_bouldin"] == pytest.approx(np.mean(worst))


def test_profile_of_segments(spark, base, ws, distances):
    raw = models.feature_table(spark, base, ws).toPandas().set_index("Store")[list(models.FEATURES)].astype(float)
    nearest = distances.idxmin(axis=1)
    means = raw.loc[nearest.index].groupby(nearest).mean()
    found = models.cluster_feature_profile(spark, base, ws).toPandas().dropna(subset="centroid_id")
    assert len(found) == means.size
    for r in found.itertuples():
        assert r.mean_value == pytest.approx(means.loc[r.centroid_id, r.feature]) and r.n_sites == (nearest == r.centroid_id).sum()
        assert r.overall_mean == pytest.approx(raw[r.feature].mean())
        assert r.overall_mean == 0 or r[6] == pytest.approx(r.mean_value / r.overall_mean)


def test_principal_components(spark, base, scaled):
    values, vectors = np.linalg.eigh(np.corrcoef(scaled.dropna().to_numpy(), rowvar=False))
    found = models.pca_explained_variance(spark, base).orderBy("component").toPandas()
    assert np.allclose(found["eigenvalue"], values[::-1], atol=1e-9)
    assert np.allclose(found["share"], values[::-1] / values.sum(), atol=1e-9)
    assert np.allclose(found["cumulative_share"], found["share"].cumsum())
    loadings = models.pca_loadings(spark, base).toPandas().pivot(index="feature", columns="component", values="loading")
    for component in (1, 2):
        axis = vectors[:, -component]
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert np.allclose(loadings.loc[scaled.columns, component], axis, atol=1e-7)


def test_unusual_sites(spark, base, scaled):
    found = {(r["Store"], r["feature"]): r["z"] for r in models.site_feature_outliers(spark, base, 1.5).collect()}
    long = scaled.stack()
    assert found == pytest.approx(long[long.abs() > 1.5].to_dict())


def test_most_similar_sites(spark, base, scaled):
    complete = scaled.dropna()
    found = models.similar_sites_top5(spark, base).toPandas()
    assert len(found) == len(complete) * min(5, len(complete) - 1)
    for store, rows in found.sort_values("rank").groupby("Store"):
        apart = np.sqrt(((complete - complete.loc[store]) ** 2).sum(axis=1)).drop(store)
        assert np.allclose(rows["distance"], apart.sort_values().head(5))
        assert np.allclose(rows["distance"], apart[rows["similar_store"]])
