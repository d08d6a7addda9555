"""The cell-based distance join equals a brute-force comparison anywhere on the globe."""

import numpy as np
import pytest

from hinterland.functions.geo import EARTH_RADIUS_M, make_point
from hinterland.operators.spatial import within_distance_join


def _brute(a, b, radius):
    lat1, lon1 = np.radians(a[:, 1])[:, None], np.radians(a[:, 0])[:, None]
    lat2, lon2 = np.radians(b[:, 1])[None, :], np.radians(b[:, 0])[None, :]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    d = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
    return d


@pytest.mark.parametrize("seed,radius", [(1, 5_000.0), (2, 250_000.0), (3, 3_000_000.0), (4, 15_000_000.0)])
def test_join_matches_brute_force(spark, seed, radius):
    rng = np.random.default_rng(seed)
    # Points spread over the globe, plus clusters at both poles and on the antimeridian.
    def points(n):
        lon = rng.uniform(-180, 180, n)
        lat = np.degrees(np.arcsin(rng.uniform(-1, 1, n)))
        extra_lon = np.concatenate([rng.uniform(-180, 180, 10), rng.uniform(179.9, 180, 5), rng.uniform(-180, -179.9, 5)])
        extra_lat = np.concatenate([rng.uniform(89.95, 90, 5), rng.uniform(-90, -89.95, 5), rng.uniform(-1, 1, 10)])
        return np.column_stack([np.concatenate([lon, extra_lon]), np.concatenate([lat, extra_lat])])

    a, b = points(80), points(300)
    da = spark.createDataFrame([(f"a{i}", float(x), float(y)) for i, (x, y) in enumerate(a)], "k string, lon double, lat double")
    db = spark.createDataFrame([(f"b{i}", float(x), float(y)) for i, (x, y) in enumerate(b)], "j string, lon double, lat double")
    da = da.select("k", make_point("lon", "lat").alias("p"))
    db = db.select("j", make_point("lon", "lat").alias("q"))
    got = {(r["k"], r["j"]) for r in within_distance_join(da, db, radius, "p", "q", "j").collect()}
    d = _brute(a, b, radius)
    sure_in = {(f"a{i}", f"b{j}") for i, j in zip(*np.where(d <= radius * (1 - 1e-9)))}
    maybe = {(f"a{i}", f"b{j}") for i, j in zip(*np.where(d <= radius * (1 + 1e-9)))}
    assert sure_in <= got <= maybe
