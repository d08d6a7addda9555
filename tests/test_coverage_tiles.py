"""Coverage by tiles against every point compared with every other."""

import numpy as np
from pyspark.sql import functions as F

from hinterland.operators import coverage
from test_reach import distances

POINT = "struct<lon:double,lat:double>"


def test_best_place_in_divided_tiles(spark, monkeypatch):
    """Made-up residents around one town, a few of them taken away, with copies of a place and tiles divided to the end."""
    monkeypatch.setattr(coverage, "PAIRS_TO_COMPARE", 0)
    rng = np.random.default_rng(5)
    points = [tuple(p) for p in rng.normal((-1.5, 52.5), (0.1, 0.06), (300, 2)).tolist()]
    points += points[:40]
    residents = rng.integers(-20, 300, len(points)).tolist()
    rows = [(f"P{i:03}", "x", r, p) for i, (r, p) in enumerate(zip(residents, points))]
    frame = spark.createDataFrame(rows, f"place string, authority string, residents long, point {POINT}")
    places = coverage.with_position(frame).localCheckpoint()
    gains = (distances(points, points) <= 10_000)[:, 100:] @ np.array(residents[100:])
    neighbours = coverage.neighbouring_tiles(places, 10_000)
    found = coverage.best_place(places, places.where("place >= 'P100'"), neighbours, 10_000)
    assert (found.best.place, found.gain) == (f"P{gains.argmax():03}", gains.max())


def test_owners_in_reach(spark):
    """Made-up sites of three owners; crowded tiles lie within reach, outside, and across the edge."""
    rng = np.random.default_rng(6)
    points = rng.normal((-1.5, 52.5), (0.12, 0.07), (2000, 2)).tolist()
    sites = [("abc"[i % 3], tuple(p)) for i, p in enumerate(rng.normal((-1.5, 52.5), (0.2, 0.1), (9, 2)).tolist())]
    areas = spark.createDataFrame([(i, tuple(p)) for i, p in enumerate(points)], f"place long, point {POINT}")
    owned = spark.createDataFrame([*sites, ("d", None)], f"owner string, site_point {POINT}")
    found = coverage.with_owners_in_reach(coverage.with_position(areas), owned, 10_000).select("place", F.col("owners"))
    near = distances(points, [p for _, p in sites]) <= 10_000
    expected = {i: sorted({o for (o, _), hit in zip(sites, row) if hit}) for i, row in enumerate(near) if row.any()}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_areas_shared_by_two_sites(spark, monkeypatch):
    """Made-up areas, some with unknown residents, in tiles of several steps; sites that share one area or none."""
    monkeypatch.setattr(coverage, "AREAS_PER_STEP", 100)
    rng = np.random.default_rng(7)
    points = [*map(tuple, rng.normal((-1.5, 52.5), (0.1, 0.06), (1500, 2)).tolist()), (1.0, 51.5)]
    residents = [*[None if n < 50 else n for n in rng.integers(0, 300, 1500).tolist()], None]
    places = [*map(tuple, rng.normal((-1.5, 52.5), (0.1, 0.06), (150, 2)).tolist()), (1.0, 51.51), (1.01, 51.5), (5.0, 52.5)]
    areas = spark.createDataFrame([*enumerate(zip(points, residents)), (-1, (None, 5))], f"area long, a struct<point:{POINT},residents:long>")
    sites = spark.createDataFrame([*[(f"S{i:03}", p) for i, p in enumerate(places)], ("S999", None)], f"site string, site_point {POINT}")
    found = coverage.shared_reach(areas.select("area", "a.*"), sites, 10_000)
    near = distances(places, points) <= 10_000
    expected = {}
    for a, b in zip(*np.triu_indices(len(places), 1)):
        if shared := np.flatnonzero(near[a] & near[b]).tolist():
            known = [residents[i] for i in shared if residents[i] is not None]
            expected[f"S{a:03}", f"S{b:03}"] = len(shared), sum(known) if known else None
    assert expected["S150", "S151"] == (1, None)
    assert {(r.store_a, r.store_b): (r.shared_areas, r.shared_population) for r in found.collect()} == expected
