"""New sites, compared collections, class mixes, revisions and stability against brute force."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hinterland import census
from hinterland.functions.geo import EARTH_RADIUS_M
from hinterland.plans import models, reach, revision
from hinterland.plans.catchments import catchment_features_10km
from hinterland.plans.common import Inputs
from hinterland.sources.workspace import Workspace


def distances(a, b):
    """Metres between every two points, given as (longitude, latitude)."""
    (lon1, lat1), (lon2, lat2) = np.radians(np.array(a, float).reshape(-1, 2)).T, np.radians(np.array(b, float).reshape(-1, 2)).T
    lon1, lat1 = lon1[:, None], lat1[:, None]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def greedy(areas, sites, n):
    """Areas (code, authority, residents, point) chosen by trying every candidate in every step."""
    areas = sorted(areas)
    points, residents = [a[3] for a in areas], np.array([a[2] for a in areas])
    near = distances(points, points) <= 10_000
    reached = (distances(points, sites) <= 10_000).any(axis=1) if sites else np.zeros(len(areas), bool)
    rows = []
    for step in range(1, n + 1):
        gains = (near & ~reached) @ residents
        best = int(gains.argmax())
        if gains[best] <= 0:
            break
        new = near[best] & ~reached
        reached |= new
        rows.append((step, areas[best][0], areas[best][1], int(new.sum()), int(gains[best]), int(residents[reached].sum())))
    return rows


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def areas(inputs):
    return reach.located_areas(inputs)


def with_points(frame):
    return [(r.longitude, r.latitude) for r in frame.where("latitude is not null and longitude is not null").collect()]


def test_new_sites(spark, inputs, areas, data_dir):
    rows = [(*r[:3], tuple(r[3])) for r in areas.collect()]
    found = list(map(tuple, reach.plan_new_sites(spark, str(data_dir / "sf0.001")).collect()))
    assert len(found) == 10
    assert found == greedy(rows, with_points(inputs.shops), 10)


def test_new_sites_ties_and_stop(spark, inputs):
    """Made-up areas on two lines: equal gains, areas without residents, and copies of a place."""
    rows = [(f"A{i:02}", "x", 10 * (i % 4), (0.05 * (i % 13), 50.0 + i // 13)) for i in range(26)]
    rows += [("B1", "y", 30, (9.0, 40.0)), ("B0", "y", 30, (9.0, 40.0)), ("C", "z", 0, (20.0, 40.0))]
    made = spark.createDataFrame(rows, f"{census.AREA_KEY} string, {census.AUTHORITY} string, residents long, {census.CENTROID} struct<lon:double,lat:double>")
    none = inputs.shops.where("false")
    found = reach.plan_sites(made, none, 50)
    assert found == greedy(rows, [], 50) and 3 < len(found) < 50
    assert reach.plan_sites(made.where("false"), none) == []


def test_collections(spark, inputs, areas, data_dir):
    sites = inputs.raw("collection_sites")
    names = sorted(r[0] for r in sites.where("latitude is not null").select("collection").distinct().collect())
    rows = areas.collect()
    points, residents = [tuple(r[3]) for r in rows], np.array([r.residents for r in rows])
    hit = {n: (distances(points, with_points(sites.where(F.col("collection") == n))) <= 10_000).any(axis=1) for n in names}
    expected = [
        (a, b, int((hit[a] & hit[b]).sum()), int(residents[hit[a] & hit[b]].sum()), int(residents[hit[a] & ~hit[b]].sum()), int(residents[~hit[a] & hit[b]].sum()))
        for a, b in combinations(names, 2)
    ]
    assert sorted(map(tuple, reach.collection_reach_comparison(spark, str(data_dir / "sf0.001")).collect())) == expected


def test_collections_that_share_nothing(spark, areas):
    """One made-up collection reaches no area at all, and one has no coordinates."""
    rows = [("1", "far", 60.0, -170.0), ("2", "near", *areas.select(F.col(f"{census.CENTROID}.lat"), F.col(f"{census.CENTROID}.lon")).first()), ("3", "lost", None, None)]
    sites = spark.createDataFrame(rows, "site_id string, collection string, latitude double, longitude double")
    (row,) = reach.compare_reach(sites, areas).collect()
    assert tuple(row)[:5] == ("far", "near", 0, 0, 0) and row.population_only_b > 0


def test_class_mix(spark, data_dir):
    base, ws = str(data_dir / "sf0.001"), Workspace.fresh(spark, "mix")
    rows = reach.catchment_class_mix(spark, base, ws).collect()
    features = {r.Store: r for r in catchment_features_10km(spark, base, ws).collect()}
    assert {r.store_id for r in rows} == set(features)
    for store, feature in features.items():
        own = [r for r in rows if r.store_id == store]
        assert len({r.area_class for r in own}) == len(own)
        assert sum(r.n_areas for r in own) == feature.k10_OAs
        assert sum(r.population or 0 for r in own) == (feature.K10Totalpop or 0)
        assert abs(sum(r.share or 0 for r in own) - 1) < 1e-9
    classes = {r[0]: r.area_class for r in ws.table("area_classes").collect()}
    pairs = Inputs(spark, base).pairs().select("_site", census.AREA_KEY).collect()
    counts = {}
    for site, area in pairs:
        counts[site, classes[area]] = counts.get((site, classes[area]), 0) + 1
    assert {(r.store_id, r.area_class): r.n_areas for r in rows} == counts


def test_revision_changes_only_what_it_reaches(spark, data_dir):
    base, ws = str(data_dir / "sf0.001"), Workspace.fresh(spark, "revision")
    inputs = Inputs(spark, base)
    before = {r.Store: tuple(r) for r in catchment_features_10km(spark, base, ws).collect()}
    counts = ws.save(inputs.area_counts, "area_counts")
    ws.save(inputs.conflated, "PVT_Conflated")
    # One area is revised and one loses a topic; a site out of their reach gets a mark that must stay.
    pairs = [tuple(r) for r in inputs.pairs().select("_site", census.AREA_KEY).collect()]
    one = min(a for _, a in pairs)
    reached = {s for s, a in pairs if a == one}
    two = min(a for s, a in pairs if s in reached and a != one)
    reached |= {s for s, a in pairs if a == two}
    far = min(set(before) - reached)
    ws.save(ws.table("K10Raw").withColumn("K10PercComm", F.when(F.col("Store") == far, 77.0).otherwise(F.col("K10PercComm"))), "K10Raw")
    more = F.when(F.col("output_areas") == one, F.col("observation") + 5).otherwise(F.col("observation"))
    release = counts.withColumn("observation", more).where((F.col("output_areas") != two) | (F.col("topic") != "TS063"))

    fresh = Inputs(spark, base)
    fresh.area_counts = release
    expected = {r.Store: tuple(r) for r in fresh.features(order=False).collect()}
    rows = {r.Store: tuple(r) for r in revision.apply_census_revision(spark, base, ws, release).collect()}
    assert rows.pop(far)[3] == 77.0
    expected.pop(far)
    assert rows.keys() == expected.keys()
    for store, (_, *features, changed) in rows.items():
        assert features == pytest.approx(expected[store][1:], rel=1e-9)
        assert changed == (expected[store][1:] != pytest.approx(before[store][1:], rel=1e-9))
    assert any(r[-1] for r in rows.values())
    assert ws.table("PVT_Conflated").exceptAll(fresh.conflated.select(*ws.table("PVT_Conflated").columns)).isEmpty()
    again = revision.apply_census_revision(spark, base, ws, release).collect()
    assert len(again) == len(rows) + 1 and not any(r.changed for r in again)


def test_stability(spark, data_dir):
    base = str(data_dir / "sf0.01")
    rows = models.segment_stability(spark, base, k=4).collect()
    regions = {r.store_id: r.region for r in Inputs(spark, base).shops.collect()}
    assert {r.left_out_region for r in rows} == {regions[r.Store] for r in rows}
    for left_out in {r.left_out_region for r in rows}:
        own = [r for r in rows if r.left_out_region == left_out]
        assert left_out not in {regions[r.Store] for r in own}
        assert len({r.refit_cluster for r in own}) == 4
        for r in own:
            a, b = ({o.Store for o in own if o[i] == r[i]} for i in (2, 3))
            assert r.agreement == pytest.approx(len(a & b) / len(a | b))
