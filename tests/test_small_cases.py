"""Small inputs built in the test with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from hinterland import census
from hinterland.functions.geo import make_point
from hinterland.functions.grid import grid_to_wgs84_scalar, reproject_grid
from hinterland.operators.catchment import catchment_profile
from hinterland.operators.reshape import pivot_counts
from hinterland.operators.spatial import within_distance_join
from hinterland.operators.update import update_from


def _areas(spark):
    # (code, lat, ts001 1, ts001 2, ts044 1, ts044 2, m, hectares)
    spec = [
        ("a1", 52.0, 170, 10, 20, 30, 1, 4.0),
        ("a2", 52.0899, 360, 0, 40, 18, 2, 6.0),
        ("a3", 52.09, 90, None, 5, 9, 3, 3.0),
        ("a4", None, 50, 0, 1, 1, 1, 1.0),
    ]
    rows = []
    for code, lat, p1, p2, h1, h2, m, ha in spec:
        r = {
            census.AREA_KEY: code,
            "TS001Code_1": p1,
            "TS001Code_2": p2,
            "TS044Code_1": h1,
            "TS044Code_2": h2,
            census.AGE_TOTAL: 171 * m,
            census.LAND_HECTARES: ha,
            "lat": lat,
        }
        for i, band in enumerate(census.AGE_BANDS):
            r[band] = m * (i + 1)
        rows.append(r)
    schema = (
        f"{census.AREA_KEY} string, TS001Code_1 bigint, TS001Code_2 bigint, TS044Code_1 bigint, "
        f"TS044Code_2 bigint, {census.AGE_TOTAL} bigint, {census.LAND_HECTARES} double, lat double, "
        + ", ".join(f"{b} bigint" for b in census.AGE_BANDS)
    )
    cols = [census.AREA_KEY, "TS001Code_1", "TS001Code_2", "TS044Code_1", "TS044Code_2", census.AGE_TOTAL, census.LAND_HECTARES, "lat", *census.AGE_BANDS]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    return df.withColumn(census.CENTROID, make_point(F.lit(0.0), F.col("lat"))).drop("lat")


def _sites(spark):
    return spark.createDataFrame(
        [("s1", 52.0, 0.0), ("s2", 52.1, 0.0), ("s3", 55.0, 0.0)],
        "store_id string, latitude double, longitude double",
    )


AS_WRITTEN = {
    "s1": dict(k10_OAs=2, K10Totalpop=540, K10PercComm=0.018519, K10NumPerHect=51.3, K10Perc0_4=0.005848,
               K10Percc5_14=6.017544, K10Percc25_44=63.052632, K10Percc45_64=99.076023, K10Percc65_84=135.099415,
               K10PercOver85=0.105263, K10L1to6Occ=108, K101to6prop=0.2),
    "s2": dict(k10_OAs=2, K10Totalpop=360, K10PercComm=0.0, K10NumPerHect=95.0, K10Perc0_4=0.005848,
               K10Percc5_14=10.017544, K10Percc25_44=105.052632, K10Percc45_64=165.076023, K10Percc65_84=225.099415,
               K10PercOver85=0.105263, K10L1to6Occ=72, K101to6prop=0.2),
}
CORRECTED = dict(K10Percc5_14=0.029240, K10Percc25_44=0.175439, K10Percc45_64=0.269006, K10Percc65_84=0.362573)


@pytest.mark.parametrize("corrected", [False, True])
def test_catchment_features_known_answers(spark, corrected):
    rows = {r["Store"]: r.asDict() for r in catchment_profile(_sites(spark), _areas(spark), corrected=corrected).collect()}
    assert set(rows) == {"s1", "s2"}  # s3 has no area in range, a4 has no centroid
    for site, expected in AS_WRITTEN.items():
        for feature, value in expected.items():
            if corrected and feature in CORRECTED:
                value = CORRECTED[feature]
            assert rows[site][feature] == pytest.approx(value, abs=1e-6), (site, feature)


def test_catchment_order_is_population_descending(spark):
    stores = [r["Store"] for r in catchment_profile(_sites(spark), _areas(spark)).collect()]
    assert stores == ["s1", "s2"]


def test_distance_join_across_antimeridian_and_pole(spark):
    a = spark.createDataFrame([("x", 179.99, 0.0), ("y", 0.0, 89.99)], "k string, lon double, lat double")
    b = spark.createDataFrame([("x2", -179.99, 0.0), ("y2", 180.0, 89.99)], "j string, lon double, lat double")
    a = a.select("k", make_point("lon", "lat").alias("p"))
    b = b.select("j", make_point("lon", "lat").alias("q"))
    pairs = within_distance_join(a, b, 2300.0, "p", "q", "j").collect()
    got = {(r["k"], r["j"]): r["distance_m"] for r in pairs}
    assert set(got) == {("x", "x2"), ("y", "y2")}
    for d in got.values():
        assert d == pytest.approx(2223.90, abs=0.01)


def test_distance_join_bound_is_inclusive_and_nulls_never_pair(spark):
    a = spark.createDataFrame([("s", 0.0, 0.0), ("n", None, None)], "k string, lon double, lat double")
    a = a.select("k", make_point("lon", "lat").alias("p"))
    b = spark.createDataFrame([("t", 0.0, 1.0)], "j string, lon double, lat double").select("j", make_point("lon", "lat").alias("q"))
    d = 2 * 6371008.8 * math.asin(math.sin(math.radians(1.0) / 2))
    assert within_distance_join(a, b, d, "p", "q", "j").count() == 1
    assert within_distance_join(a, b, d * (1 - 1e-9), "p", "q", "j").count() == 0


def test_latitude_out_of_range_fails(spark):
    df = spark.createDataFrame([(0.0, 91.0)], "lon double, lat double")
    with pytest.raises(Exception):
        df.select(make_point("lon", "lat")).collect()


def test_pivot_sparse_negative_and_null_codes(spark):
    df = spark.createDataFrame(
        [("a", 1, 3), ("a", 1, 4), ("a", -8, 0), ("b", 2, 5), ("c", None, 9)], "id string, code bigint, v bigint"
    )
    out = pivot_counts(df, "id", "code", "v", "P")
    assert out.columns == ["id", "P_minus_8", "P_1", "P_2"]
    got = {r["id"]: (r["P_minus_8"], r["P_1"], r["P_2"]) for r in out.collect()}
    assert got == {"a": (0, 7, None), "b": (None, None, 5), "c": (None, None, None)}


def test_update_takes_matched_nulls_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k bigint, v bigint")
    source = spark.createDataFrame([(1, 11), (2, None), (4, 44)], "k bigint, w bigint")
    out = update_from(target, source, "k", {"v": "w"}, matched_col="m")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 11, True), (2, None, True), (3, 30, False)]


def test_update_fails_on_two_source_rows(spark):
    target = spark.createDataFrame([(1, 10)], "k bigint, v bigint")
    source = spark.createDataFrame([(1, 11), (1, 12)], "k bigint, w bigint")
    with pytest.raises(Exception):
        update_from(target, source, "k", {"v": "w"}).collect()


def test_reprojection_control_point(spark):
    df = spark.createDataFrame([(651409.903, 313177.270), (None, 1.0)], "x double, y double")
    rows = reproject_grid(df).collect()
    assert rows[0]["latitude"] == pytest.approx(52.65797859, abs=1e-7)
    assert rows[0]["longitude"] == pytest.approx(1.71605199, abs=1e-7)
    lat, lon = grid_to_wgs84_scalar(651409.903, 313177.270)
    assert rows[0]["latitude"] == pytest.approx(lat, abs=1e-9)
    assert rows[0]["longitude"] == pytest.approx(lon, abs=1e-9)
    assert rows[1]["latitude"] is None and rows[1]["longitude"] is None
