"""Skew handling, ring search, chunked expansion, CSV round trips, workspaces and stream restarts."""

import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hinterland.functions.geo import make_point
from hinterland.operators.catchment import site_points
from hinterland.operators.quality import expand_counted_groups
from hinterland.operators.spatial import nearest_neighbour, within_distance_join
from hinterland.plans.common import Inputs
from hinterland.sources.tables import csv_export, csv_load, csv_read_back, normalize_headers
from hinterland.sources.workspace import Workspace
from hinterland.streaming import jobs as streaming


def _pairs(inputs, rows_per_task):
    sites = site_points(inputs.shops)
    return {
        (r["_site"], r["Output_Areas"])
        for r in within_distance_join(sites, inputs.attached, 10_000.0, "_site_point", "centroid", "Output_Areas", rows_per_task=rows_per_task).collect()
    }


def test_salted_hot_cells_give_the_same_pairs(spark, data_dir):
    inputs = Inputs(spark, str(data_dir / "sf0.001"))
    assert _pairs(inputs, 3) == _pairs(inputs, 10**9)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def test_ring_search_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    q = [(f"q{i}", float(rng.uniform(-5, 2)), float(rng.uniform(50, 56))) for i in range(60)]
    c = [(f"c{i}", float(rng.uniform(-5, 2)), float(rng.uniform(50, 56))) for i in range(7)]
    qdf = spark.createDataFrame(q, "k string, lon double, lat double").select("k", make_point("lon", "lat").alias("p"))
    cdf = spark.createDataFrame(c, "j string, lon double, lat double").select("j", make_point("lon", "lat").alias("pc"))
    got = {r["k"]: (r["j"], r["distance_m"]) for r in nearest_neighbour(qdf, cdf, "k", "p", "j", "pc", start_radius_m=1_000.0).collect()}
    for k, lon, lat in q:
        d = [(_haversine(lat, lon, clat, clon), j) for j, clon, clat in c]
        best = min(d)
        assert got[k][0] == best[1]
        assert got[k][1] == pytest.approx(best[0], rel=1e-12)


def test_chunked_expansion_restores_every_copy(spark):
    groups = spark.createDataFrame([("a", 5), ("b", 1), ("c", 3)], "v string, k bigint")
    rows = expand_counted_groups(groups, "k", "i", chunk=2).collect()
    got = sorted((r["v"], r["i"]) for r in rows)
    assert got == [("a", i) for i in range(5)] + [("b", 0)] + [("c", i) for i in range(3)]


def test_csv_load_handles_bom_crlf_quotes_and_spaces(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up site rows for the test, with the traits of a hand-made spreadsheet export.
    text = "\ufeffStoreID,Store Name,Addr1,Latitude\r\nSX1,Corner Shop ,\"1, High St\",52.5\r\nsx2,O’Brien’s,,51.25\r\n"
    (folder / "sites.csv").write_text(text, encoding="utf-8")
    df = normalize_headers(csv_load(spark, str(folder / "sites.csv")))
    assert df.columns == ["StoreID", "Store_Name", "Addr1", "Latitude"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("SX1", "Corner Shop ", "1, High St", 52.5), ("sx2", "O’Brien’s", None, 51.25)]


def test_csv_export_round_trip_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(
        [("a ", ' say "hi", ok', 1.5, 0.1, 52.0), ("b", "", None, None, None)],
        "k string, t string, x double, lon double, lat double",
    ).withColumn("geom", make_point("lon", "lat"))
    csv_export(df, f"{folder}/out")
    schema = "k string, t string, x double, lon double, lat double, geom string"
    from pyspark.sql.types import _parse_datatype_string

    back = csv_read_back(spark, f"{folder}/out", _parse_datatype_string(schema)).collect()
    got = sorted(tuple(r) for r in back)
    assert got == [("a ", ' say "hi", ok', 1.5, 0.1, 52.0, "POINT(0.1 52.0)"), ("b", "", None, None, None, None)]


def test_normalize_headers_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_headers(df)


def test_create_only_save_fails_the_second_time(spark):
    ws = Workspace.fresh(spark, "t")
    df = spark.range(3)
    ws.save(df, "once", mode="create")
    with pytest.raises(Exception):
        ws.save(df, "once", mode="create")
    assert ws.save(df, "once", mode="replace").count() == 3


def test_stopped_write_leaves_the_table(spark, monkeypatch):
    ws = Workspace.fresh(spark, "t")
    ws.save(spark.range(3), "numbers")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Workspace, "_commit", stop)
        ws.save(spark.range(9), "numbers")
    assert ws.table("numbers").count() == 3
    # A table may be replaced by what is read from it.
    assert ws.save(ws.table("numbers").where("id > 0"), "numbers").count() == 2
    assert ws.save(spark.range(5), "numbers", mode="append").count() == 7
    assert spark.table(ws.qualified("numbers")).count() == 7
    assert ws.tables() == ["numbers"]
    ws.drop("numbers")
    assert not ws.exists("numbers") and ws.tables() == []


def test_cut_commit_does_not_count(spark):
    ws = Workspace.fresh(spark, "t")
    ws.save(spark.range(3), "numbers")
    number, folders = ws._latest("numbers")
    fs, path = ws._hadoop(f"{ws._commits('numbers')}/{number + 1}")
    fs.create(path, False).close()
    assert ws.table("numbers").count() == 3
    assert ws.save(spark.range(4), "numbers").count() == 4


def test_census_stream_takes_late_files_and_new_codes(spark, data_dir, tmp_path):
    """The sink keeps one row per area while files arrive, with a category that the first run had not seen."""
    counts = spark.read.parquet(str(data_dir / "sf0.001" / "area_counts.parquet")).where("topic = 'TS001'")
    late = (F.col("category_code") == 2) | (F.xxhash64("output_areas") % 3 == 0)
    ws, source = Workspace.fresh(spark, "stream"), str(tmp_path / "area_counts.parquet")

    def expected(rows):
        return sorted(map(tuple, rows.groupBy("output_areas").pivot("category_code").agg(F.sum("observation")).collect()), key=repr)

    counts.where(~late).write.parquet(source)
    first = streaming.stream_census_pivot(spark, str(tmp_path), ws)
    assert sorted(map(tuple, first.collect()), key=repr) == expected(counts.where(~late))
    counts.where(late).write.mode("append").parquet(source)
    for _ in range(2):  # the second time no file has arrived
        found = streaming.stream_census_pivot(spark, str(tmp_path), ws)
        assert sorted(map(tuple, found.collect()), key=repr) == expected(counts)
        assert spark.table(ws.qualified("census_pivot_sink")).count() == counts.select("output_areas").distinct().count()
