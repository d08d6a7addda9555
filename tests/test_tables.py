"""Schema alignment, projection, update-all, loading a set of tables and pivot discovery."""

import pytest
from pyspark.sql import functions as F

from hinterland.operators.reshape import conflate, order_results, pivot_categories, project
from hinterland.operators.update import add_columns, align_schema, update_all_from
from hinterland.sources.tables import header_report, load_manifest, normalize_name
from hinterland.sources.workspace import Workspace


def test_add_columns_is_idempotent_and_keeps_existing(spark):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    once = add_columns(df, {"V": "double", "w": "double"})
    assert once.columns == ["k", "v", "w"]
    assert add_columns(once, {"w": "double"}).columns == once.columns


def test_align_schema_adds_missing_source_columns_in_order(spark):
    target = spark.createDataFrame([("a", 1)], "id string, x bigint")
    source = spark.createDataFrame([("d", "a", 5, 2.5)], "meta string, ID string, y bigint, z double")
    out = align_schema(target, source, exclude=["meta"])
    assert out.columns == ["id", "x", "y", "z"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "bigint", "bigint", "double"]
    assert out.collect()[0]["y"] is None
    assert align_schema(out, source, exclude=["meta"]).columns == out.columns
    assert align_schema(target, source, exclude=["meta"], max_columns=1).columns == ["id", "x", "y"]


def test_update_all_from_uses_shared_columns(spark):
    target = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "id string, x bigint, y bigint")
    source = spark.createDataFrame([("a", None, "m"), ("c", 9, "n")], "code string, x bigint, meta string")
    out = update_all_from(target, source, ("id", "code"), exclude=["meta"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", None, 10), ("b", 2, 20)]


def test_project_checks_names_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a bigint, b bigint, c bigint")
    assert project(df, exclude=["B"], rename={"c": "see"}).columns == ["a", "see"]
    with pytest.raises(ValueError):
        project(df, exclude=["nope"])


def test_conflate_drops_areas_missing_anywhere(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, p bigint")
    b = spark.createDataFrame([("x", "m", 5)], "code string, meta string, q bigint")
    out = conflate(a, "k", [(b, "code", ["meta"])])
    assert [tuple(r) for r in out.collect()] == [("x", 1, 5)]


def test_pivot_categories_sorted_without_null(spark):
    df = spark.createDataFrame([(3,), (None,), (-8,), (3,), (1,)], "c bigint")
    assert pivot_categories(df, "c") == [-8, 1, 3]


def test_order_results(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 2)], "s string, n bigint")
    assert [r["s"] for r in order_results(df, [F.desc("n"), "s"]).collect()] == ["a", "c", "b"]


def test_header_rules():
    assert normalize_name("Residence type (2 categories) Code") == "Residence_type__2_categories__Code"
    assert normalize_name("Café") == "Caf_"
    rows = header_report("t", ["a b", "A-B", "c"])
    assert [r[4] for r in rows] == [True, True, False]


def test_load_manifest_counts_rows_and_rejects_collisions(spark):
    ws = Workspace.fresh(spark, "load")
    a = spark.createDataFrame([(1, "x"), (1, "x")], "`Store ID` int, name string")
    out = {r["table_name"]: r["row_count"] for r in load_manifest(ws, {"Shops": a}).collect()}
    assert out == {"shops": 2}
    stored = ws.table("shops")
    assert stored.columns == ["Store_ID", "name"]
    assert stored.schema["Store_ID"].dataType.simpleString() == "bigint"
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        load_manifest(ws, {"bad": clash})
