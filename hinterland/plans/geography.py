"""Geography jobs: reprojection, centroid export, coverage and nearest-neighbour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland import census
from hinterland.operators.catchment import site_points
from hinterland.operators.coverage import shared_reach
from hinterland.operators.spatial import nearest_neighbour
from hinterland.plans import areas as area_plans
from hinterland.plans.catchments import catchment_population
from hinterland.plans.common import Inputs, pop_expr, workspace_for
from hinterland.sources.tables import csv_export, csv_read_back
from hinterland.sources.workspace import Workspace


def reproject_area_centroids(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Every centroid row with WGS84 latitude and longitude from its grid easting and northing.

    Writes the table ``area_centroids`` of the workspace and returns it.
    """
    ws = workspace_for(spark, workspace, "centroids")
    return ws.save(area_plans.centroid_coordinates(Inputs(spark, base_dir).area_centroids), "area_centroids")


def export_area_centroids_csv(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write reprojected centroids as a CSV folder and return the file read back."""
    ws = workspace_for(spark, workspace, "export")
    df = reproject_area_centroids(spark, base_dir, ws)
    path = ws.path("area_centroids_csv")
    csv_export(df, path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
    return csv_read_back(spark, path, schema).select("fid", "oa21cd", "latitude", "longitude")


def _areas_with_centroid(inputs: Inputs) -> DataFrame:
    return inputs.areas.where(F.col(census.CENTROID).isNotNull())


def area_site_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area with a centroid: sites within 10 km and the distance to the nearest of them."""
    inputs = Inputs(spark, base_dir)
    reach = inputs.centroid_pairs().groupBy(census.AREA_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("distance_m").alias("nearest_m")
    )
    areas = _areas_with_centroid(inputs).select(census.AREA_KEY)
    return areas.join(reach, census.AREA_KEY, "left").select(
        census.AREA_KEY, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_sites"), "nearest_m"
    )


def _covered_flag(inputs: Inputs) -> DataFrame:
    """Areas with a centroid and whether any site lies within 10 km."""
    covered = inputs.reached_keys().withColumn("_covered", F.lit(True))
    return _areas_with_centroid(inputs).join(covered, census.AREA_KEY, "left").withColumn(
        "_covered", F.coalesce(F.col("_covered"), F.lit(False))
    )


def uncovered_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas with a centroid and no site within 10 km, with their residents."""
    inputs = Inputs(spark, base_dir)
    areas = _areas_with_centroid(inputs)
    return areas.join(inputs.reached_keys(), census.AREA_KEY, "left_anti").select(
        census.AREA_KEY, census.AUTHORITY, pop_expr().alias("population")
    )


def uncovered_population_by_authority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local authority: residents, and the share living more than 10 km from every site."""
    flagged = _covered_flag(Inputs(spark, base_dir))
    agg = flagged.groupBy(census.AUTHORITY).agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.sum(pop_expr()).alias("population"),
        F.sum(F.when(~F.col("_covered"), pop_expr())).alias("_uncovered"),
    )
    uncovered = F.coalesce(F.col("_uncovered"), F.when(F.col("population").isNotNull(), F.lit(0)))
    return agg.select(
        census.AUTHORITY,
        "n_areas",
        "population",
        uncovered.cast("bigint").alias("uncovered_population"),
        F.try_divide(uncovered.cast("double"), F.col("population").cast("double")).alias("uncovered_share"),
    )


def nearest_site_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's nearest site at any distance (ring search), ties to the smaller site id."""
    inputs = Inputs(spark, base_dir)
    areas = _areas_with_centroid(inputs).select(census.AREA_KEY, census.CENTROID)
    sites = site_points(inputs.shops).select(F.col("_site").alias("store_id"), F.col("_site_point"))
    return nearest_neighbour(
        areas, sites, census.AREA_KEY, census.CENTROID, "store_id", "_site_point",
        queries_are_small=False,
    )


def site_nearest_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's nearest area centroid, with the area's authority and the distance."""
    inputs = Inputs(spark, base_dir)
    areas = _areas_with_centroid(inputs).select(census.AREA_KEY, census.CENTROID, census.AUTHORITY)
    sites = site_points(inputs.shops).select(F.col("_site").alias("store_id"), F.col("_site_point"))
    best = nearest_neighbour(
        sites, areas, "store_id", "_site_point", census.AREA_KEY, census.CENTROID,
        queries_are_small=True,
    )
    authority = areas.select(census.AREA_KEY, census.AUTHORITY)
    return best.join(authority, census.AREA_KEY, "left").select(
        "store_id", census.AREA_KEY, census.AUTHORITY, "distance_m"
    )


def site_catchment_overlap(spark: SparkSession, base_dir: str, radius_m: float = census.CATCHMENT_RADIUS_M) -> DataFrame:
    """Pairs of sites whose catchments share areas, with the shared residents.

    What every two sites share is summed tile by tile, see
    :func:`shared_reach`; no area is joined to pairs of sites.
    """
    inputs = Inputs(spark, base_dir)
    areas = inputs.areas.select(F.col(census.AREA_KEY).alias("area"), F.col(census.CENTROID).alias("point"), pop_expr().alias("residents"))
    sites = site_points(inputs.shops).select(F.col("_site").alias("site"), F.col("_site_point").alias("site_point"))
    agg = shared_reach(areas, sites, radius_m)
    pop = catchment_population(spark, base_dir).select(F.col("Store").alias("store_a"), "K10Totalpop")
    return agg.join(pop, "store_a", "left").select(
        "store_a",
        "store_b",
        "shared_areas",
        "shared_population",
        F.try_divide(F.col("shared_population").cast("double"), F.col("K10Totalpop").cast("double")).alias("share_of_a"),
    )
