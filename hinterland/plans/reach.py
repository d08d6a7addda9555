"""Who is reached by which sites: new locations, collections compared, and catchments by area class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.functions.geo import haversine_m, make_point
from hinterland.operators.catchment import catchment_pairs, ratio, site_points
from hinterland.operators.coverage import best_place, neighbouring_tiles, with_owners_in_reach, with_position
from hinterland.plans.area_classes import classify_census_areas
from hinterland.plans.common import Inputs, pop_expr, workspace_for
from hinterland.session import materialize
from hinterland.sources.workspace import Workspace

RADIUS = census.CATCHMENT_RADIUS_M


def _spread(df: DataFrame) -> DataFrame:
    """``df`` over all cores: few rows make very many pairs, which their size in bytes does not show."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def located_areas(inputs: Inputs) -> DataFrame:
    """Areas with a centroid: code, authority, residents (0 if a count is missing) and centroid, stored."""
    residents = F.coalesce(pop_expr(), F.lit(0)).cast("long").alias("residents")
    areas = inputs.areas.select(census.AREA_KEY, census.AUTHORITY, residents, census.CENTROID)
    return materialize(_spread(areas.where(F.col(census.CENTROID).isNotNull())), "located_areas")


def _positions(areas: DataFrame) -> DataFrame:
    """``areas`` as places: ``place``, ``authority``, ``residents``, ``point`` and its position."""
    columns = {"place": census.AREA_KEY, "authority": census.AUTHORITY, "residents": "residents", "point": census.CENTROID}
    return with_position(areas.select(*[F.col(old).alias(new) for new, old in columns.items()]))


def plan_sites(areas: DataFrame, sites: DataFrame, n: int = 10) -> list[tuple]:
    """Choose up to ``n`` area centroids in turn, each reaching the most residents not reached before.

    ``areas`` is as from :func:`located_areas`, ``sites`` has coordinates. Rows:
    step, area, authority, areas and residents newly reached, residents reached
    in all. Each choice compares tiles of areas first, and single areas only
    where the best place can be.
    """
    places = materialize(_positions(areas), "places")
    owned = site_points(sites).select(F.lit("").alias("owner"), F.col("_site_point").alias("site_point"))
    reached = with_owners_in_reach(places, owned, RADIUS).select("place").distinct()
    unreached = materialize(places.join(reached, "place", "left_anti"), "unreached")
    everyone, still_open = (frame.agg(F.sum("residents")).first()[0] or 0 for frame in (places, unreached))
    neighbours = neighbouring_tiles(places, RADIUS)
    total, rows = everyone - still_open, []
    for step in range(1, n + 1):
        found = best_place(places, unreached, neighbours, RADIUS)
        if found is None or found.gain <= 0:
            break
        point = found.best.point
        chosen = F.struct(F.lit(point.lon).alias("lon"), F.lit(point.lat).alias("lat"))
        near = haversine_m(chosen, F.col("point")) <= RADIUS
        count, residents = unreached.where(near).agg(F.count(F.lit(1)), F.sum("residents")).first()
        total += residents
        rows.append((step, found.best.place, found.best.authority, count, residents, total))
        unreached = unreached.where(~near)
    return rows


def plan_new_sites(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Ten locations for new sites, one after another, by the residents whom no site reaches yet."""
    inputs = Inputs(spark, base_dir)
    rows = plan_sites(located_areas(inputs), inputs.shops, n)
    schema = f"step bigint, {census.AREA_KEY} string, {census.AUTHORITY} string, new_areas bigint, new_population bigint, reached_population bigint"
    return spark.createDataFrame(rows, schema)


def compare_reach(sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas and residents that every two collections of ``sites`` reach, together or alone.

    Areas are first counted by the set of collections that reach them, so that
    pairs are formed from few distinct sets and not from areas. A site that
    reaches a whole tile of areas is not paired with each of them.
    """
    placed = sites.where("latitude is not null and longitude is not null")
    owned = placed.select(F.col("collection").alias("owner"), make_point("longitude", "latitude").alias("site_point"))
    reached = with_owners_in_reach(_positions(areas), owned, RADIUS)
    sets = materialize(
        reached.groupBy(F.col("owners").alias("names")).agg(F.count(F.lit(1)).alias("areas"), F.sum("residents").alias("residents")),
        "collection_sets",
    )
    alone = sets.select(F.explode("names").alias("name"), "residents").groupBy("name").agg(F.sum("residents").alias("residents"))
    first = sets.select(F.explode("names").alias("collection_a"), "names", "areas", "residents")
    both = first.select("collection_a", F.explode("names").alias("collection_b"), "areas", "residents").where("collection_a < collection_b")
    both = both.groupBy("collection_a", "collection_b").agg(F.sum("areas").alias("areas_both"), F.sum("residents").alias("population_both"))

    names = placed.select("collection").distinct().join(alone, F.col("collection") == F.col("name"), "left")
    names = materialize(names.select("collection", F.coalesce("residents", F.lit(0)).alias("residents")), "collection_totals")
    a, b = (names.select(F.col("collection").alias(f"collection_{s}"), F.col("residents").alias(f"all_{s}")) for s in "ab")
    # The result has a row for every two collections.
    every = a.join(b, F.col("collection_a") < F.col("collection_b")).join(both, ["collection_a", "collection_b"], "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return every.select(
        "collection_a",
        "collection_b",
        count("areas_both").alias("areas_both"),
        count("population_both").alias("population_both"),
        (F.col("all_a") - count("population_both")).alias("population_only_a"),
        (F.col("all_b") - count("population_both")).alias("population_only_b"),
    )


def collection_reach_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residents within 10 km of both of two collections of sites, or of only one, for every two collections."""
    inputs = Inputs(spark, base_dir)
    return compare_reach(inputs.raw("collection_sites"), located_areas(inputs))


def catchment_class_mix(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Areas and residents within 10 km of each site by the class of the areas, and each class's share.

    Uses the workspace's ``area_classes``, made first if missing.
    """
    ws = workspace_for(spark, workspace, "classes")
    if not ws.exists("area_classes"):
        classify_census_areas(spark, base_dir, ws)
    classes = ws.table("area_classes").select(census.AREA_KEY, "area_class")
    inputs = Inputs(spark, base_dir)
    # Areas get their class before they are paired: there are far more pairs than areas.
    areas = materialize(
        inputs.areas.select(census.AREA_KEY, census.CENTROID, pop_expr().alias("residents")).join(classes, census.AREA_KEY, "left"),
        "classed_areas",
    )
    pairs = catchment_pairs(inputs.shops, _spread(areas)).withColumnRenamed("_site", "store_id")
    counts = pairs.groupBy("store_id", "area_class")
    mix = materialize(counts.agg(F.count(F.lit(1)).alias("n_areas"), F.sum("residents").alias("population")), "class_mix")
    totals = mix.groupBy("store_id").agg(F.sum("population").alias("total"))
    return mix.join(totals, "store_id").select(
        "store_id", "area_class", "n_areas", "population", ratio(F.col("population"), F.col("total")).alias("share")
    )
