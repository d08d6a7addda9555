"""From raw census tables to the attached area table used by every catchment job.

Steps: pivot each long topic, conflate the five pivots with the age table
(inner), reproject centroids from the national grid, make points, and
attach hectares, local authority and centroid by area code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland import census
from hinterland.functions.geo import make_point
from hinterland.functions.grid import reproject_grid
from hinterland.operators.reshape import (
    conditional_sum_sql,
    pivot_and_conflate,
    pivot_topics,
    presence_count_sql,
    topic_categories,
)
from hinterland.operators.update import add_columns, update_from
from hinterland.session import materialize


def age_table(area_ages: DataFrame) -> DataFrame:
    """The age table with one row per area code (copies of a row removed).

    Rows with equal codes are copies, so one per code is kept; grouping by the
    code also partitions the table for the join on it.
    """
    return area_ages.dropDuplicates(["geography_code"])


def topic_pivots(area_counts: DataFrame, categories: Mapping[str, list] | None = None) -> dict[str, DataFrame]:
    """``PVT_<topic>`` for each of the five topics, one row per area."""
    return pivot_topics(area_counts, census.TOPICS, categories)


def write_topic_pivots(workspace, area_counts: DataFrame, categories: Mapping[str, list], mode: str = "create") -> None:
    """Write ``PVT_<topic>`` for the five topics from one aggregate of the long table.

    The long table is scanned and aggregated once for all topics, with a
    presence count per topic; the per-area result (about fifty times smaller
    than the long table) is stored once and each topic's table is cut from
    it, holding the areas that have any row of that topic.
    """
    aggs = []
    for t in census.TOPICS:
        for c in categories[t]:
            aggs.append(conditional_sum_sql([("topic", t), ("category_code", c)], "observation", census.topic_column(t, c)))
        aggs.append(presence_count_sql("topic", t, f"_has_{t}"))
    wide = materialize(
        area_counts.where(F.col("topic").isin(list(census.TOPICS)))
        .groupBy(F.col("output_areas").alias(census.AREA_KEY))
        .agg(*aggs),
        "topic_pivots",
    )
    for t in census.TOPICS:
        cols = [census.topic_column(t, c) for c in categories[t]]
        workspace.save(wide.where(F.col(f"_has_{t}") > 0).select(census.AREA_KEY, *cols), f"PVT_{t}", mode=mode)


def conflated_areas(
    area_counts: DataFrame,
    area_ages: DataFrame,
    categories: Mapping[str, list] | None = None,
) -> DataFrame:
    """One wide row per area present in all five topics and in the age table.

    Columns: ``Output_Areas``, every pivot column of the five topics, then
    the age total and the eighteen bands. The five pivots and their inner
    joins run as one aggregate over the long table.
    """
    cats = dict(categories) if categories is not None else topic_categories(area_counts, census.TOPICS)
    wide = pivot_and_conflate(area_counts, cats, census.TOPICS)
    ages = age_table(area_ages)
    keep = [c for c in ages.columns if c not in census.AGE_METADATA]
    ages = ages.select(F.col("geography_code").alias(census.AREA_KEY), *keep)
    return wide.join(ages, census.AREA_KEY, "inner")


def centroid_coordinates(area_centroids: DataFrame) -> DataFrame:
    """Centroids with WGS84 ``latitude`` and ``longitude`` appended."""
    return reproject_grid(area_centroids, "x", "y", "latitude", "longitude")


def centroid_points(area_centroids: DataFrame) -> DataFrame:
    """Reprojected centroids with the point column ``centroid``."""
    return centroid_coordinates(area_centroids).withColumn(
        census.CENTROID, make_point("longitude", "latitude")
    )


def site_geometry(shops: DataFrame) -> DataFrame:
    """Shops with the point column ``geom``; every other column unchanged."""
    return shops.withColumn("geom", make_point("longitude", "latitude"))


def attach_geography(areas: DataFrame, area_measures: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``LandAreaHect``, ``LA22`` and ``centroid`` to each area by its code.

    ``centroids`` holds WGS84 ``longitude`` and ``latitude``. Unmatched areas
    keep NULLs; a code with two rows in a source fails the job. The
    coordinates travel through the update as two doubles, so the grouping of
    the source is a hash aggregate, and the point is built afterwards.
    """
    out = add_columns(
        areas,
        {
            census.LAND_HECTARES: T.DoubleType(),
            census.AUTHORITY: T.StringType(),
            "_centroid_lon": T.DoubleType(),
            "_centroid_lat": T.DoubleType(),
        },
    )
    out = update_from(
        out,
        area_measures,
        (census.AREA_KEY, "oa21cd"),
        {census.LAND_HECTARES: "land_hectares", census.AUTHORITY: "ltla22nm"},
    )
    out = update_from(
        out, centroids, (census.AREA_KEY, "oa21cd"), {"_centroid_lon": "longitude", "_centroid_lat": "latitude"}
    )
    point = make_point("_centroid_lon", "_centroid_lat").alias(census.CENTROID)
    keep = [F.col(f"`{c}`") for c in out.columns if c not in ("_centroid_lon", "_centroid_lat", census.CENTROID)]
    return out.select(*keep, point)


def attached_areas(
    area_counts: DataFrame,
    area_ages: DataFrame,
    area_measures: DataFrame,
    area_centroids: DataFrame,
    categories: Mapping[str, list] | None = None,
) -> DataFrame:
    """The whole chain from raw tables to the attached area table."""
    conflated = conflated_areas(area_counts, area_ages, categories)
    return attach_geography(conflated, area_measures, centroid_points(area_centroids))
