"""Shared inputs of the jobs: raw tables and the derived area and site tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.functions.geo import make_point
from hinterland.operators.catchment import catchment_pairs, catchment_profile
from hinterland.operators.reshape import topic_categories
from hinterland.plans import areas as area_plans
from hinterland.sources.tables import read_table
from hinterland.sources.workspace import Workspace


# Pivot cells that the catchment features and area reports read: residence
# type codes 1 and 2 and accommodation type codes 1 and 2. The other topics
# only decide which areas are present in every topic.
FEATURE_CATEGORIES: dict[str, list[int]] = {"TS001": [1, 2], "TS044": [1, 2], "TS062": [], "TS063": [], "TS066": []}


class Inputs:
    """Lazily built tables of one job over the raw tables in ``base_dir``.

    Nothing is computed until a result is needed; each derived table is one
    lazy plan that later steps extend.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def shops(self) -> DataFrame:
        return self.raw("shops")

    @cached_property
    def area_counts(self) -> DataFrame:
        return self.raw("area_counts")

    @cached_property
    def area_ages(self) -> DataFrame:
        return self.raw("area_ages")

    @cached_property
    def area_centroids(self) -> DataFrame:
        return self.raw("area_centroids")

    @cached_property
    def area_measures(self) -> DataFrame:
        return self.raw("area_measures")

    @cached_property
    def postcodes(self) -> DataFrame:
        return self.raw("postcodes")

    @cached_property
    def categories(self) -> dict[str, list[int]]:
        """Category codes of each topic (one small distributed distinct)."""
        return topic_categories(self.area_counts, census.TOPICS)

    @cached_property
    def conflated(self) -> DataFrame:
        return area_plans.conflated_areas(self.area_counts, self.area_ages, self.categories)

    @cached_property
    def centroids(self) -> DataFrame:
        return area_plans.centroid_points(self.area_centroids)

    @cached_property
    def attached(self) -> DataFrame:
        """The attached area table (lazy: each consumer prunes it to its own columns)."""
        return area_plans.attach_geography(self.conflated, self.area_measures, self.centroids)

    @cached_property
    def areas(self) -> DataFrame:
        """The attached area table with only the pivot cells that features read.

        Same rows as :attr:`attached`; knowing the cells up front saves the
        category-discovery scan of the long table.
        """
        conflated = area_plans.conflated_areas(self.area_counts, self.area_ages, FEATURE_CATEGORIES)
        return area_plans.attach_geography(conflated, self.area_measures, self.centroids)

    def pairs(self, radius_m: float = census.CATCHMENT_RADIUS_M, all_cells: bool = False) -> DataFrame:
        """Site-area pairs within the radius: ``_site``, area columns, ``distance_m``.

        ``all_cells`` carries every pivot cell of the five topics on the area side.
        """
        areas = self.attached if all_cells else self.areas
        return catchment_pairs(self.shops, areas, radius_m, density=self.centroids)

    def centroid_pairs(self) -> DataFrame:
        """Sites and area codes within 10 km of each other, read from the centroids alone."""
        # The aggregate keeps the long reprojection formula from being copied
        # into every later expression that reads the point.
        points = (
            self.centroids.groupBy(F.col("oa21cd").alias(census.AREA_KEY))
            .agg(F.first("longitude").alias("lon"), F.first("latitude").alias("lat"))
            .select(census.AREA_KEY, make_point("lon", "lat").alias(census.CENTROID))
        )
        return catchment_pairs(self.shops, points, density=self.centroids)

    def reached_keys(self) -> DataFrame:
        """Codes of the areas with a site within 10 km, once each."""
        return self.centroid_pairs().select(census.AREA_KEY).distinct()

    def features(self, corrected: bool = False, order: bool = True) -> DataFrame:
        return catchment_profile(self.shops, self.areas, corrected=corrected, order=order, density=self.centroids)


def pop_expr() -> F.Column:
    """Residents of an area: both residence types; NULL when either is NULL."""
    return F.col("TS001Code_1") + F.col("TS001Code_2")


def workspace_for(spark: SparkSession, workspace: Workspace | None, prefix: str) -> Workspace:
    return workspace if workspace is not None else Workspace.fresh(spark, prefix)
