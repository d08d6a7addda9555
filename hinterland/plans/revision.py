"""Taking in a revised release of the census counts: from revised rows to areas to sites.

The stored area table and catchment features stay as they are wherever the
revision does not reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.functions.geo import make_point
from hinterland.operators.catchment import catchment_pairs, catchment_profile
from hinterland.operators.reshape import topic_categories
from hinterland.plans import areas as area_plans
from hinterland.plans.common import Inputs
from hinterland.session import materialize
from hinterland.sources.workspace import Workspace

TOLERANCE = 1e-9


def revised_areas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Codes of the areas whose long census rows differ, as sets that may hold a row more than once."""

    def summed(rows: DataFrame, side: str) -> DataFrame:
        digest = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(new.columns)]).cast("decimal(38,0)")
        figures = F.struct(F.count(F.lit(1)), F.sum(digest)).alias(side)
        return rows.groupBy(F.col("output_areas").alias(census.AREA_KEY)).agg(figures)

    both = summed(old, "old").join(summed(new, "new"), census.AREA_KEY, "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(census.AREA_KEY)


def features_differ(a: str, b: str) -> F.Column:
    """Whether any feature of two rows differs by more than rounding; null equals null."""

    def differs(name: str) -> F.Column:
        x, y = F.col(f"{a}.{name}").cast("double"), F.col(f"{b}.{name}").cast("double")
        apart = F.abs(x - y) > TOLERANCE * F.greatest(F.abs(x), F.abs(y))
        return F.coalesce(apart, x.isNull() != y.isNull())

    return reduce(lambda p, q: p | q, [differs(name) for name in census.FEATURES])


def apply_census_revision(spark: SparkSession, base_dir: str, workspace: Workspace, release: DataFrame) -> DataFrame:
    """Bring ``PVT_Conflated`` and ``K10Raw`` up to date with ``release``; return the features and what changed.

    The workspace also holds ``area_counts``, the release that both tables were
    made from. It is replaced last: after a stop, the same call starts over.
    Only revised areas are pivoted again, and only sites within reach of one
    are profiled again. Applying a release twice changes nothing.
    """
    inputs = Inputs(spark, base_dir)
    revised = materialize(revised_areas(workspace.table("area_counts"), release), "revised_areas")
    before = workspace.table("K10Raw")

    # The two names for an area's code differ in case alone.
    rows = release.join(revised.withColumnRenamed(census.AREA_KEY, "revised"), F.col("output_areas") == F.col("revised"), "left_semi")
    fresh = area_plans.conflated_areas(rows, inputs.area_ages, topic_categories(release, census.TOPICS))
    kept = workspace.table("PVT_Conflated").join(revised, census.AREA_KEY, "left_anti")
    areas = workspace.save(fresh.unionByName(kept, allowMissingColumns=True).select(*fresh.columns), "PVT_Conflated")

    centroids = materialize(inputs.centroids.select("oa21cd", "longitude", "latitude"), "centroids")
    places = centroids.select(F.col("oa21cd").alias(census.AREA_KEY), make_point("longitude", "latitude").alias(census.CENTROID))
    near = catchment_pairs(inputs.shops, places.join(revised, census.AREA_KEY, "left_semi"))
    touched = materialize(near.select(F.col("_site").alias("Store")).distinct(), "touched_sites")
    sites = inputs.shops.join(touched, F.col("store_id") == F.col("Store"), "left_semi")
    attached = area_plans.attach_geography(areas, inputs.area_measures, centroids)
    profiles = catchment_profile(sites, attached, order=False)
    after = workspace.save(before.join(touched, "Store", "left_anti").unionByName(profiles), "K10Raw")

    workspace.save(release, "area_counts")
    joined = after.alias("new").join(before.alias("old"), F.col("new.Store") == F.col("old.Store"), "left")
    return joined.select("new.*", (F.col("old.Store").isNull() | features_differ("new", "old")).alias("changed"))
