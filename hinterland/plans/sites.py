"""Site jobs: validation, geocoding from the postcode lookup, and lookup reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.operators.quality import validate_sites
from hinterland.plans import areas as area_plans
from hinterland.plans.common import Inputs, workspace_for
from hinterland.sources.workspace import Workspace


def postcode_key(col: Column) -> Column:
    """A postcode with all white space removed and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(col, r"(?U)\s", ""))


def postcode_lookup(postcodes: DataFrame) -> DataFrame:
    """The lookup keyed by normalised postcode, one row per key.

    Should two stored postcodes normalise to the same key, the smaller
    stored postcode wins, so every site still gets at most one match.
    """
    cols = ["pcds", "latitude", "longitude", "oa21cd", "ltla22cd", "region_name", "terminated"]
    best = postcodes.groupBy(postcode_key(F.col("pcds")).alias("_pkey")).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_m")
    )
    return best.select("_pkey", *[F.col("_m")[c].alias(c) for c in cols])


def geocode(shops: DataFrame, postcodes: DataFrame, postcode_col: str = "postcode") -> DataFrame:
    """Shops with the lookup row of their normalised postcode; unmatched shops are kept."""
    lookup = postcode_lookup(postcodes)
    keyed = shops.withColumn("postcode_key", postcode_key(F.col(postcode_col)))
    joined = keyed.join(lookup, keyed["postcode_key"] == lookup["_pkey"], "left")
    return joined.withColumn("matched", F.col("_pkey").isNotNull()).drop("_pkey")


def geocode_sites_by_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates and administrative geography of each site from its postcode."""
    inputs = Inputs(spark, base_dir)
    shops = inputs.shops.select("store_id", "postcode")
    g = geocode(shops, inputs.postcodes)
    return g.select(
        "store_id",
        "postcode_key",
        "matched",
        F.col("latitude").alias("lookup_latitude"),
        F.col("longitude").alias("lookup_longitude"),
        "oa21cd",
        "ltla22cd",
        "region_name",
        F.when(F.col("matched"), F.col("terminated").isNotNull()).alias("terminated_flag"),
    )


def fill_site_coordinates_from_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site coordinates, filled from the postcode lookup where both are missing."""
    inputs = Inputs(spark, base_dir)
    shops = inputs.shops.select(
        "store_id", "postcode", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    g = geocode(shops, inputs.postcodes)
    stored = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return g.select(
        "store_id",
        F.when(stored, F.col("_lat")).when(F.col("matched"), F.col("latitude")).alias("latitude"),
        F.when(stored, F.col("_lon")).when(F.col("matched"), F.col("longitude")).alias("longitude"),
        F.when(stored, F.lit("stored")).when(F.col("matched"), F.lit("postcode")).alias("source"),
    )


def postcode_match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How site postcodes match the lookup: null, exact, after normalising, or unmatched."""
    inputs = Inputs(spark, base_dir)
    shops = inputs.shops.select("store_id", "postcode")
    exact = inputs.postcodes.select(F.col("pcds").alias("_exact"), F.col("terminated").alias("_t_exact"))
    exact = exact.groupBy("_exact").agg(F.max(F.col("_t_exact").isNotNull()).alias("_t_exact"))
    with_exact = shops.join(exact, shops["postcode"] == exact["_exact"], "left")
    g = geocode(with_exact, inputs.postcodes)
    status = (
        F.when(F.col("postcode").isNull(), F.lit("null"))
        .when(F.col("_exact").isNotNull(), F.lit("exact"))
        .when(F.col("matched"), F.lit("normalised"))
        .otherwise(F.lit("unmatched"))
    )
    terminated = F.when(F.col("_exact").isNotNull(), F.col("_t_exact")).when(
        F.col("matched"), F.col("terminated").isNotNull()
    )
    return (
        g.withColumn("status", status)
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.sum(F.when(terminated, 1).otherwise(0)).cast("bigint").alias("terminated"),
        )
    )


def validate_and_quarantine_shops(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Check every site row; write valid sites and quarantined rows with their reason."""
    ws = workspace_for(spark, workspace, "shops")
    checked = ws.save(validate_sites(Inputs(spark, base_dir).shops), "shops_checked", mode="replace")
    ws.save(checked.where(F.col("valid")).drop("valid", "reason"), "shops_valid", mode="replace")
    ws.save(checked.where(~F.col("valid")).drop("valid"), "shops_quarantine", mode="replace")
    return checked.select("store_id", "valid", "reason")


def postcode_lookup_current(spark: SparkSession, base_dir: str, day: str = census.CENSUS_DAY) -> DataFrame:
    """Postcodes live on census day: introduced by then and not terminated before it."""
    pc = Inputs(spark, base_dir).postcodes
    t = F.lit(day).cast("timestamp_ntz")
    live = (F.col("introduced") <= t) & (F.col("terminated").isNull() | (F.col("terminated") > t))
    return pc.where(live).select("pcds", "oa21cd", "latitude", "longitude")


def area_postcode_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcodes and terminated postcodes per census area."""
    pc = Inputs(spark, base_dir).postcodes
    return pc.groupBy("oa21cd").agg(
        F.count(F.lit(1)).alias("n_postcodes"), F.count(F.col("terminated")).alias("n_terminated")
    )


def make_site_and_area_points(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write shops with ``geom`` and reprojected centroids with ``centroid``; return the shops."""
    ws = workspace_for(spark, workspace, "points")
    inputs = Inputs(spark, base_dir)
    shops = ws.save(area_plans.site_geometry(inputs.shops), "shops_geom", mode="replace")
    ws.save(inputs.centroids, "area_centroids_geom", mode="replace")
    return shops.select("store_id", "latitude", "longitude", "geom")

