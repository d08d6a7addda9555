"""Catchment jobs: features, populations and breakdowns of each site's 10 km catchment.

Every job joins sites to areas with the cell-based distance join and then
aggregates per site (and band, radius or category) with partial sums, so
the site-area pairs are never written or shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hinterland import census
from hinterland.operators.catchment import (
    catchment_aggregate,
    catchment_profile,
    feature_finals,
    feature_sums,
    multi_radius_pairs,
    ratio,
)
from hinterland.plans.common import Inputs, pop_expr, workspace_for
from hinterland.sources.workspace import Workspace

def feature_order() -> tuple[Column, Column]:
    """Population descending (NULLs last), then site id: the order of feature tables."""
    return (F.desc_nulls_last("K10Totalpop"), F.asc("Store"))


def catchment_features_10km(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The twelve features of every site with an area within 10 km, as written.

    Writes ``K10Raw`` to the workspace (the table model fitting reads) and
    returns it ordered by population, largest first, then site id.
    """
    ws = workspace_for(spark, workspace, "catchments")
    inputs = Inputs(spark, base_dir)
    ws.save(inputs.features(order=False), "K10Raw")
    return ws.table("K10Raw").orderBy(*feature_order())


def catchment_features_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve features with the four multi-band age shares divided as a whole."""
    return Inputs(spark, base_dir).features(corrected=True)


def catchment_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas (``k10_OAs``) and residents (``K10Totalpop``) within 10 km of each site."""
    pairs = Inputs(spark, base_dir).pairs()
    out = catchment_aggregate(
        pairs,
        {"_n": F.count(F.col(census.AREA_KEY)), "_pop": F.sum(pop_expr())},
        {"k10_OAs": F.col("_n"), "K10Totalpop": F.col("_pop")},
    )
    return out.withColumnRenamed("_site", "Store").orderBy(*feature_order())


def site_area_pairs_10km(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site and area within 10 km of each other, with the distance in metres."""
    pairs = Inputs(spark, base_dir).pairs()
    return pairs.select(F.col("_site").alias("store_id"), census.AREA_KEY, "distance_m")


def catchment_multi_radius(
    spark: SparkSession, base_dir: str, radii=(2000, 5000, 10000, 20000)
) -> DataFrame:
    """Areas and residents around each site at several radii, from one distance join."""
    pairs = Inputs(spark, base_dir).pairs(float(max(radii)))
    banded = multi_radius_pairs(pairs, radii)
    return banded.groupBy(F.col("_site").alias("store_id"), "radius_m").agg(
        F.count(F.lit(1)).alias("n_areas"), F.sum(pop_expr()).alias("population")
    )


def catchment_distance_rings(
    spark: SparkSession, base_dir: str, bands=(2000, 5000, 10000)
) -> DataFrame:
    """Areas and residents of each site's catchment split into distance rings.

    A pair belongs to the first ring whose upper bound is at least its distance.
    """
    bounds = sorted(bands)
    pairs = Inputs(spark, base_dir).pairs(float(bounds[-1]))
    ring: Column = F.lit(int(bounds[-1])).cast("bigint")
    for b in reversed(bounds[:-1]):
        ring = F.when(F.col("distance_m") <= F.lit(float(b)), F.lit(int(b)).cast("bigint")).otherwise(ring)
    return (
        pairs.withColumn("band_upper_m", ring)
        .groupBy(F.col("_site").alias("store_id"), "band_upper_m")
        .agg(F.count(F.lit(1)).alias("n_areas"), F.sum(pop_expr()).alias("population"))
    )


def _sum_of(cols: list[str]) -> Column:
    """Sum of columns with NULLs counted as 0."""
    return F.aggregate(
        F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in cols]),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def _long_shares(
    sums: DataFrame,
    items: list[tuple],
    key_cols: list[str],
    value_name: str,
) -> DataFrame:
    """Unpivot per-site sums into one row per item with its share.

    ``items`` are ``(label values..., sum column, denominator column)``; each
    label value becomes a column of ``key_cols``. One explode handles every
    item, so the per-site sums are computed once.
    """
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    *[F.lit(v).alias(k) for k, v in zip(key_cols, i[:-2])],
                    F.col(i[-2]).cast("bigint").alias(value_name),
                    i[-1].alias("_den"),
                )
                for i in items
            ]
        )
    )
    exploded = sums.select("_site", rows.alias("_r"))
    return exploded.select(
        F.col("_site").alias("store_id"),
        *[F.col("_r")[k].alias(k) for k in key_cols],
        F.col("_r")[value_name].alias(value_name),
        ratio(F.col("_r")[value_name], F.col("_r")["_den"]).alias("share"),
    )


def catchment_age_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residents of each five-year age band within 10 km of each site, and the share of all ages."""
    pairs = Inputs(spark, base_dir).pairs()
    sums = pairs.groupBy("_site").agg(
        F.sum(census.AGE_TOTAL).alias("_total"),
        *[F.sum(b).alias(f"_b{i + 1}") for i, b in enumerate(census.AGE_BANDS)],
    )
    items = [(i + 1, f"_b{i + 1}", F.col("_total")) for i in range(len(census.AGE_BANDS))]
    out = _long_shares(sums, items, ["band"], "persons")
    return out.withColumn("band", F.col("band").cast("bigint"))


def catchment_accommodation_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households of each accommodation type within 10 km of each site, with shares."""
    inputs = Inputs(spark, base_dir)
    codes = [c for c in inputs.categories["TS044"] if c >= 1]
    pairs = inputs.pairs(all_cells=True)
    sums = pairs.groupBy("_site").agg(
        *[F.sum(census.topic_column("TS044", c)).alias(f"_c{c}") for c in codes]
    )
    den = _sum_of([f"_c{c}" for c in codes])
    out = _long_shares(sums, [(c, f"_c{c}", den) for c in codes], ["category_code"], "households")
    return out.withColumn("category_code", F.col("category_code").cast("bigint"))


def catchment_socio_economic_shares(
    spark: SparkSession, base_dir: str, topics=("TS062", "TS063", "TS066")
) -> DataFrame:
    """Residents in each socio-economic class, occupation and activity category around each site.

    Shares divide by the sum over all codes of the topic, so a site's shares
    within one topic add up to 1.
    """
    inputs = Inputs(spark, base_dir)
    pairs = inputs.pairs(all_cells=True)
    aggs, per_topic = [], {}
    for t in topics:
        codes = inputs.categories[t]
        per_topic[t] = codes
        aggs += [F.sum(census.topic_column(t, c)).alias(f"_{t}_{i}") for i, c in enumerate(codes)]
    sums = pairs.groupBy("_site").agg(*aggs)
    items = []
    for t in topics:
        cols = [f"_{t}_{i}" for i in range(len(per_topic[t]))]
        den = _sum_of(cols)
        items += [(t, c, col, den) for c, col in zip(per_topic[t], cols)]
    out = _long_shares(sums, items, ["topic", "category_code"], "persons")
    return out.select(
        "store_id", "topic", F.col("category_code").cast("bigint").alias("category_code"), "persons", "share"
    )


def catchment_features_by_radius_table(
    spark: SparkSession, base_dir: str, radii=(5000, 10000, 20000), corrected: bool = False
) -> DataFrame:
    """The twelve features at several radii in one long table, from one distance join."""
    pairs = Inputs(spark, base_dir).pairs(float(max(radii)))
    banded = multi_radius_pairs(pairs, radii)
    out = catchment_aggregate(banded, feature_sums(), feature_finals(corrected), group=("_site", "radius_m"))
    return out.select(F.col("_site").alias("Store"), "radius_m", *census.FEATURES)


def top_sites_by_population_per_region(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` sites with the most residents within 10 km in each region.

    A top-n window; Spark limits each group before the shuffle, so a large
    region sends at most ``n`` rows per task.
    """
    inputs = Inputs(spark, base_dir)
    pop = catchment_population(spark, base_dir).where(F.col("K10Totalpop").isNotNull())
    regions = inputs.shops.select(F.col("store_id").alias("Store"), "region")
    joined = pop.join(regions, "Store", "inner")
    w = Window.partitionBy("region").orderBy(F.desc("K10Totalpop"), F.asc("Store"))
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= n)
        .select("region", "rank", F.col("Store").alias("store_id"), "K10Totalpop")
    )


def region_catchment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: sites with a catchment, and their mean and total 10 km population."""
    inputs = Inputs(spark, base_dir)
    pop = catchment_population(spark, base_dir)
    regions = inputs.shops.select(F.col("store_id").alias("Store"), "region")
    return (
        pop.join(regions, "Store", "inner")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.avg("K10Totalpop").alias("mean_population"),
            F.sum("K10Totalpop").alias("total_population"),
        )
    )


def approx_reached_area_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct areas lie within 10 km of any site, and how many people live in them.

    The pair keys are de-duplicated map-side before the shuffle, then a semi
    join keeps each reached area once, so both figures come from one
    aggregate over distinct areas. The result is exact, which is within any
    error bound an estimate would promise, and costs no more than a sketch
    here because the semi join already bounds the shuffle by distinct areas.
    """
    inputs = Inputs(spark, base_dir)
    reached = inputs.areas.join(inputs.reached_keys(), census.AREA_KEY, "left_semi")
    return reached.agg(
        F.count(F.lit(1)).alias("est_areas"), F.sum(pop_expr()).cast("bigint").alias("est_population")
    )


def approx_catchment_population_quantiles(
    spark: SparkSession, base_dir: str, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of 10 km population across sites (Greenwald-Khanna sketches)."""
    pop = catchment_population(spark, base_dir).where(F.col("K10Totalpop").isNotNull())
    qs = [float(q) for q in quantiles]
    est = pop.agg(F.percentile_approx("K10Totalpop", qs, accuracy).alias("_v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_r")
    ).select(F.col("_r")["q"].alias("q"), F.col("_r")["value"].cast("bigint").alias("value"))


def incremental_catchments(
    spark: SparkSession, base_dir: str, workspace: Workspace, table: str = "K10Raw"
) -> DataFrame:
    """Append feature rows for sites that the saved feature table lacks.

    Only the new sites are joined to the areas; rows already saved are left
    alone, and no site appears twice.
    """
    inputs = Inputs(spark, base_dir)
    existing = workspace.table(table).select("Store")
    new_sites = inputs.shops.join(existing, inputs.shops["store_id"] == existing["Store"], "left_anti")
    rows = catchment_profile(new_sites, inputs.areas, order=False)
    return workspace.save(rows, table, mode="append").orderBy(*feature_order())
