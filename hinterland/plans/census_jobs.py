"""Census jobs: loading, pivoting, conflating, updating and checking the area tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland import census
from hinterland.operators.quality import expand_counted_groups, gather_copies
from hinterland.operators.reshape import pivot_counts
from hinterland.operators.update import add_columns, align_schema, update_all_from, update_from
from hinterland.plans import areas as area_plans
from hinterland.plans.common import Inputs, pop_expr, workspace_for
from hinterland.sources.tables import RAW_TABLES, header_report, load_manifest, read_tables
from hinterland.sources.workspace import Workspace

CONFLATED_SHOWN = (
    census.AREA_KEY,
    "TS001Code_1",
    "TS001Code_2",
    "TS044Code_1",
    "TS044Code_2",
    census.AGE_TOTAL,
    "Age__Aged_85_years_and_over",
)


def load_raw_tables(
    spark: SparkSession, base_dir: str, namespace: str | None = None, replace: bool = True
) -> DataFrame:
    """Load the six raw tables into one namespace and report each table's row count.

    Headers are normalised (a collision fails the load) and integers kept
    64-bit; the namespace is created if missing.
    """
    ws = Workspace(spark, namespace) if namespace else Workspace.fresh(spark, "raw")
    return load_manifest(ws, read_tables(spark, base_dir, RAW_TABLES), replace=replace)


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of every raw table with its safe name and whether it collides."""
    rows = []
    for name, df in read_tables(spark, base_dir, RAW_TABLES).items():
        rows += header_report(name, df.columns)
    schema = "table_name string, position bigint, original_name string, normalized_name string, collides boolean"
    return spark.createDataFrame(rows, schema)


def discover_pivot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's distinct category codes, the pivot column each becomes, and its row count."""
    counts = Inputs(spark, base_dir).area_counts
    code_text = F.regexp_replace(F.col("category_code").cast("string"), "^-", "minus_")
    return (
        counts.where(F.col("category_code").isNotNull())
        .groupBy("topic", "category_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "topic",
            "category_code",
            F.concat(F.col("topic"), F.lit("Code_"), code_text).alias("column_name"),
            "n_rows",
        )
        .orderBy("topic", "category_code")
    )


def pivot_census_topics(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write ``PVT_<topic>`` for the five topics (create-only) and return ``PVT_TS001``.

    The long table is scanned and aggregated once for all five topics, with
    a presence count per topic; the per-area result (about fifty times
    smaller than the long table) is stored once and each topic's table is
    then cut from it.
    """
    ws = workspace_for(spark, workspace, "pivots")
    inputs = Inputs(spark, base_dir)
    area_plans.write_topic_pivots(ws, inputs.area_counts, inputs.categories, mode="create")
    return ws.table("PVT_TS001")


def pivot_topic_counts(spark: SparkSession, base_dir: str, topic: str = "TS066") -> DataFrame:
    """One topic pivoted to one row per area, one summed column per category code."""
    inputs = Inputs(spark, base_dir)
    return pivot_counts(
        inputs.area_counts.where(F.col("topic") == F.lit(topic)),
        "output_areas",
        "category_code",
        "observation",
        f"{topic}Code",
        inputs.categories[topic],
        census.AREA_KEY,
    )


def conflate_census_areas(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write ``PVT_Conflated`` (replacing any earlier one): areas in all five topics and the age table."""
    ws = workspace_for(spark, workspace, "conflate")
    written = ws.save(Inputs(spark, base_dir).conflated, "PVT_Conflated", mode="replace")
    return written.select(*CONFLATED_SHOWN)


def attach_area_geography(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the conflated areas with hectares, local authority and centroid point."""
    ws = workspace_for(spark, workspace, "geography")
    written = ws.save(Inputs(spark, base_dir).attached, "PVT_Conflated_Geo", mode="replace")
    return written.select(census.AREA_KEY, census.LAND_HECTARES, census.AUTHORITY, census.CENTROID)


def update_areas_from_measures(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Update conflated areas with hectares and authority from the measurement table."""
    ws = workspace_for(spark, workspace, "update")
    inputs = Inputs(spark, base_dir)
    target = add_columns(inputs.conflated, {census.LAND_HECTARES: T.DoubleType(), census.AUTHORITY: T.StringType()})
    updated = update_from(
        target,
        inputs.area_measures,
        (census.AREA_KEY, "oa21cd"),
        {census.LAND_HECTARES: "land_hectares", census.AUTHORITY: "ltla22nm"},
        matched_col="matched",
    )
    written = ws.save(updated, "PVT_Conflated_Measured", mode="replace")
    return written.select(census.AREA_KEY, census.LAND_HECTARES, census.AUTHORITY, "matched")


def refresh_area_columns(
    spark: SparkSession, base_dir: str, release: DataFrame | None = None, workspace: Workspace | None = None
) -> DataFrame:
    """Update every column shared with a newer age-table release, matched by area code.

    ``release`` defaults to the age table itself.
    """
    ws = workspace_for(spark, workspace, "refresh")
    inputs = Inputs(spark, base_dir)
    source = release if release is not None else inputs.area_ages
    updated = update_all_from(
        inputs.conflated, source, (census.AREA_KEY, "geography_code"), exclude=census.AGE_METADATA
    )
    written = ws.save(updated, "PVT_Conflated_Refreshed", mode="replace")
    return written.select(census.AREA_KEY, census.AGE_TOTAL, "Age__Aged_4_years_and_under")


def align_area_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """``PVT_TS001`` with every age-table column it lacks added as typed NULLs."""
    inputs = Inputs(spark, base_dir)
    target = pivot_topic_counts(spark, base_dir, "TS001")
    aligned = align_schema(target, inputs.area_ages, exclude=census.AGE_METADATA)
    return aligned.select(census.AREA_KEY, "TS001Code_1", census.AGE_TOTAL)


def conflate_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas each input lacks, against every area code seen in any input.

    One aggregate flags, per area code, which inputs hold it; a second sums
    the flags. The result has one row per input plus ``conflated``.
    """
    inputs = Inputs(spark, base_dir)
    sources = [*census.TOPICS, "area_ages"]
    seen = inputs.area_counts.select(
        F.col("output_areas").alias("code"), F.col("topic").alias("source")
    ).unionByName(inputs.area_ages.select(F.col("geography_code").alias("code"), F.lit("area_ages").alias("source")))
    flags = seen.groupBy("code").agg(
        *[F.max(F.col("source") == F.lit(s)).cast("bigint").alias(f"_{s}") for s in sources]
    )
    all_in = reduce(lambda a, b: a * b, [F.col(f"_{s}") for s in sources])
    totals = flags.agg(
        F.count(F.lit(1)).alias("_universe"),
        *[F.sum(f"_{s}").alias(f"_{s}") for s in sources],
        F.sum(all_in).alias("_conflated"),
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"_{s}").alias("n")) for s in [*sources, "conflated"]])
    )
    out = totals.select(F.col("_universe"), rows.alias("_r"))
    return out.select(
        F.col("_r")["source"].alias("source"),
        F.coalesce(F.col("_r")["n"], F.lit(0)).cast("bigint").alias("n_present"),
        (F.col("_universe") - F.coalesce(F.col("_r")["n"], F.lit(0))).cast("bigint").alias("n_missing"),
    )


def census_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's residence-type total against its age-table total and band sum."""
    inputs = Inputs(spark, base_dir)
    ts001 = pivot_topic_counts(spark, base_dir, "TS001").select(
        census.AREA_KEY, (F.col("TS001Code_1") + F.col("TS001Code_2")).alias("ts001_total")
    )
    bands = reduce(lambda a, b: a + b, [F.col(b) for b in census.AGE_BANDS])
    ages = inputs.area_ages.groupBy(F.col("geography_code").alias(census.AREA_KEY)).agg(
        F.sum(census.AGE_TOTAL).alias("age_total"), F.sum(bands).alias("bands_total")
    )
    joined = ts001.join(ages, census.AREA_KEY, "full_outer")
    consistent = (
        F.col("ts001_total").isNotNull()
        & F.col("age_total").isNotNull()
        & F.col("bands_total").isNotNull()
        & (F.col("ts001_total") == F.col("age_total"))
        & (F.col("age_total") == F.col("bands_total"))
    )
    return joined.select(
        census.AREA_KEY, "ts001_total", "age_total", "bands_total", F.coalesce(consistent, F.lit(False)).alias("consistent")
    )


COUNT_COLUMNS = ("topic", "output_areas_code", "output_areas", "category_code", "category", "observation")


def quarantine_census_rows(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Label every long census row clean (NULL reason) or with the first failing check.

    Checks in order: NULL observation, negative observation, unknown topic,
    repeat of an identical row (all copies but one). Identical rows are
    counted and expanded again in bounded chunks, so a group of copies is
    never held or written whole by one task. Writes the clean and the
    quarantined rows as two tables.
    """
    ws = workspace_for(spark, workspace, "quarantine")
    counts = gather_copies(Inputs(spark, base_dir).area_counts, *COUNT_COLUMNS)
    groups = counts.groupBy(*COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    reason = (
        F.when(F.col("observation").isNull(), F.lit("null_observation"))
        .when(F.col("observation") < 0, F.lit("negative_observation"))
        .when(~F.col("topic").isin(list(census.TOPICS)), F.lit("unknown_topic"))
    )
    groups = groups.withColumn("_reason", reason)
    rows = expand_counted_groups(groups, "_k", "_i")
    labelled = rows.withColumn(
        "reason",
        F.when(F.col("_reason").isNotNull(), F.col("_reason")).when(F.col("_i") > 0, F.lit("repeat")),
    ).select("topic", "output_areas_code", "output_areas", "category_code", "category", "observation", "reason")
    written = ws.save(labelled, "area_counts_labelled", mode="replace")
    ws.save(written.where(F.col("reason").isNull()).drop("reason"), "area_counts_clean", mode="replace")
    ws.save(written.where(F.col("reason").isNotNull()), "area_counts_quarantine", mode="replace")
    return written.select("topic", "output_areas_code", "category_code", "observation", "reason")


def dedupe_census_counts(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the long census table with exact repeated rows removed."""
    ws = workspace_for(spark, workspace, "dedupe")
    counts = Inputs(spark, base_dir).area_counts.select(*COUNT_COLUMNS)
    return ws.save(gather_copies(counts, *COUNT_COLUMNS).distinct(), "area_counts_dedup", mode="replace")


def census_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """National total of every topic and category, and its share of the topic total."""
    counts = Inputs(spark, base_dir).area_counts
    per_code = (
        counts.where(F.col("category_code").isNotNull())
        .groupBy("topic", "category_code")
        .agg(F.min("category").alias("category"), F.sum("observation").alias("total"))
    )
    # One row per category: the topic window is small whatever the data size.
    w = Window.partitionBy("topic")
    return per_code.withColumn("share", F.try_divide(F.col("total").cast("double"), F.sum("total").over(w).cast("double")))


def census_topic_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: areas with rows, rows, distinct codes, NULL observations and repeated rows."""
    counts = Inputs(spark, base_dir).area_counts
    # With each area in one task, its copies and its topics are counted there.
    groups = gather_copies(counts, "output_areas").groupBy(*COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    areas = groups.groupBy("topic", "output_areas").agg(
        F.sum("_k").alias("_rows"),
        F.sum(F.when(F.col("observation").isNull(), F.col("_k")).otherwise(0)).alias("_null"),
        F.sum(F.col("_k") - 1).alias("_repeated"),
    )
    topics = areas.groupBy("topic").agg(
        F.count("output_areas").alias("n_areas"),
        F.sum("_rows").alias("n_rows"),
        F.sum("_null").alias("n_null_observation"),
        F.sum("_repeated").alias("n_repeated_rows"),
    )
    codes = counts.groupBy(F.col("topic").alias("_topic")).agg(F.countDistinct("category_code").alias("n_codes"))
    return topics.join(codes, F.col("topic").eqNullSafe(F.col("_topic"))).select(
        "topic", "n_areas", "n_rows", "n_codes", "n_null_observation", "n_repeated_rows"
    )


def authority_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local authority: areas, residents, land, density and young and old age shares."""
    areas = Inputs(spark, base_dir).areas
    young = census.band_columns(0, 14)
    old = census.band_columns(65, 200)
    agg = areas.groupBy(census.AUTHORITY).agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.sum(pop_expr()).alias("population"),
        F.sum(census.LAND_HECTARES).alias("hectares"),
        F.sum(census.AGE_TOTAL).alias("_total"),
        *[F.sum(b).alias(f"_y{i}") for i, b in enumerate(young)],
        *[F.sum(b).alias(f"_o{i}") for i, b in enumerate(old)],
    )
    ysum = reduce(lambda a, b: a + b, [F.col(f"_y{i}") for i in range(len(young))])
    osum = reduce(lambda a, b: a + b, [F.col(f"_o{i}") for i in range(len(old))])

    def share(x):
        return F.try_divide(x.cast("double"), F.col("_total").cast("double"))

    return agg.select(
        census.AUTHORITY,
        "n_areas",
        "population",
        "hectares",
        F.try_divide(F.col("_total").cast("double"), F.col("hectares")).alias("density"),
        share(ysum).alias("share_0_14"),
        share(osum).alias("share_65_over"),
    )


def densest_areas_top100(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` areas with the most residents per hectare of land.

    A top-n sort: each task keeps its own best ``n`` before one final merge.
    """
    areas = Inputs(spark, base_dir).areas
    dense = areas.where(F.col(census.AGE_TOTAL).isNotNull() & (F.col(census.LAND_HECTARES) > 0)).select(
        census.AREA_KEY,
        census.AUTHORITY,
        (F.col(census.AGE_TOTAL).cast("double") / F.col(census.LAND_HECTARES)).alias("density"),
    )
    top = dense.orderBy(F.desc("density"), F.asc(census.AREA_KEY)).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.desc("density"), F.asc(census.AREA_KEY))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), census.AREA_KEY, census.AUTHORITY, "density")

