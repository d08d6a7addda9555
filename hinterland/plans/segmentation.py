"""Segmentation: scored sites, the final mapped table, and the whole job end to end.

The end-to-end run is a list of steps over one workspace. Each step reads
the tables written by earlier steps and writes its own; a step is recorded
as finished only after its tables are complete. A restart skips finished
steps and rebuilds any step that was interrupted, replacing its partial
output, so no table ever holds rows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland import census
from hinterland.functions.geo import make_point
from hinterland.functions.text import wkt_point
from hinterland.operators.catchment import catchment_profile
from hinterland.operators.kmeans import KMeansModel, fit_kmeans
from hinterland.operators.pca import PCAModel, fit_pca
from hinterland.operators.reshape import conflate, topic_categories
from hinterland.plans import areas as area_plans
from hinterland.plans.common import Inputs, workspace_for
from hinterland.plans.models import DEFAULT_SEED, feature_table, kmeans_model, pca_model
from hinterland.sources.tables import RAW_TABLES, csv_export, csv_read_back, load_manifest, read_tables
from hinterland.sources.workspace import Workspace

FEATURES = list(census.FEATURES)
FINAL_TABLE = "FINAL_STORE_CLUSTERS"

# Ten map colours for clusters 1..10 (cycled beyond 10).
DEFAULT_PALETTE = (
    "#1f77b4",
    "#ff7f0e",
    "#2ca02c",
    "#d62728",
    "#9467bd",
    "#8c564b",
    "#e377c2",
    "#7f7f7f",
    "#bcbd22",
    "#17becf",
)


def cluster_plot(features: DataFrame, kmeans: KMeansModel, pca: PCAModel) -> DataFrame:
    """Site, cluster, two plot coordinates and the features; both scores in one projection."""
    scored = kmeans.predict(features, "CENTROID_ID")
    pcs = pca.score_columns()
    return scored.select(
        "Store", "CENTROID_ID", pcs[0].alias("PCA_X"), pcs[1].alias("PCA_Y"), *FEATURES
    )


def final_clusters(plot: DataFrame, sites_geom: DataFrame) -> DataFrame:
    """Plot rows inner-joined to the sites: names, ids, clusters, location, region, features."""
    sites = sites_geom.select(
        F.col("store_id").alias("_sid"),
        F.col("store_name"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        "geom",
        F.col("region").alias("Region"),
    )
    joined = plot.join(sites, plot["Store"] == sites["_sid"], "inner")
    return joined.select(
        F.col("store_name").alias("Store"),
        F.col("_sid").alias("StoreID"),
        F.col("CENTROID_ID").alias("Cluster"),
        "PCA_X",
        "PCA_Y",
        "Latitude",
        "Longitude",
        "geom",
        "Region",
        *FEATURES,
    )


def final_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("Cluster"), F.asc("Store"), F.asc("StoreID"))


def _models(spark: SparkSession, base_dir: str, ws: Workspace) -> tuple[KMeansModel, PCAModel]:
    return kmeans_model(spark, base_dir, ws), pca_model(spark, base_dir, ws)


def cluster_plot_table(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Cluster id and plot coordinates of every site with its features, by cluster then site."""
    ws = workspace_for(spark, workspace, "segments")
    km, pca = _models(spark, base_dir, ws)
    plot = cluster_plot(feature_table(spark, base_dir, ws), km, pca)
    return plot.orderBy(F.asc_nulls_last("CENTROID_ID"), F.asc("Store"))


def final_site_clusters(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write ``FINAL_STORE_CLUSTERS`` (replacing any earlier one) and return it in order."""
    ws = workspace_for(spark, workspace, "segments")
    km, pca = _models(spark, base_dir, ws)
    plot = cluster_plot(feature_table(spark, base_dir, ws), km, pca)
    sites = area_plans.site_geometry(Inputs(spark, base_dir).shops)
    ws.save(final_clusters(plot, sites), FINAL_TABLE, mode="replace")
    return final_order(ws.table(FINAL_TABLE))


def map_layer(final: DataFrame, palette=DEFAULT_PALETTE, radius_m: int = 10_000, opacity: float = 0.5) -> DataFrame:
    """Map rows: WKT point, circle radius, opacity and the cluster's colour."""
    colours = F.array(*[F.lit(c) for c in palette])
    idx = F.pmod(F.col("Cluster") - 1, F.lit(len(palette))) + 1
    return final.select(
        "StoreID",
        "Cluster",
        wkt_point(F.col("Longitude"), F.col("Latitude")).alias("wkt"),
        F.lit(radius_m).cast("bigint").alias("radius_m"),
        F.lit(float(opacity)).alias("opacity"),
        F.element_at(colours, idx.cast("int")).alias("colour"),
    )


def cluster_map_layer(spark: SparkSession, base_dir: str, palette=DEFAULT_PALETTE) -> DataFrame:
    """Map-ready rows of the final clustered sites."""
    return map_layer(final_site_clusters(spark, base_dir), palette)


def export_final_clusters_csv(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the final table as a CSV folder (points as WKT) and return the file read back."""
    ws = workspace_for(spark, workspace, "segments")
    final = final_site_clusters(spark, base_dir, ws)
    path = ws.path("final_store_clusters_csv")
    csv_export(final, path)
    schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name == "geom" else f.dataType)
            for f in final.schema.fields
        ]
    )
    return csv_read_back(spark, path, schema).select("Store", "StoreID", "Cluster", "geom")


def cluster_region_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites per cluster and region, and each region's share of its cluster."""
    final = final_site_clusters(spark, base_dir)
    counts = final.groupBy("Cluster", "Region").agg(F.count(F.lit(1)).alias("n_sites"))
    # One row per cluster and region: the per-cluster window is small.
    w = Window.partitionBy("Cluster")
    return counts.withColumn(
        "share_of_cluster", F.col("n_sites").cast("double") / F.sum("n_sites").over(w).cast("double")
    )


def cluster_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites, summed population and mean plot position per cluster."""
    final = final_site_clusters(spark, base_dir)
    return final.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("K10Totalpop").alias("total_population"),
        F.avg("PCA_X").alias("mean_pca_x"),
        F.avg("PCA_Y").alias("mean_pca_y"),
    )


def upsert_site_clusters(spark: SparkSession, base_dir: str, workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Merge a batch of site rows into ``FINAL_STORE_CLUSTERS`` with the saved models.

    Each batch site's features are recomputed over all areas and scored
    with the saved models, which are not refitted. Its row replaces the one
    with the same id, or is inserted; a batch site without a catchment is
    removed. Other rows are untouched.
    """
    inputs = Inputs(spark, base_dir)
    km = KMeansModel.load(spark, workspace.path("models", "kmeans"))
    pca = PCAModel.load(spark, workspace.path("models", "pca"))
    feats = catchment_profile(batch, inputs.areas, order=False)
    fresh = final_clusters(cluster_plot(feats, km, pca), area_plans.site_geometry(batch))
    current = workspace.table(FINAL_TABLE)
    ids = batch.select(F.col("store_id").alias("StoreID"))
    kept = current.join(ids, "StoreID", "left_anti")
    merged = kept.unionByName(fresh.select(*current.columns))
    return workspace.save(merged, FINAL_TABLE).select("StoreID", "Cluster", "PCA_X", "PCA_Y", "K10Totalpop")


# End-to-end run ----------------------------------------------------------------

STEPS_TABLE = "_steps"


class Segmentation:
    """The whole job as named steps over one workspace, restartable after a stop."""

    STEP_NAMES = (
        "load_raw_tables",
        "pivot_census_topics",
        "conflate_census_areas",
        "reproject_area_centroids",
        "make_site_and_area_points",
        "attach_area_geography",
        "catchment_features_10km",
        "train_kmeans_segments",
        "train_pca_projection",
        "final_site_clusters",
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        workspace: Workspace,
        radius_m: float = census.CATCHMENT_RADIUS_M,
        k: int = 10,
        n_components: int = 2,
        seed: int = DEFAULT_SEED,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.ws = workspace
        self.radius_m = radius_m
        self.k = k
        self.n_components = n_components
        self.seed = seed

    # Step bookkeeping ---------------------------------------------------------------

    def finished(self) -> set[str]:
        if not self.ws.exists(STEPS_TABLE):
            return set()
        return {r["step"] for r in self.ws.table(STEPS_TABLE).select("step").distinct().collect()}

    def _record(self, step: str) -> None:
        row = self.spark.createDataFrame([(step,)], "step string").withColumn("finished_at", F.current_timestamp())
        self.ws.save(row, STEPS_TABLE, mode="append")

    def run(self, until: str | None = None) -> DataFrame | None:
        """Run every unfinished step in order, stopping after ``until`` if given.

        Returns the final table when the last step has run.
        """
        done = self.finished()
        steps: dict[str, Callable[[], None]] = {n: getattr(self, f"_step_{n}") for n in self.STEP_NAMES}
        for name in self.STEP_NAMES:
            if name not in done:
                steps[name]()
                self._record(name)
            if name == until:
                break
        if "final_site_clusters" in self.finished():
            return final_order(self.ws.table(FINAL_TABLE))
        return None

    # Steps -------------------------------------------------------------------------

    def _step_load_raw_tables(self) -> None:
        load_manifest(self.ws, read_tables(self.spark, self.base_dir, RAW_TABLES), replace=True).collect()

    def _step_pivot_census_topics(self) -> None:
        counts = self.ws.table("area_counts")
        # A partial table from an interrupted run is replaced.
        area_plans.write_topic_pivots(self.ws, counts, topic_categories(counts, census.TOPICS), mode="replace")

    def _step_conflate_census_areas(self) -> None:
        pivots = [self.ws.table(f"PVT_{t}") for t in census.TOPICS]
        ages = area_plans.age_table(self.ws.table("area_ages"))
        conflated = conflate(
            pivots[0],
            census.AREA_KEY,
            [(p, census.AREA_KEY, ()) for p in pivots[1:]] + [(ages, "geography_code", census.AGE_METADATA)],
        )
        self.ws.save(conflated, "PVT_Conflated", mode="replace")

    def _step_reproject_area_centroids(self) -> None:
        self.ws.save(area_plans.centroid_coordinates(self.ws.table("area_centroids")), "area_centroids_wgs84", mode="replace")

    def _step_make_site_and_area_points(self) -> None:
        self.ws.save(area_plans.site_geometry(self.ws.table("shops")), "shops_geom", mode="replace")
        cents = self.ws.table("area_centroids_wgs84").withColumn(census.CENTROID, make_point("longitude", "latitude"))
        self.ws.save(cents, "area_centroids_geom", mode="replace")

    def _step_attach_area_geography(self) -> None:
        attached = area_plans.attach_geography(
            self.ws.table("PVT_Conflated"), self.ws.table("area_measures"), self.ws.table("area_centroids_geom")
        )
        self.ws.save(attached, "PVT_Conflated_Geo", mode="replace")

    def _step_catchment_features_10km(self) -> None:
        feats = catchment_profile(self.ws.table("shops_geom"), self.ws.table("PVT_Conflated_Geo"), self.radius_m, order=False)
        self.ws.save(feats, "K10Raw", mode="replace")

    def _step_train_kmeans_segments(self) -> None:
        model = fit_kmeans(self.ws.table("K10Raw"), "Store", FEATURES, k=self.k, seed=self.seed)
        model.save(self.spark, self.ws.path("models", "kmeans"))

    def _step_train_pca_projection(self) -> None:
        model = fit_pca(self.ws.table("K10Raw"), FEATURES, self.n_components)
        model.save(self.spark, self.ws.path("models", "pca"))

    def _step_final_site_clusters(self) -> None:
        km = KMeansModel.load(self.spark, self.ws.path("models", "kmeans"))
        pca = PCAModel.load(self.spark, self.ws.path("models", "pca"))
        plot = cluster_plot(self.ws.table("K10Raw"), km, pca)
        self.ws.save(final_clusters(plot, self.ws.table("shops_geom")), FINAL_TABLE, mode="replace")


def site_segmentation_end_to_end(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None, **params
) -> DataFrame:
    """Raw tables to the final clustered site table in one call."""
    ws = workspace_for(spark, workspace, "segmentation")
    return Segmentation(spark, base_dir, ws, **params).run()
