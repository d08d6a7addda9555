"""Structured Streaming versions of the incremental jobs.

Sources are Parquet folders read as file streams. Every query keeps its
progress in a checkpoint folder inside the workspace, and writes each
micro-batch with ``foreachBatch`` into its own ``batch_id=<n>`` folder of
a sink table, replacing that folder if the batch is replayed after a
failure. Readers keep, per key, the row of the latest batch, so a restart
never loses or double-counts a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.operators.catchment import catchment_aggregate, catchment_pairs, catchment_profile
from hinterland.operators.kmeans import KMeansModel
from hinterland.operators.pca import PCAModel
from hinterland.plans import areas as area_plans
from hinterland.plans.common import Inputs, pop_expr, workspace_for
from hinterland.plans.models import kmeans_model, pca_model
from hinterland.plans.segmentation import cluster_plot, final_clusters
from hinterland.sources.tables import read_table
from hinterland.sources.workspace import Workspace


def _stream_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A file stream over ``<base_dir>/<name>.parquet`` with the table's schema."""
    schema = read_table(spark, base_dir, name).schema
    # A glob that matches exactly this table, so that a single Parquet file
    # and a folder of part files both work as the stream's source.
    path = f"{base_dir.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).parquet(path)


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def register_sink(ws: Workspace, sink: str, table: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Expose a sink folder as a view of the workspace with one row per key, and return it.

    The view picks the latest batch of each key when it is read, so a batch
    written again after a stop changes nothing and later batches show at once.
    """
    found = latest_per_key(ws.spark, sink, keys, columns)
    latest = ", ".join(f"max_by(`{c}`, batch_id) AS `{c}`" for c in columns)
    named = ", ".join(f"`{k}`" for k in keys)
    ws.spark.sql(f"CREATE OR REPLACE VIEW {ws.qualified(table)} AS SELECT {named}, {latest} FROM parquet.`{sink}` GROUP BY {named}")
    return found


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The sink's row of the latest batch for each key (one or more columns)."""
    df = spark.read.parquet(sink)
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in columns])


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def site_population_stream(spark: SparkSession, base_dir: str, ws: Workspace, name: str = "site_population"):
    """Start the stream of arriving sites that maintains each site's 10 km population.

    The static area table is written once before the stream starts, so each
    micro-batch joins against a stored table instead of re-deriving it.
    """
    areas = ws.save(Inputs(spark, base_dir).areas, f"{name}_areas", mode="replace")
    sink = ws.path("sinks", name)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = catchment_pairs(batch, areas)
        out = catchment_aggregate(
            pairs,
            {"_n": F.count(F.col(census.AREA_KEY)), "_pop": F.sum(pop_expr())},
            {"k10_OAs": F.col("_n"), "K10Totalpop": F.col("_pop")},
        ).withColumnRenamed("_site", "Store")
        _write_batch(sink)(out, batch_id)

    q = (
        _stream_source(spark, base_dir, "shops")
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", ws.path("_streams", name))
        .trigger(availableNow=True)
        .start()
    )
    return q, sink


def stream_site_catchment_population(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Each arrived site's 10 km area count and population, maintained as sites stream in."""
    ws = workspace_for(spark, workspace, "stream")
    q, sink = site_population_stream(spark, base_dir, ws)
    run_to_end(q)
    return register_sink(ws, sink, "site_population_sink", ["Store"], ["k10_OAs", "K10Totalpop"])


def census_pivot_stream(spark: SparkSession, base_dir: str, ws: Workspace, topic: str = "TS001", name: str = "census_pivot"):
    """Start the stream of long census rows that keeps the sums per area and category up to date.

    A streaming aggregation keeps the running sums in the state store, so late
    rows of an area update them; each micro-batch emits the sums it changed.
    Categories are rows here and become columns when the sink is read, so that
    a category which first arrives later fits the stored state.
    """
    sink = ws.path("sinks", name)
    rows = _stream_source(spark, base_dir, "area_counts").where(F.col("topic") == F.lit(topic))
    sums = rows.groupBy(F.col("output_areas").alias(census.AREA_KEY), "category_code").agg(F.sum("observation").alias("observation"))
    q = (
        sums.writeStream.outputMode("update")
        .foreachBatch(_write_batch(sink))
        .option("checkpointLocation", ws.path("_streams", name))
        .trigger(availableNow=True)
        .start()
    )
    return q, sink


def register_pivot_sink(ws: Workspace, sink: str, table: str, topic: str) -> DataFrame:
    """Expose the sums of a census stream as a view with one row per area and a column per category."""
    sums = register_sink(ws, sink, f"{table}_sums", [census.AREA_KEY, "category_code"], ["observation"])
    codes = sorted(r[0] for r in sums.select("category_code").distinct().collect())
    cells = [f"max(CASE WHEN category_code = {c} THEN observation END) AS `{census.topic_column(topic, c)}`" for c in codes]
    ws.spark.sql(
        f"CREATE OR REPLACE VIEW {ws.qualified(table)} AS "
        f"SELECT {census.AREA_KEY}, {', '.join(cells)} FROM {ws.qualified(f'{table}_sums')} GROUP BY {census.AREA_KEY}"
    )
    return ws.spark.table(ws.qualified(table))


def stream_census_pivot(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None, topic: str = "TS001"
) -> DataFrame:
    """Per-area pivot sums of a topic, maintained while long census rows stream in."""
    ws = workspace_for(spark, workspace, "stream")
    q, sink = census_pivot_stream(spark, base_dir, ws, topic)
    run_to_end(q)
    return register_pivot_sink(ws, sink, "census_pivot_sink", topic)


def scoring_stream(spark: SparkSession, base_dir: str, ws: Workspace, name: str = "scored_sites"):
    """Start the stream that scores arriving sites with the workspace's saved models."""
    km: KMeansModel = kmeans_model(spark, base_dir, ws)
    pca: PCAModel = pca_model(spark, base_dir, ws)
    areas = ws.save(Inputs(spark, base_dir).areas, f"{name}_areas", mode="replace")
    sink = ws.path("sinks", name)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        feats = catchment_profile(batch, areas, order=False)
        final = final_clusters(cluster_plot(feats, km, pca), area_plans.site_geometry(batch))
        _write_batch(sink)(final.select("StoreID", "Cluster", "PCA_X", "PCA_Y"), batch_id)

    q = (
        _stream_source(spark, base_dir, "shops")
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", ws.path("_streams", name))
        .trigger(availableNow=True)
        .start()
    )
    return q, sink


def stream_score_arriving_sites(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Cluster and plot coordinates of each arriving site, scored with the saved models."""
    ws = workspace_for(spark, workspace, "stream")
    q, sink = scoring_stream(spark, base_dir, ws)
    run_to_end(q)
    return register_sink(ws, sink, "scored_sites_sink", ["StoreID"], ["Cluster", "PCA_X", "PCA_Y"])
