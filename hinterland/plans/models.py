"""Model jobs: standardising features, k-means, PCA and their diagnostics.

Every job starts from the feature table ``K10Raw`` written to the
workspace, so fitting reads a materialised table rather than re-running the
distance join in every round.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.operators.catchment import catchment_profile
from hinterland.operators.kmeans import (
    KMeansModel,
    assignment_stats,
    davies_bouldin,
    davies_bouldin_from_stats,
    fit_kmeans,
    fit_kmeans_by_group,
    fit_kmeans_many,
    fit_standardizer,
    identity_standardizer,
    model_points,
    seed_centres,
    squared_distance,
)
from hinterland.operators.pca import PCAModel, fit_pca
from hinterland.operators.similarity import nearest_vectors
from hinterland.plans.catchments import catchment_features_10km
from hinterland.plans.common import Inputs, workspace_for
from hinterland.sources.workspace import Workspace

FEATURES = list(census.FEATURES)
DEFAULT_SEED = 42


def feature_table(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """``K10Raw`` of the workspace, built from the raw tables if missing."""
    if not ws.exists("K10Raw"):
        catchment_features_10km(spark, base_dir, ws)
    return ws.table("K10Raw")


def standardized(features: DataFrame) -> DataFrame:
    """Each feature as a z-score over the sites with a value; NULL stays NULL."""
    std = fit_standardizer(features, FEATURES)
    return std.transform(features).select("Store", *[F.col(f).cast("double").alias(f) for f in FEATURES])


def standardize_site_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the twelve features (mean and sample deviation over all sites)."""
    ws = Workspace.fresh(spark, "standardize")
    return standardized(feature_table(spark, base_dir, ws))


def kmeans_model(
    spark: SparkSession, base_dir: str, ws: Workspace, k: int = 10, seed: int = DEFAULT_SEED, name: str = "kmeans"
) -> KMeansModel:
    """The workspace's saved k-means model, fitted and saved first if missing."""
    path = ws.path("models", name)
    if not ws.has_model(path):
        model = fit_kmeans(feature_table(spark, base_dir, ws), "Store", FEATURES, k=k, seed=seed)
        model.save(spark, path)
    return KMeansModel.load(spark, path)


def pca_model(spark: SparkSession, base_dir: str, ws: Workspace, n_components: int = 2, name: str = "pca") -> PCAModel:
    """The workspace's saved PCA model, fitted and saved first if missing."""
    path = ws.path("models", name)
    if not ws.has_model(path):
        model = fit_pca(feature_table(spark, base_dir, ws), FEATURES, n_components)
        model.save(spark, path)
    return PCAModel.load(spark, path)


def train_kmeans_segments(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and save k-means (k-means++ seeding, standardised); one row per centre with its size."""
    ws = workspace_for(spark, workspace, "kmeans")
    model = fit_kmeans(feature_table(spark, base_dir, ws), "Store", FEATURES, k=k, seed=seed)
    model.save(spark, ws.path("models", "kmeans"))
    stats = assignment_stats(model, feature_table(spark, base_dir, ws))
    rows = [(i + 1, list(c), stats.get(i + 1, (0, None, None))[0]) for i, c in enumerate(model.centres)]
    return spark.createDataFrame(rows, "centroid_id bigint, centre array<double>, n_sites bigint")


def apply_kmeans_segments(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Nearest centre and distances to all centres for every feature row."""
    ws = workspace_for(spark, workspace, "kmeans")
    model = kmeans_model(spark, base_dir, ws)
    scored = model.predict(feature_table(spark, base_dir, ws), "CENTROID_ID", "nearest_centroids_distance")
    return scored.select("Store", "CENTROID_ID", "nearest_centroids_distance")


def kmeans_plus_plus_seeds(
    spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The k initial centres that k-means++ seeding draws from the standardised sites."""
    ws = Workspace.fresh(spark, "seeds")
    z = standardized(feature_table(spark, base_dir, ws))
    points = model_points(z, "Store", identity_standardizer(FEATURES))
    chosen = seed_centres(points, k, seed, "kmeans++").get("__all__")
    if chosen is None:
        raise ValueError(f"fewer than {k} distinct feature vectors")
    rows = [(i + 1, sid, v) for i, (sid, v) in enumerate(chosen)]
    return spark.createDataFrame(rows, "seed_order bigint, Store string, centre array<double>")


def site_centroid_distances(spark: SparkSession, base_dir: str, n: int = 3, workspace: Workspace | None = None) -> DataFrame:
    """For each site, the ``n`` nearest k-means centres in standardised space."""
    ws = workspace_for(spark, workspace, "kmeans")
    model = kmeans_model(spark, base_dir, ws)
    feats = feature_table(spark, base_dir, ws)
    d = feats.select("Store", F.posexplode(F.slice(model.distances(), 1, n)).alias("_pos", "_d"))
    return d.select(
        "Store",
        (F.col("_pos") + 1).cast("bigint").alias("rank"),
        F.col("_d")["centroid_id"].alias("centroid_id"),
        F.col("_d")["distance"].alias("distance"),
    )


def davies_bouldin_index(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Davies-Bouldin index of the k-means clustering of the sites."""
    ws = workspace_for(spark, workspace, "kmeans")
    model = kmeans_model(spark, base_dir, ws)
    n, db = davies_bouldin(model, feature_table(spark, base_dir, ws))
    return spark.createDataFrame([(n, db)], "n_clusters bigint, davies_bouldin double")


def kmeans_within_cost(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Members and summed squared distance to the centre, per cluster."""
    ws = workspace_for(spark, workspace, "kmeans")
    model = kmeans_model(spark, base_dir, ws)
    stats = assignment_stats(model, feature_table(spark, base_dir, ws))
    rows = [(cid, n, sse) for cid, (n, _, sse) in sorted(stats.items())]
    return spark.createDataFrame(rows, "centroid_id bigint, n_sites bigint, sse double")


def sweep_rows(
    features: DataFrame, ks=range(2, 13), standardize=(True, False), inits=("kmeans++", "random"), seed: int = DEFAULT_SEED
) -> list[tuple]:
    """``(k, standardized, init, davies_bouldin, cost)`` for every combination, all fitted together."""
    configs = [(int(k), bool(std), init) for std in standardize for init in inits for k in ks]
    rows = []
    for (k, std, init), (model, stats) in zip(configs, fit_kmeans_many(features, "Store", FEATURES, configs, seed=seed)):
        if model is None:
            rows.append((k, std, init, None, None))
            continue
        db = davies_bouldin_from_stats(model, stats)
        rows.append((k, std, init, db, float(sum(s[2] for s in stats.values()))))
    return rows


SWEEP_SCHEMA = "k bigint, standardized boolean, init string, davies_bouldin double, cost double"


def kmeans_sweep(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Davies-Bouldin score and cost of k-means for k 2..12, with and without scaling, two seedings."""
    ws = Workspace.fresh(spark, "sweep")
    feats = feature_table(spark, base_dir, ws).persist()
    try:
        rows = sweep_rows(feats, seed=seed)
    finally:
        feats.unpersist()
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def choose_cluster_count(spark: SparkSession, base_dir: str, ks=range(2, 13), seed: int = DEFAULT_SEED) -> DataFrame:
    """The k with the lowest Davies-Bouldin score (standardised, k-means++), ties to the lower k."""
    ws = Workspace.fresh(spark, "choosek")
    feats = feature_table(spark, base_dir, ws).persist()
    try:
        rows = sweep_rows(feats, ks=ks, standardize=(True,), inits=("kmeans++",), seed=seed)
    finally:
        feats.unpersist()
    scored = [r for r in rows if r[3] is not None]
    if not scored:
        return spark.createDataFrame([], "k bigint, davies_bouldin double")
    best = min(scored, key=lambda r: (r[3], r[0]))
    return spark.createDataFrame([(best[0], best[3])], "k bigint, davies_bouldin double")


def train_pca_projection(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None, n_components: int = 2
) -> DataFrame:
    """Fit and save PCA of the standardised features; one row per component."""
    ws = workspace_for(spark, workspace, "pca")
    model = fit_pca(feature_table(spark, base_dir, ws), FEATURES, n_components)
    model.save(spark, ws.path("models", "pca"))
    total = model.total_variance()
    rows = [
        (i + 1, list(l), v, (v / total) if total else None)
        for i, (l, v) in enumerate(zip(model.loadings, model.variances))
    ]
    return spark.createDataFrame(rows, "component bigint, loadings array<double>, variance double, variance_share double")


def apply_pca_projection(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Scores of every feature row on the saved principal components."""
    ws = workspace_for(spark, workspace, "pca")
    model = pca_model(spark, base_dir, ws)
    return model.project(feature_table(spark, base_dir, ws), keep=["Store"])


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eigenvalues of the feature correlation matrix and each one's share of the total."""
    ws = Workspace.fresh(spark, "pca")
    model = fit_pca(feature_table(spark, base_dir, ws), FEATURES, len(FEATURES))
    values = list(model.all_eigenvalues)
    total = float(sum(values))
    cum = np.cumsum(values) / total if total else [None] * len(values)
    rows = [(i + 1, v, (v / total) if total else None, float(c) if c is not None else None) for i, (v, c) in enumerate(zip(values, cum))]
    return spark.createDataFrame(rows, "component bigint, eigenvalue double, share double, cumulative_share double")


def pca_loadings(spark: SparkSession, base_dir: str, n_components: int = 2) -> DataFrame:
    """Loading of every feature on each component, signs fixed."""
    ws = Workspace.fresh(spark, "pca")
    model = fit_pca(feature_table(spark, base_dir, ws), FEATURES, n_components)
    rows = [(f, i + 1, float(w)) for i, load in enumerate(model.loadings) for f, w in zip(FEATURES, load)]
    return spark.createDataFrame(rows, "feature string, component bigint, loading double")


def _feature_long(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per site and feature: ``feature`` and ``value`` (double)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])
    )
    return df.select(*id_cols, pairs.alias("_f")).select(*id_cols, F.col("_f")["feature"].alias("feature"), F.col("_f")["value"].alias("value"))


def cluster_feature_profile(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Mean raw feature value per cluster, against the mean over all sites."""
    ws = workspace_for(spark, workspace, "kmeans")
    model = kmeans_model(spark, base_dir, ws)
    feats = feature_table(spark, base_dir, ws)
    scored = model.predict(feats, "centroid_id")
    sizes = scored.where(F.col("centroid_id").isNotNull()).groupBy("centroid_id").agg(F.count(F.lit(1)).alias("n_sites"))
    long = _feature_long(scored, ["centroid_id"])
    overall = long.groupBy("feature").agg(F.avg("value").alias("overall_mean"))
    per = long.where(F.col("centroid_id").isNotNull()).groupBy("centroid_id", "feature").agg(F.avg("value").alias("mean_value"))
    return (
        per.join(sizes, "centroid_id")
        .join(overall, "feature")
        .select(
            "centroid_id",
            "feature",
            "n_sites",
            "mean_value",
            "overall_mean",
            F.try_divide(F.col("mean_value"), F.col("overall_mean")).alias("index"),
        )
    )


def site_feature_outliers(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Sites and features whose z-score lies beyond ``threshold`` deviations."""
    ws = Workspace.fresh(spark, "outliers")
    z = standardized(feature_table(spark, base_dir, ws))
    long = _feature_long(z, ["Store"]).withColumnRenamed("value", "z")
    return long.where(F.abs(F.col("z")) > threshold)


def similar_sites_top5(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For each site, the ``n`` nearest other sites by standardised features."""
    ws = Workspace.fresh(spark, "similar")
    z = standardized(feature_table(spark, base_dir, ws))
    points = model_points(z, "Store", identity_standardizer(FEATURES)).select(F.col("_id").alias("Store"), F.col("_v"))
    return nearest_vectors(points, "Store", "_v", n).select(
        "Store", "rank", F.col("neighbour").alias("similar_store"), "distance"
    )


def segments_by_group(features: DataFrame, group_col: str, ws: Workspace, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """``features`` with ``cluster``: each group's sites clustered by a standardised k-means of its own.

    All groups are fitted together: every seeding and Lloyd round is one
    aggregate. The models are saved as one table, ``segment_models``, with a
    row per group. Groups with fewer than ``k`` distinct vectors have no model
    and no clusters, nor have sites with a NULL feature.
    """
    models = fit_kmeans_by_group(features, "Store", group_col, FEATURES, k=k, seed=seed)
    rows = [
        (group, list(m.standardizer.means), list(m.standardizer.scales), [(i, list(c)) for i, c in enumerate(m.centres, 1)])
        for group, m in models.items()
        if m is not None
    ]
    schema = "_group string, _means array<double>, _scales array<double>, _cs array<struct<centroid_id:bigint, c:array<double>>>"
    saved = ws.save(features.sparkSession.createDataFrame(rows, schema), "segment_models")
    x = F.array(*[F.col(f).cast("double") for f in FEATURES])
    complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in FEATURES])
    z = F.zip_with(
        F.zip_with(x, F.col("_means"), lambda a, m: F.struct(a.alias("x"), m.alias("m"))),
        F.col("_scales"),
        lambda xm, s: F.when(s == 0, F.lit(0.0)).otherwise((xm["x"] - xm["m"]) / s),
    )
    best = F.array_min(
        F.transform(F.col("_cs"), lambda c: F.struct(squared_distance(z, c["c"]).alias("d"), c["centroid_id"].alias("id")))
    )["id"]
    return features.join(saved, F.col(group_col).eqNullSafe(F.col("_group")), "left").select(
        *features.columns, F.when(complete & F.col("_cs").isNotNull(), best).cast("bigint").alias("cluster")
    )


def segment_sites_per_region(
    spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED, workspace: Workspace | None = None
) -> DataFrame:
    """Each site's cluster within its region, from one model per region."""
    ws = workspace_for(spark, workspace, "regions")
    regions = Inputs(spark, base_dir).shops.select(F.col("store_id").alias("Store"), "region")
    features = feature_table(spark, base_dir, ws).join(regions, "Store", "inner")
    return segments_by_group(features, "region", ws, k, seed).select("region", "Store", "cluster")


def stability_without_each_group(sites: DataFrame, group_col: str, ws: Workspace, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """How far the clusters of ``sites`` persist when the model is fitted without each group in turn.

    ``sites`` has ``Store``, ``cluster``, the features and a group. All refits
    run in the same rounds. Columns: ``left_out``, ``Store``, ``cluster``,
    ``refit_cluster`` and ``agreement``: of the sites that share a site's old or
    new cluster, the share that have both in common. Clusters meet in a small
    table of counts, never site by site.
    """
    groups = [r[0] for r in sites.select(group_col).distinct().collect()]
    others = F.explode(F.filter(F.array(*[F.lit(g) for g in sorted(groups)]), lambda g: g != F.col(group_col)))
    copies = sites.select("Store", "cluster", *FEATURES, others.alias("left_out"))
    refits = segments_by_group(copies.withColumnRenamed("cluster", "first_cluster"), "left_out", ws, k, seed)
    fits = ws.save(refits.select("left_out", "Store", F.col("first_cluster").alias("cluster"), F.col("cluster").alias("refit_cluster")), "refits")
    both = fits.groupBy("left_out", "cluster", "refit_cluster").agg(F.count(F.lit(1)).alias("both"))
    old = fits.groupBy("left_out", "cluster").agg(F.count(F.lit(1)).alias("old"))
    new = fits.groupBy("left_out", "refit_cluster").agg(F.count(F.lit(1)).alias("new"))
    counts = both.join(old, ["left_out", "cluster"]).join(new, ["left_out", "refit_cluster"])
    agreement = F.col("both") / (F.col("old") + F.col("new") - F.col("both"))
    shares = counts.select("left_out", "cluster", "refit_cluster", agreement.alias("agreement"))
    return fits.join(shares, ["left_out", "cluster", "refit_cluster"], "left").select(
        "left_out", "Store", "cluster", "refit_cluster", "agreement"
    )


def segment_stability(
    spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED, workspace: Workspace | None = None
) -> DataFrame:
    """Refit the site segments without each region in turn, and how far each site's segment persists."""
    ws = workspace_for(spark, workspace, "stability")
    regions = Inputs(spark, base_dir).shops.select(F.col("store_id").alias("Store"), "region")
    scored = kmeans_model(spark, base_dir, ws, k, seed).predict(feature_table(spark, base_dir, ws), "cluster")
    sites = ws.save(scored.where("cluster is not null").join(regions, "Store").select("Store", "cluster", *FEATURES, "region"), "scored_sites")
    return stability_without_each_group(sites, "region", ws, k, seed).withColumnRenamed("left_out", "left_out_region")


def catchment_features_by_collection(
    spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED, workspace: Workspace | None = None
) -> DataFrame:
    """Catchment features of every site of several collections, clustered within each collection."""
    ws = workspace_for(spark, workspace, "collections")
    inputs = Inputs(spark, base_dir)
    sites = inputs.raw("collection_sites")
    features = catchment_profile(sites, inputs.areas, site_key="site_id", order=False, density=inputs.centroids)
    named = features.join(sites.select(F.col("site_id").alias("Store"), "collection"), "Store")
    saved = ws.save(named.select("collection", "Store", *FEATURES), "collection_features")
    return segments_by_group(saved, "collection", ws, k, seed)


def model_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save both models, load them back, and compare every site's scores."""
    ws = Workspace.fresh(spark, "roundtrip")
    feats = feature_table(spark, base_dir, ws)
    km = fit_kmeans(feats, "Store", FEATURES, seed=DEFAULT_SEED)
    pca = fit_pca(feats, FEATURES, 2)
    km.save(spark, ws.path("models", "kmeans"))
    pca.save(spark, ws.path("models", "pca"))
    # Saving again under the same name replaces the model.
    km.save(spark, ws.path("models", "kmeans"))
    km2 = KMeansModel.load(spark, ws.path("models", "kmeans"))
    pca2 = PCAModel.load(spark, ws.path("models", "pca"))
    a = km.predict(feats, "_c1")
    a = km2.predict(a, "_c2")
    s1 = pca.score_columns("_p1_")
    s2 = pca2.score_columns("_p2_")
    a = a.select("Store", "_c1", "_c2", *s1, *s2)
    diffs = [F.abs(F.col(f"_p1_{i + 1}") - F.col(f"_p2_{i + 1}")) for i in range(len(s1))]
    return a.select(
        "Store",
        F.col("_c1").eqNullSafe(F.col("_c2")).alias("same_cluster"),
        F.greatest(*diffs).alias("max_pca_diff") if len(diffs) > 1 else diffs[0].alias("max_pca_diff"),
    )

