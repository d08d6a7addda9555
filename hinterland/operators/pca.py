"""Principal component analysis of standardised features.

One aggregate computes the cross-products of the z-scores (``d(d+1)/2``
sums); the ``d``-by-``d`` correlation matrix is then decomposed on the
driver, which is model-sized work. Scores are dot products written as
column expressions, so scoring is a projection with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.operators.kmeans import Standardizer, complete_rows, fit_standardizer, identity_standardizer


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so that its largest absolute entry is positive (first such on ties)."""
    out = vectors.copy()
    for i, v in enumerate(out):
        j = int(np.argmax(np.abs(v)))
        if v[j] < 0:
            out[i] = -v
    return out


@dataclass(frozen=True)
class PCAModel:
    """Loadings (one unit vector per component) over standardised features."""

    standardizer: Standardizer
    loadings: tuple[tuple[float, ...], ...]
    variances: tuple[float, ...]
    all_eigenvalues: tuple[float, ...]
    n_rows: int

    @property
    def features(self) -> tuple[str, ...]:
        return self.standardizer.features

    def score_columns(self, prefix: str = "principal_component_") -> list[Column]:
        z = self.standardizer.columns()
        out = []
        for i, load in enumerate(self.loadings):
            s = None
            for zc, w in zip(z, load):
                term = zc * F.lit(float(w))
                s = term if s is None else s + term
            out.append(s.alias(f"{prefix}{i + 1}"))
        return out

    def project(self, df: DataFrame, keep: Sequence[str] = (), prefix: str = "principal_component_") -> DataFrame:
        """``keep`` columns and the component scores; a NULL feature gives NULL scores."""
        return df.select(*[F.col(f"`{c}`") for c in keep], *self.score_columns(prefix))

    def total_variance(self) -> float:
        return float(sum(self.all_eigenvalues))

    def to_rows(self) -> list[tuple]:
        meta = json.dumps(
            {"standardizer": self.standardizer.to_dict(), "all_eigenvalues": list(self.all_eigenvalues), "n_rows": self.n_rows}
        )
        return [(i + 1, list(map(float, l)), float(v), meta) for i, (l, v) in enumerate(zip(self.loadings, self.variances))]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write (or replace) the model as Parquet at ``path``."""
        spark.createDataFrame(
            self.to_rows(), "component bigint, loadings array<double>, variance double, meta string"
        ).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PCAModel":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["component"])
        meta = json.loads(rows[0]["meta"])
        return PCAModel(
            Standardizer.from_dict(meta["standardizer"]),
            tuple(tuple(r["loadings"]) for r in rows),
            tuple(r["variance"] for r in rows),
            tuple(meta["all_eigenvalues"]),
            meta["n_rows"],
        )


def correlation_matrix(df: DataFrame, standardizer: Standardizer) -> tuple[np.ndarray, int]:
    """Sample covariance of the standardised features (the correlation matrix) and row count."""
    z = standardizer.columns()
    d = len(z)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(z[i] * z[j]).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    n = row["n"]
    m = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"p{i}_{j}"] or 0.0
            m[i, j] = m[j, i] = v / (n - 1) if n > 1 else 0.0
    return m, n


def fit_pca(df: DataFrame, features: Sequence[str], n_components: int = 2, standardize: bool = True) -> PCAModel:
    """Top principal components of the rows without NULL features, signs fixed."""
    complete = complete_rows(df, features)
    std = fit_standardizer(complete, features) if standardize else identity_standardizer(features)
    if not standardize:
        # Centre without scaling.
        std = Standardizer(std.features, fit_standardizer(complete, features).means, tuple(1.0 for _ in features))
    cov, n = correlation_matrix(complete, std)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = fix_signs(vectors[:, order].T)
    k = min(n_components, len(features))
    return PCAModel(
        std,
        tuple(tuple(float(x) for x in vectors[i]) for i in range(k)),
        tuple(float(v) for v in values[:k]),
        tuple(float(v) for v in values),
        n,
    )
