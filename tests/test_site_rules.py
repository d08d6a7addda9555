"""Site validation order and per-group k-means on rows built in the test."""

import numpy as np
import pytest

from hinterland.operators.kmeans import fit_kmeans_by_group
from hinterland.operators.quality import validate_sites


def test_validation_reasons_in_order(spark):
    # Made-up site rows: a duplicated id (after trimming and upper-casing), missing and bad coordinates.
    rows = [
        ("SX1", 52.0, 0.0),
        (" sx1", 52.0, 0.0),
        ("SX2", None, 0.0),
        ("SX3", 95.0, 0.0),
        ("SX4", 52.0, 190.0),
        ("SX5", 52.0, -1.0),
    ]
    df = spark.createDataFrame(rows, "store_id string, latitude double, longitude double")
    got = {r["store_id"]: (r["valid"], r["reason"]) for r in validate_sites(df).collect()}
    assert got == {
        "SX1": (False, "duplicate_id"),
        " sx1": (False, "duplicate_id"),
        "SX2": (False, "missing_coordinates"),
        "SX3": (False, "latitude_out_of_range"),
        "SX4": (False, "longitude_out_of_range"),
        "SX5": (True, None),
    }


def test_group_with_too_few_distinct_vectors_gets_no_model(spark):
    rng = np.random.default_rng(5)
    rows = [("big", f"b{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(40, 2)))]
    rows += [("small", f"s{i}", float(i % 3), 1.0) for i in range(8)]  # only three distinct vectors
    rows += [("big", "bn", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, id string, f1 double, f2 double")
    models = fit_kmeans_by_group(df, "id", "g", ["f1", "f2"], k=4, seed=2)
    assert models["small"] is None
    big = models["big"]
    assert big is not None and big.k == 4
    x = np.array([[r[2], r[3]] for r in rows if r[0] == "big" and r[2] is not None])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    c = np.array(big.centres)
    labels = np.argmin(((z[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    for j in range(4):
        if (labels == j).any():
            assert np.allclose(z[labels == j].mean(axis=0), c[j], atol=1e-9)
