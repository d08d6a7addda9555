"""Catchment profiling and site segmentation on Spark.

The package turns small-area census counts and a list of sites into
catchment features, clusters and plot coordinates, using DataFrame
operations only:

* ``sources``   reading, normalising, saving and exporting tables, and the
                run workspace that holds written tables and models;
* ``functions`` column expressions: points, great-circle distance, grid
                reprojection, feature formulas;
* ``operators`` DataFrame-to-DataFrame building blocks: pivots, update
                joins, the distance join, catchment aggregation, k-means,
                PCA, data-quality splits;
* ``plans``     the named jobs that chain operators from raw tables to
                results;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__all__ = ["census", "session"]
