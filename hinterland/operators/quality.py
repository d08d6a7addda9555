"""Data-quality operators: counted groups of copies, validation splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one group generated by one task when a counted group is expanded.
EXPAND_CHUNK = 100_000
# Rows that one task groups when copies are brought together.
ROWS_PER_TASK = 500_000
# Up to this many partitions, Spark writes a shuffle without holding its rows in memory.
MAX_PARTITIONS = 200


def gather_copies(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with equal values of ``columns`` in one task, and few enough rows there to group them in memory.

    Parquet files of repeated text are small for their rows. Tasks of equal
    bytes would each group many millions of rows before the first shuffle.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(max(df.count() // ROWS_PER_TASK + 1, least), MAX_PARTITIONS), *columns)


def expand_counted_groups(groups: DataFrame, count_col: str, index_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn ``(row, k)`` back into ``k`` rows numbered ``0 .. k-1`` in ``index_col``.

    Groups of at most ``chunk`` copies expand where they are. Larger groups
    are first cut into chunks that are spread over tasks by a shuffle of the
    chunk descriptors, so one huge group of copies is expanded in parallel.
    The count column is dropped.
    """
    k = F.col(count_col)
    small = groups.where(k <= chunk).withColumn(
        index_col, F.explode(F.sequence(F.lit(0).cast("bigint"), k.cast("bigint") - 1))
    )
    big = groups.where(k > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(k / F.lit(chunk)).cast("bigint") - 1))
    )
    big = big.repartition("_chunk", *[c for c in groups.columns if c != count_col]).withColumn(
        index_col,
        F.explode(
            F.sequence(
                F.col("_chunk") * chunk,
                F.least(k.cast("bigint"), (F.col("_chunk") + 1) * chunk) - 1,
            )
        ),
    ).drop("_chunk")
    return small.unionByName(big).drop(count_col)


def validate_sites(
    shops: DataFrame,
    key: str = "store_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Shops with ``valid`` and ``reason`` (the first failing check, else NULL).

    Checks in order: the id (trimmed, upper-cased) is shared with another
    row, either coordinate is missing, latitude outside -90..90, longitude
    outside -180..180. Duplicate ids are found by a partially aggregated
    count joined back on the normalised id.
    """
    norm = F.upper(F.trim(F.col(key)))
    keyed = shops.withColumn("_norm_id", norm)
    counts = keyed.groupBy("_norm_id").agg(F.count(F.lit(1)).alias("_n_id"))
    joined = keyed.join(counts, "_norm_id", "left")
    reason = (
        F.when(F.col("_n_id") > 1, F.lit("duplicate_id"))
        .when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit("missing_coordinates"))
        .when((F.col(lat) < -90) | (F.col(lat) > 90), F.lit("latitude_out_of_range"))
        .when((F.col(lon) < -180) | (F.col(lon) > 180), F.lit("longitude_out_of_range"))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_norm_id", "_n_id")
    )
