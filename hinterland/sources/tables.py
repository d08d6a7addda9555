"""Reading raw tables, loading CSV files, normalising headers, exporting CSV."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland.functions.text import wkt_point
from hinterland.sources.workspace import Workspace

# The raw input tables of the segmentation job.
RAW_TABLES: tuple[str, ...] = (
    "shops",
    "area_counts",
    "area_ages",
    "area_centroids",
    "area_measures",
    "postcodes",
)

_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


# Header normalisation ---------------------------------------------------------


def normalize_name(name: str) -> str:
    """Replace each character outside ``[A-Za-z0-9_]`` by one underscore."""
    return _UNSAFE.sub("_", name)


def header_report(table: str, columns: list[str]) -> list[tuple]:
    """Rows ``(table, position, original, normalised, collides)`` for one table."""
    normalised = [normalize_name(c) for c in columns]
    folded = [n.lower() for n in normalised]
    return [
        (table, i + 1, original, new, folded.count(new.lower()) > 1)
        for i, (original, new) in enumerate(zip(columns, normalised))
    ]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns by :func:`normalize_name`; raise if two names then collide.

    Spark resolves column names case-insensitively, so collisions are
    detected ignoring case.
    """
    new = [normalize_name(c) for c in df.columns]
    folded = [n.lower() for n in new]
    clashes = sorted({n for n in new if folded.count(n.lower()) > 1})
    if clashes:
        raise ValueError(f"column names collide after normalising: {clashes}")
    if new == df.columns:
        return df
    return df.toDF(*new)


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast 8-, 16- and 32-bit integer columns to 64-bit, so counts never overflow."""
    small = (T.ByteType, T.ShortType, T.IntegerType)
    if not any(isinstance(f.dataType, small) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("bigint").alias(f.name)
            if isinstance(f.dataType, small)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


# CSV --------------------------------------------------------------------------


def csv_load(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with one header row: BOM, CRLF, quoted commas and empty fields.

    Without a schema the types are inferred and integers widened to 64 bits.
    Pass a schema when keys look numeric (``007`` would become ``7``).
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
        df = widen_integers(df)
    else:
        df = reader.schema(schema).csv(path)
    # A UTF-8 byte-order mark may survive in the first header name.
    first = df.columns[0] if df.columns else ""
    if first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def point_as_wkt(col: F.Column) -> F.Column:
    """``POINT(lon lat)`` text of a point struct, in shortest round-trip decimals."""
    return F.when(col.isNotNull(), wkt_point(col["lon"], col["lat"]))


def csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with a header line and no index column.

    Point structs (``lon``, ``lat``) are written as WKT text. Leading and
    trailing spaces are kept, fields with commas or quotes are quoted, and
    nulls are empty fields.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StructType) and {"lon", "lat"} <= set(
            field.dataType.fieldNames()
        ):
            c = point_as_wkt(c)
        cols.append(c.alias(field.name))
    (
        df.select(*cols)
        .write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`csv_export` with the given schema."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Unquoted empty fields are NULL; a quoted "" is an empty string. A
        # NUL null marker keeps the reader from folding the two together.
        .option("nullValue", "\u0000")
        .schema(schema)
        .csv(path)
    )


# Loading a set of tables ------------------------------------------------------


def save_table(workspace: Workspace, df: DataFrame, name: str, replace: bool = False) -> DataFrame:
    """Materialise ``df`` as ``name``: create-only, or create-or-replace."""
    return workspace.save(df, name, mode="replace" if replace else "create")


def load_manifest(
    workspace: Workspace, frames: Mapping[str, DataFrame], replace: bool = True
) -> DataFrame:
    """Write each input as a table of the workspace and report its row count.

    Headers are normalised (failing on a collision) and integers widened;
    values are otherwise unchanged. Returns ``(table_name, row_count)`` rows;
    the counts are read from the written tables.
    """
    counts = []
    for name, df in frames.items():
        table = name.lower()
        prepared = widen_integers(normalize_headers(df))
        written = workspace.save(prepared, table, mode="replace" if replace else "create")
        counts.append(written.select(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
