"""Loading CSV files of any size in parallel, with exact text.

Spark splits a CSV file only if every line is a record. Values may hold line
breaks, so lines are read first, which can be split, and joined to records
afterwards: a line ends a record when the number of quotes up to it is even.
One small table tells which blocks of a file begin inside a quoted value.
Records are parsed by Spark's own parser.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hinterland.sources.tables import load_manifest, widen_integers
from hinterland.sources.workspace import Workspace

BYTE_ORDER_MARK = "\ufeff"

# An empty field is null and a quoted empty field is empty text: no value can
# equal the null marker, since a record never holds a NUL.
_PARSING = {
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}

_RECORDS = "file long, block long, kind int, record string"
WHOLE, REST, START = 0, 1, 2


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines to records. What a block only has a part of is marked: the rest or the start of a record."""
    names = ["file", "block", "kind", "record"]
    place, held, kind = None, [], WHOLE

    def row(kind: int) -> tuple:
        return (*place, kind, "\n".join(held))

    for batch in batches:
        files, blocks = batch.column("file").to_numpy(), batch.column("block").to_numpy()
        changes = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        bounds, out = [0, *changes.tolist(), batch.num_rows], []
        for at, end in zip(bounds, bounds[1:]):
            if at == end:
                continue
            key, lines = (int(files[at]), int(blocks[at])), batch.slice(at, end - at)
            if key != place:
                if key[1] == 0:
                    lines = lines.slice(1)  # the header
                if held:
                    out.append(row(REST if kind == REST else START))
                place, held = key, []
                kind = REST if lines.num_rows and lines.column("inside")[0].as_py() else WHOLE
            quotes = pc.count_substring(lines.column("line"), '"').to_numpy()
            odd = (np.cumsum(quotes) + (1 if held or kind == REST else 0)) % 2 == 1
            if not held and kind == WHOLE and not odd.any():
                columns = [lines.column("file"), lines.column("block"), pa.array(np.zeros(len(odd), np.int32)), lines.column("line")]
                yield pa.RecordBatch.from_arrays(columns, names)
                continue
            for line, goes_on in zip(lines.column("line").to_pylist(), odd.tolist()):
                held.append(line)
                if not goes_on:
                    out.append(row(kind))
                    held, kind = [], WHOLE
        if out:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row(REST if kind == REST else START)))], pa.schema(
            [("file", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()), ("record", pa.string())]
        ))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file or folder as text (``record``), without headers and line ends."""
    # A file is named by a number, since each of its lines carries the name.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    quotes = F.sum(F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("quotes")
    so_far = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = lines.groupBy("file", "block").agg(quotes).withColumn("after", F.sum("quotes").over(so_far))
    # At most a row for each block of the files, and only where a value is cut.
    inside = (F.col("after") - F.col("quotes")) % 2 == 1
    cut = F.broadcast(blocks.where(inside | (F.col("after") % 2 == 1)).select("file", "block", inside.alias("inside")))
    marked = lines.join(cut, ["file", "block"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    whole = marked.mapInArrow(_records, _RECORDS).where(F.col("kind") == WHOLE).select("record")

    # Parts of one record: a start, and the rest from the blocks after it. Only cut blocks are read for them.
    order = Window.partitionBy("file").orderBy("block", "kind")
    found = lines.join(cut, ["file", "block"]).mapInArrow(_records, _RECORDS).where(F.col("kind") != WHOLE)
    parts = found.withColumn("number", F.count(F.when(F.col("kind") == START, 1)).over(order))
    joined = parts.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("block", "kind", "record"))).alias("parts"))
    records = whole.unionByName(joined.select(F.array_join(F.col("parts.record"), "\n").alias("record")))
    return records.select(F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record")).alias("record"))


def _column_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the header of the first file."""
    line = spark.read.option("lineSep", "\n").text(path).first()
    text = line.value.removeprefix(BYTE_ORDER_MARK).removesuffix("\r") if line else ""
    columns = ", ".join(f"c{i} string" for i in range(text.count(",") + 1))
    names = spark.range(1).select(F.from_csv(F.lit(text), columns, _PARSING | {"mode": "PERMISSIVE"}).alias("r")).first().r
    return [name for name in names if name is not None]


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder, each file with a header line, as a table of ``schema``.

    Columns are found by the header's names, in any order; all must be there.
    Text stays as it is, with inner line breaks and white space. An empty field
    is null, a quoted empty field is empty text. Repeated records stay.
    A record that does not fit the schema fails the job.
    """
    names = _column_names(spark, path)
    missing = [field.name for field in schema if field.name not in names]
    if missing:
        raise ValueError(f"{path}: no column {missing}")
    given = T.StructType([schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType()) for name in names])
    text = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in given)
    parsed = csv_records(spark, path).select(F.from_csv("record", text, _PARSING).alias("r"))
    return parsed.select(*[F.col("r")[name].alias(name) for name in schema.fieldNames()])


def load_csv_files(workspace: Workspace, files: Mapping[str, tuple[str, T.StructType]]) -> DataFrame:
    """Load each named file (path, schema) as a table of the workspace; return the tables' row counts."""
    frames = {name: widen_integers(load_csv(workspace.spark, path, schema)) for name, (path, schema) in files.items()}
    return load_manifest(workspace, frames, replace=True)
