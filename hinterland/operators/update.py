"""Schema alignment and update-by-join on immutable DataFrames.

``UPDATE target SET ... FROM source WHERE key = key`` becomes a left join
with a match marker: a matched row takes the source value (even NULL), an
unmatched row keeps its own, and no row is added. The source is first
grouped by its key; a key with two source rows makes the job fail. The
grouping shuffles the source on the key, which the join then reuses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def add_columns(df: DataFrame, columns: Mapping[str, T.DataType | str]) -> DataFrame:
    """Append typed NULL columns that ``df`` lacks (ignoring case); keep the rest as is."""
    have = {c.lower() for c in df.columns}
    new = {n: F.lit(None).cast(t) for n, t in columns.items() if n.lower() not in have}
    return df.withColumns(new) if new else df


def align_schema(
    target: DataFrame,
    source: DataFrame,
    exclude: Sequence[str] = (),
    max_columns: int | None = None,
) -> DataFrame:
    """Add every source column the target lacks, in source order, typed like the source.

    Names compare ignoring case. ``max_columns`` caps how many are added in
    one call; by default all are. Applying it twice changes nothing.
    """
    have = {c.lower() for c in target.columns}
    skip = {c.lower() for c in exclude}
    missing = [
        f for f in source.schema.fields if f.name.lower() not in have and f.name.lower() not in skip
    ]
    if max_columns is not None:
        missing = missing[:max_columns]
    return add_columns(target, {f.name: f.dataType for f in missing})


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | tuple[str, str],
    assignments: Mapping[str, str],
    matched_col: str | None = None,
) -> DataFrame:
    """Update ``target`` columns from ``source`` rows with the same key.

    ``on`` is one key name, or ``(target_key, source_key)``. ``assignments``
    maps target column to source column; target columns must exist. The
    output has the target's columns in order (plus ``matched_col`` if given).
    """
    tkey, skey = (on, on) if isinstance(on, str) else on
    lower = {c.lower(): c for c in target.columns}
    for col in assignments:
        if col.lower() not in lower:
            raise ValueError(f"target has no column {col!r}; add it first")
    tag = "_upd_"
    grouped = source.groupBy(_c(skey).alias(f"{tag}key")).agg(
        F.count(F.lit(1)).alias(f"{tag}n"),
        *[F.first(_c(s)).alias(f"{tag}{i}") for i, s in enumerate(assignments.values())],
    )
    joined = target.join(grouped, target[f"`{tkey}`"] == grouped[f"{tag}key"], "left")
    # Fail when a target row has two source matches; the check sits above the
    # outer join, so it sees only keys that the target holds.
    joined = joined.where(
        F.when(
            F.col(f"{tag}n") > 1,
            F.raise_error(F.concat(F.lit("two source rows match key "), _c(tkey).cast("string"))),
        ).otherwise(F.lit(True))
    )
    # The output projection is written as SQL text: one parse for the whole
    # list instead of several column calls per target column.
    by_target = {lower[t.lower()]: i for i, t in enumerate(assignments)}
    exprs = []
    for c in target.columns:
        if c in by_target:
            kind = target.schema[c].dataType.simpleString()
            exprs.append(
                f"CAST(CASE WHEN {tag}n IS NOT NULL THEN {tag}{by_target[c]} ELSE `{c}` END AS {kind}) AS `{c}`"
            )
        else:
            exprs.append(f"`{c}`")
    if matched_col:
        exprs.append(f"{tag}n IS NOT NULL AS `{matched_col}`")
    return joined.selectExpr(*exprs)


def update_all_from(
    target: DataFrame,
    source: DataFrame,
    on: str | tuple[str, str],
    exclude: Sequence[str] = (),
    matched_col: str | None = None,
) -> DataFrame:
    """:func:`update_from` with one assignment per source column the target also has."""
    tkey, skey = (on, on) if isinstance(on, str) else on
    lower = {c.lower(): c for c in target.columns}
    skip = {c.lower() for c in exclude} | {skey.lower(), tkey.lower()}
    assignments = {
        lower[s.lower()]: s for s in source.columns if s.lower() in lower and s.lower() not in skip
    }
    return update_from(target, source, on, assignments, matched_col)
