"""Long-to-wide pivots, the inner conflation of area tables, and projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland import census
from hinterland.sources.tables import normalize_name

# Most categories a pivot accepts, as Spark's own pivot does.
MAX_PIVOT_VALUES = 10_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def category_column(prefix: str, value) -> str:
    """Pivot column for one category: ``<prefix>_<value>``, ``-8`` written ``minus_8``."""
    text = str(value)
    if text.startswith("-"):
        text = "minus_" + text[1:]
    return f"{prefix}_{normalize_name(text)}"


def pivot_categories(df: DataFrame, column: str, max_values: int = MAX_PIVOT_VALUES) -> list:
    """Distinct non-null values of ``column``, ascending: the pivot's columns.

    Runs one distributed distinct; only the (bounded) list of values reaches
    the driver, and more than ``max_values`` values is an error.
    """
    rows = (
        df.select(_c(column).alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .orderBy("v")
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(f"more than {max_values} categories in {column}")
    return [r["v"] for r in rows]


def topic_categories(
    long_df: DataFrame,
    topics: Sequence[str] = census.TOPICS,
    topic_col: str = "topic",
    code_col: str = "category_code",
) -> dict[str, list[int]]:
    """Category codes of every topic, ascending, found in one distributed distinct."""
    rows = (
        long_df.where(F.col(topic_col).isin(list(topics)) & F.col(code_col).isNotNull())
        .select(topic_col, code_col)
        .distinct()
        .limit(MAX_PIVOT_VALUES * max(1, len(topics)) + 1)
        .collect()
    )
    out: dict[str, list[int]] = {t: [] for t in topics}
    for r in rows:
        out[r[topic_col]].append(r[code_col])
    for t in out:
        out[t].sort()
        if len(out[t]) > MAX_PIVOT_VALUES:
            raise ValueError(f"more than {MAX_PIVOT_VALUES} categories in topic {t}")
    return out


def pivot_counts(
    df: DataFrame,
    id_col: str,
    category: str,
    value: str,
    prefix: str,
    categories: Iterable | None = None,
    id_alias: str | None = None,
) -> DataFrame:
    """Long to wide: ``SUM(value)`` per id and category, one column per category.

    Columns are ``id`` then ``<prefix>_<category>`` in category order. A
    combination with no row, or only NULL values, is NULL rather than 0. The
    plan is a single hash aggregate with map-side partial sums.
    """
    cats = list(categories) if categories is not None else pivot_categories(df, category)
    names = [category_column(prefix, c) for c in cats]
    if len(set(n.lower() for n in names)) != len(names):
        raise ValueError(f"pivot column names collide: {names}")
    aggs = [conditional_sum_sql([(category, c)], value, n) for c, n in zip(cats, names)]
    return df.groupBy(_c(id_col).alias(id_alias or id_col)).agg(*aggs)


def pivot_topics(
    long_df: DataFrame,
    topics: Sequence[str] = census.TOPICS,
    categories: Mapping[str, Sequence] | None = None,
    id_col: str = "output_areas",
    topic_col: str = "topic",
    code_col: str = "category_code",
    value_col: str = "observation",
    id_alias: str = census.AREA_KEY,
) -> dict[str, DataFrame]:
    """One pivot per topic, with prefix ``<topic>Code``: ``TS001Code_1`` and so on."""
    cats = dict(categories) if categories is not None else topic_categories(long_df, topics, topic_col, code_col)
    return {
        t: pivot_counts(
            long_df.where(F.col(topic_col) == F.lit(t)),
            id_col,
            code_col,
            value_col,
            f"{t}Code",
            cats[t],
            id_alias,
        )
        for t in topics
    }


def conflate(
    base: DataFrame,
    key: str,
    others: Sequence[tuple[DataFrame, str, Sequence[str]]],
) -> DataFrame:
    """Inner equi-join of several tables on one key, keeping one key column.

    ``others`` holds ``(df, key_in_df, columns_to_drop)``. An area missing
    from any input is dropped. All joins share one key, so each input is
    shuffled once and the joined result keeps that partitioning.
    """

    def step(acc: DataFrame, item) -> DataFrame:
        df, other_key, exclude = item
        keep = [c for c in df.columns if c not in set(exclude) and c != other_key]
        right = df.select(_c(other_key).alias(key), *[_c(c) for c in keep])
        return acc.join(right, on=key, how="inner")

    return reduce(step, others, base)


def _sql_text(value) -> str:
    """A SQL literal for a string or number."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def conditional_sum_sql(conditions: Sequence[tuple[str, object]], value: str, alias: str) -> Column:
    """``sum(CASE WHEN c1 = v1 AND ... THEN value END) AS alias`` as one parsed expression.

    Written as SQL text so that building a wide pivot costs one parse per
    cell rather than a chain of column calls.
    """
    cond = " AND ".join(f"`{c}` = {_sql_text(v)}" for c, v in conditions)
    return F.expr(f"sum(CASE WHEN {cond} THEN `{value}` END) AS `{alias}`")


def presence_count_sql(column: str, value, alias: str) -> Column:
    """``count(CASE WHEN column = value THEN 1 END) AS alias`` as one parsed expression."""
    return F.expr(f"count(CASE WHEN `{column}` = {_sql_text(value)} THEN 1 END) AS `{alias}`")


def pivot_and_conflate(
    long_df: DataFrame,
    categories: Mapping[str, Sequence],
    topics: Sequence[str] = census.TOPICS,
    id_col: str = "output_areas",
    topic_col: str = "topic",
    code_col: str = "category_code",
    value_col: str = "observation",
    id_alias: str = census.AREA_KEY,
) -> DataFrame:
    """All topic pivots of one long table, inner-joined, in a single aggregate.

    Equal to joining :func:`pivot_topics` outputs on the id, but the long
    table is scanned and shuffled once: every cell is a conditional sum and
    an id is kept only when it has a row of every topic.
    """
    aggs = [
        conditional_sum_sql([(topic_col, t), (code_col, c)], value_col, census.topic_column(t, c))
        for t in topics
        for c in categories[t]
    ]
    present = [presence_count_sql(topic_col, t, f"_has_{t}") for t in topics]
    wide = long_df.where(F.col(topic_col).isin(list(topics))).groupBy(
        F.col(id_col).alias(id_alias)
    ).agg(*aggs, *present)
    cond = reduce(lambda a, b: a & b, [F.col(f"_has_{t}") > 0 for t in topics])
    return wide.where(cond).drop(*[f"_has_{t}" for t in topics])


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Column subset (``keep``), ``* EXCEPT`` (``exclude``) and renames, in stable order.

    Names are matched ignoring case, as Spark resolves them; an unknown name
    is an error rather than being silently ignored.
    """
    lower = {c.lower(): c for c in df.columns}

    def resolve(name: str) -> str:
        if name.lower() not in lower:
            raise ValueError(f"unknown column {name!r}; have {df.columns}")
        return lower[name.lower()]

    cols = [resolve(c) for c in keep] if keep is not None else list(df.columns)
    dropped = {resolve(c) for c in exclude}
    renames = {resolve(k): v for k, v in (rename or {}).items()}
    return df.select(*[_c(c).alias(renames.get(c, c)) for c in cols if c not in dropped])


def order_results(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """A total order by the given keys (names sort ascending; pass ``F.desc(...)`` for descending).

    A saved table does not keep its order, so results are ordered on read.
    """
    return df.orderBy(*[F.col(f"`{k}`") if isinstance(k, str) else k for k in keys])
