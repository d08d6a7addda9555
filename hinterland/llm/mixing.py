"""Mix sources to target weights by repeating documents a Poisson number of times.

Each source has a target share of the mixture. Its documents are repeated at
the rate that gives this share on average. A document's number of copies is
the inverse of the Poisson distribution at a hash of its id, so a lost task
makes the same copies again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.session import materialize


def tempered_weights(docs: DataFrame, exponent: float, source_column: str = "source") -> DataFrame:
    """Weights (source, ``weight``) that flatten the sources' sizes in characters by ``exponent`` (1 keeps them)."""
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0)).cast("double"))
    return docs.groupBy(source_column).agg(F.pow(size, F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float, source_column: str = "source") -> DataFrame:
    """Mean copies per document (source, ``rate``), so that characters are shared out by ``weights``.

    The mixture has ``epochs`` times as many characters as ``docs``. Sources
    without a positive weight get rate 0. A null source is a source.
    """
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0)).cast("double"))
    sizes = docs.groupBy(F.col(source_column).alias("_source")).agg(size.alias("size"))
    wanted = weights.select(F.col(source_column).alias("_wanted"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    joined = materialize(sizes.join(wanted, F.col("_source").eqNullSafe(F.col("_wanted")), "left"), "source_sizes")
    totals = joined.agg(F.sum("size").alias("all"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("weights"))
    rate = F.coalesce(F.expr(f"{float(epochs)}D * try_divide(weight * all, weights * size)"), F.lit(0.0))
    return joined.crossJoin(F.broadcast(totals)).select(F.col("_source").alias(source_column), rate.alias("rate"))


# Cumulative Poisson probabilities for 0, 1, 2, ... copies, up to where the rest is below 2**-53.
_CUMULATIVE = """
aggregate(
  sequence(1, cast(rate + 10 * sqrt(rate) + 25 as int)),
  named_struct('log_p', -rate, 'total', exp(-rate), 'values', array(exp(-rate))),
  (s, k) -> named_struct(
    'log_p', s.log_p + ln(rate) - ln(k),
    'total', s.total + exp(s.log_p + ln(rate) - ln(k)),
    'values', concat(s.values, array(s.total + exp(s.log_p + ln(rate) - ln(k))))),
  s -> s.values)
"""


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int, source_column: str = "source") -> DataFrame:
    """``docs`` with each row repeated at its source's rate, in random order, plus ``copy`` (from 1).

    Sources without a rate are left out. Rows without a ``doc_id`` are drawn
    by their text instead; repeated rows are repeated alike. The order is a
    hash of id and copy: rows are dealt to random partitions and sorted there.
    """
    cumulative = F.when(F.col("rate") > 0, F.expr(_CUMULATIVE)).otherwise(F.array(F.lit(1.0)))
    tables = materialize(rates.select(F.col(source_column).alias("_source"), cumulative.alias("_cumulative")), "source_rates")
    identity = F.xxhash64(F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    draw = F.shiftrightunsigned(F.xxhash64(identity, F.lit("copies")), 11) * F.lit(2.0**-53)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    drawn = (
        docs.withColumns({"_identity": identity, "_draw": draw})
        .join(tables, F.col(source_column).eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.expr("size(filter(_cumulative, c -> c <= _draw))"))
        .where("_copies > 0")
    )
    copies = drawn.select(*columns, "_identity", F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
    ordered = copies.withColumn("_order", F.xxhash64("_identity", "copy"))
    return ordered.repartition("_order").sortWithinPartitions("_order").drop("_order", "_identity")
