"""Filter web captures by the block-list entries in force when they were fetched.

List entries are dated: an entry blocks or allows a host or a part of a site
from its date on. They become validity intervals, and an as-of join finds for
every capture the intervals that hold its fetch time. Only DataFrame
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A rule is joined in this many copies, so that a very common host is spread over as many tasks.
SPREAD = 16

# Scheme, user, host, port and path. Crawled addresses hold characters that a strict parser refuses.
_ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def _normalised(rule: Column) -> Column:
    """``rule`` with its host in lower case and without slashes at its end."""
    host = F.substring_index(rule, "/", 1)
    return F.rtrim(F.concat(F.lower(host), F.substr(rule, F.length(host) + 1)), F.lit("/"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (``rule``, ``blocked``, ``since``, ``until``) from entries (``rule``, ``blocked``, ``since``).

    Rules that differ only in the case of the host or in slashes at the end
    are one rule. An entry holds until the next one for its rule; the last has
    a null ``until``. Of entries with one rule and date, blocking wins.
    Entries that lack a value are left out.
    """
    dated = entries.where("rule is not null and blocked is not null and since is not null").withColumn(
        "rule", _normalised(F.col("rule"))
    )
    changes = dated.groupBy("rule", "since").agg(F.bool_or("blocked").alias("blocked"))
    history = Window.partitionBy("rule").orderBy("since")
    return changes.select("rule", "blocked", "since", F.lead("since").over(history).alias("until"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and ``fetched_at``) plus ``blocked``, ``rule`` and ``rule_since``.

    A rule is a domain (``example.org`` covers its subdomains) or a host with
    leading path parts (``www.example.org/ads``). The longest rule in force at
    ``fetched_at`` decides; ties go to the first by name. ``rule`` is given
    with its host in lower case and no slash at its end. A capture without a
    rule, a host or a fetch time is not blocked, and its other two columns are
    null. Columns with the new names are replaced.
    """
    host = F.rtrim(F.lower(F.regexp_extract("url", _ADDRESS, 1)), F.lit("."))
    path = F.regexp_extract("url", _ADDRESS, 2)
    visits = (
        captures.select("url", "fetched_at").where("fetched_at is not null").distinct()
        .select("url", "fetched_at", F.split(host, r"\.").alias("names"), F.split(path, "/").alias("parts"), host.alias("host"))
        .where("host <> ''")
    )
    domains = F.expr("transform(sequence(1, size(names)), i -> array_join(slice(names, i, size(names)), '.'))")
    folders = F.expr("""
        transform(filter(sequence(1, size(parts)), i -> i > 1 and parts[i - 1] <> ''),
                  i -> concat(host, array_join(slice(parts, 1, i), '/')))
    """)
    share = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SPREAD)).cast("int").alias("share")
    asked = visits.select("url", "fetched_at", share, F.explode(F.array_union(domains, folders)).alias("asked"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy")
    intervals = validity_intervals(entries).select("*", shares)
    active = asked.join(
        intervals,
        F.expr("asked = rule and share = copy and fetched_at >= since and (until is null or fetched_at < until)"),
    )
    order = F.struct((-F.length("rule")).alias("size"), "rule", "since", "blocked")
    verdicts = active.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).agg(F.min(order).alias("_best"))
    kept = captures.drop("blocked", "rule", "rule_since")
    return kept.join(verdicts, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left").select(
        *[kept[c] for c in kept.columns],
        F.coalesce("_best.blocked", F.lit(False)).alias("blocked"),
        F.col("_best.rule").alias("rule"),
        F.col("_best.since").alias("rule_since"),
    )
