"""The corpus pipeline: from raw documents to a mixed training set.

Each stage takes the documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again for the next stage, so
that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.llm import jobs
from hinterland.llm.decontamination import remove_benchmark_passages
from hinterland.llm.exact_dedup import exact_duplicates, text_sha256
from hinterland.llm.language_id import RESULTS, UNKNOWN, identify_languages
from hinterland.llm.sieve import keep_first, without_ids
from hinterland.session import materialize
from hinterland.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents without any language: null texts and texts without letters.

    When no document is labelled there is no language to learn, and every text with a letter stays.
    """
    model = jobs.language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The corpus may have columns of its own with the names of the results.
    own = {name: f"_own_{name}" for name in RESULTS if name in docs.columns}
    found = identify_languages(docs.withColumnsRenamed(own), model).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col(own.get(name, name)).alias(name) for name in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each text, white space aside: the one with the most characters, then the smallest id."""
    copies = exact_duplicates(docs).where("group_size > 1")
    repeated = materialize(copies.select(F.col("text_sha256").alias("_text")).distinct(), "exact_copies")
    order = [-F.char_length("text"), F.isnull("doc_id"), F.col("doc_id")]
    return keep_first(docs.withColumn("_text", text_sha256(F.col("text"))), "_text", repeated, order).drop("_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies, by id and then by text; null ids come last."""
    keyed = docs.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")), 256))
    # Ids may be null or shared by different texts, so that rows are linked by id and text.
    entry = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col("_text").alias("digest"))
    entries = jobs.near_duplicate_groups(keyed.select(entry.alias("entry"), "text"), "entry")
    texts = entries.groupBy(F.col("entry.digest").alias("_text")).agg(
        F.count(F.lit(1)).alias("n"), F.first("component_id.digest").alias("kept")
    )
    copies = materialize(texts.where("n > 1 or _text <> kept"), "near_copies")
    left = without_ids(keyed, copies.where("_text <> kept").select("_text"), "_text")
    repeated = copies.where("_text = kept").select("_text")
    return keep_first(left, "_text", repeated, [F.isnull("doc_id"), F.col("doc_id")]).drop("_text")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    cleaned = remove_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order."""
    return jobs.mix_to_flatter_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
