"""Corpus jobs over the tables in one folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    lexical_search,
    mixing,
    phrase_automata,
    prefix_trie,
    repeated_passages,
    simhash,
    token_counts,
)
from hinterland.session import ensure_checkpoint_dir, materialize
from hinterland.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
MIXING_SEED = 20240501
MIXING_EXPONENT = 0.5
MIXING_EPOCHS = 1.0


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every document's text."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, cache_path: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit.

    The tokenizer file is looked up in ``tokenizer_dir`` (default: the
    environment variable TOKENIZER_DIR). Without ``cache_path`` the run
    starts a cache of its own under the checkpoint folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    cache = cache_path or f"{ensure_checkpoint_dir(spark)}/token_counts_{uuid.uuid4().hex}"
    counts = token_counts.count_tokens(read_table(spark, base_dir, "documents"), path, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents repeated so that large sources lose weight, in random order."""
    docs = read_table(spark, base_dir, "documents")
    return mix_to_flatter_sources(docs)


def mix_to_flatter_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to source weights of their size to the power ``MIXING_EXPONENT``."""
    weights = mixing.tempered_weights(docs, MIXING_EXPONENT)
    return mixing.mix_sources(docs, mixing.repetition_rates(docs, weights, MIXING_EPOCHS), MIXING_SEED)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` linked by fingerprints of four-word shingles that differ in at most four bits."""
    return simhash.near_duplicates(docs, shingle_words=4, distance=4, id_column=id_column)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = language_id.in_held_out_third(F.col("doc_id"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Trigram likelihoods from the labelled documents that are not held out."""
    return language_id.fit_language_model(docs.where(~language_id.in_held_out_third(F.col("doc_id"))))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_text.extract_main_text(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that occurred before are removed."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best documents for every benchmark item, to see what a corpus holds close to it."""
    return lexical_search.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """Every common beginning of ``conversations`` (``conv_id``, ``turns``), and what reading it once would save."""
    nodes, ends = prefix_trie.build_prefix_trie(conversations)
    nodes = materialize(nodes, "prefix_nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    digests = prefix_trie.id_list_digests(ends)
    return (
        nodes.join(parents, "parent", "left")
        .join(digests, "node", "left")
        .select(
            F.col("conv").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_bytes").alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def documents_without_repeated_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when passages of 13 words that an earlier document has are removed."""
    cut = phrase_automata.remove_repeated_phrases(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
