"""Secrets in texts, with a random forest that removes false positives.

Long runs of letters and digits are candidates, and so is whatever follows a
word such as "password", "key" or "token". A forest trained on labelled
findings judges each by its length, its changes between kinds of characters,
how much of it is dictionary words, where the text comes from and the words
around it. Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
# A name for a secret, alone or at the end of a longer one such as db_password or apiKey.
_NAME = (
    "(?i)(?:^|[^a-z]|api|access|auth|private|secret|user|db)"
    "(?:password|passwd|passphrase|passcode|pwd|secret|token|credential|key)s?[\"']?"
)
_NAME_AT_END = _NAME + "[:=]*[\"']?$"
_NAME_AND_VALUE = _NAME + "[:=]+[\"']?([^\"'&,;]+)"
# Words between a name and its value, as in "the password is".
_LINK = "(?i)^(?:[:=>-]+|(?:is|was|are|were)[:=]*)$"
_UNQUOTED = "^[\"'(<\\[]*(.*?)[\"')>\\],.;:]*$"
AROUND = 8
DICTIONARY_WORDS = 1000
CONTEXT_FEATURES = 256
TREES = 30
DEPTH = 8
SEED = 7

_NUMBERS = ["length", "changes", "digits", "capitals", "letters_in_hex", "in_dictionary"]
_WORDS = ["path", "before", "before_that", "after"]


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Every long run, and every shorter value after a name for a secret: ``doc_id``, ``word_at``, ``value``, ``path`` and ``around``.

    ``word_at`` is the position of its word in the text, split at white space.
    ``around`` holds the words near it, with the value itself left out. Null
    texts have no candidates. A null path counts as an empty one.
    """
    # Many texts have no candidate; only the others are split into words.
    texts = docs.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(_NAME)).select(
        "doc_id", F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"), F.split("text", r"\s+").alias("words")
    )
    word = lambda at: F.coalesce(F.get("words", at), F.lit(""))

    def named(at: Column) -> Column:
        linked = word(at - 1).rlike(_LINK) & word(at - 2).rlike(_NAME_AT_END)
        return (word(at - 1).rlike(_NAME_AT_END) | linked) & ~word(at).rlike(_LINK)

    # One pattern for each word: a value is in a word that matches or in one of the two after it.
    hits = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: word(at).rlike(f"{CANDIDATE}|{_NAME}"))
    near_hits = F.array_distinct(F.flatten(F.transform(hits, lambda at: F.sequence(at, at + 2))))
    places = F.filter(near_hits, lambda at: word(at).rlike(CANDIDATE) | word(at).rlike(_NAME_AND_VALUE) | named(at))
    at = F.col("word_at")
    after_name = F.when(named(at), F.array(F.regexp_extract(word(at), _UNQUOTED, 1))).otherwise(F.array().cast("array<string>"))
    short = F.array_union(F.regexp_extract_all(word(at), F.lit(_NAME_AND_VALUE), F.lit(1)), after_name)
    values = F.concat(
        F.regexp_extract_all(word(at), F.lit(CANDIDATE), F.lit(0)),
        F.filter(short, lambda value: (value != "") & ~value.rlike(CANDIDATE)),
    )
    near = F.expr(f"""
        transform(sequence(word_at - {AROUND}, word_at + {AROUND}), i -> lower(
          if(i = word_at, replace(words[i], value, ''), coalesce(try_element_at(words, if(i < 0, size(words), i) + 1), ''))))
    """)
    return (
        texts.select("doc_id", "path", "words", F.explode(places).alias("word_at"))
        .withColumn("value", F.explode(values))
        .select("doc_id", "word_at", "value", "path", near.alias("around"))
    )


def _features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    size = F.length("value")
    kinds = "(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[+/_-])(?=[^+/_-])"
    known = F.array_intersect(F.split(F.lower("value"), "[^a-z]+"), F.array(*map(F.lit, dictionary)).cast("array<string>"))
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    return candidates.withColumns({
        "length": size.cast("double"),
        "changes": F.regexp_count("value", F.lit(kinds)) / size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "letters_in_hex": share("[a-fA-F]"),
        "in_dictionary": F.length(F.array_join(known, "")) / size,
        # The rest of the value's own word, such as a key before '=', is nearest.
        "before": F.when(F.expr(f"around[{AROUND}] rlike '[a-z]'"), F.expr(f"around[{AROUND}]")).otherwise(F.expr(f"around[{AROUND - 1}]")),
        "before_that": F.expr(f"around[{AROUND - 2}]"),
        "after": F.expr(f"around[{AROUND + 1}]"),
    })


@dataclass(frozen=True)
class SecretFilter:
    """A fitted forest and its dictionary; without a forest every candidate is reported."""

    dictionary: list[str]
    forest: PipelineModel | None

    def judge(self, candidates: DataFrame) -> DataFrame:
        """``candidates`` with ``probability`` and ``secret``; without a forest these are null and true."""
        if self.forest is None:
            return candidates.withColumns({"probability": F.lit(None).cast("double"), "secret": F.lit(True)})
        judged = self.forest.transform(_features(candidates, self.dictionary))
        chance = vector_to_array("forest_probability")[1]
        return judged.select(*candidates.columns, chance.alias("probability"), (chance >= 0.5).alias("secret"))


def fit_secret_filter(findings: DataFrame, most_findings: int = 50_000) -> SecretFilter:
    """Train on candidates with a ``label`` (1: a secret, 0: not).

    At most about ``most_findings`` are used, chosen by a hash of the value.
    Findings without a label are left out. If only one label occurs there is
    nothing to learn and the filter reports every candidate.
    """
    labelled = findings.where("label is not null").withColumn("label", F.col("label").cast("double"))
    total, least, most = labelled.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    if not total or least == most:
        return SecretFilter([], None)
    part = min(1.0, most_findings / total)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "value"), F.lit(1 << 20)) < part * (1 << 20))
    words = chosen.select(F.explode("around").alias("word")).where("word rlike '^[a-z]{3,}$'")
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    dictionary = [row["word"] for row in common.collect()]
    stages = [
        FeatureHasher(inputCols=_WORDS, outputCol="context", numFeatures=CONTEXT_FEATURES),
        VectorAssembler(inputCols=[*_NUMBERS, "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=TREES, maxDepth=DEPTH, seed=SEED, probabilityCol="forest_probability",
            rawPredictionCol="forest_votes", predictionCol="forest_label",
        ),
    ]
    return SecretFilter(dictionary, Pipeline(stages=stages).fit(_features(chosen, dictionary)))


def scan_secrets(docs: DataFrame, secret_filter: SecretFilter) -> DataFrame:
    """Judged candidates of all ``docs``. The value itself is replaced by its length and SHA-256."""
    judged = secret_filter.judge(find_candidates(docs))
    return judged.select(
        "doc_id", "word_at", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability", "secret"
    )
