"""Allow or block web pages by URL: host and path rules first, a tree model for the rest.

The longest rule that fits a URL decides it. URLs that no rule fits are judged
by gradient-boosted trees over lexical features (length, depth, digit ratio,
character entropy, parameter counts, statistics of the host's suffix), trained
on labelled URLs; by default those are the URLs that the rules decide. Both
verdicts weigh the same in training, and a URL is blocked only if the trees are
sure of it. Suffixes whose labels all agree are left out where others have both
verdicts: from them the trees would learn to block a suffix, not a kind of URL.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and fits no rule; equal URLs get equal verdicts; with labels of one kind only,
every other URL gets that verdict, and without any label it is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfmark.llm.common import hash_sample, materialised, read, small_side

# (verdict, host followed by the beginning of the path)
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# At most this many labelled URLs train the trees, picked by a hash of the page's id.
TRAINING_ROWS = 20_000

# Probability from which the trees' judgement blocks a URL.
BLOCK_FROM = 0.8

FEATURES = ("url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "hyphens", "suffix_urls", "suffix_hosts", "suffix_length", "suffix_digits")

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(verdict, rule); null if none fits."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _occurrences(text: Column, what: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, what, F.lit("")))


def lexical_features(urls: DataFrame) -> DataFrame:
    """urls (url, host, path, ...) with the columns of FEATURES that one URL yields, and its suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: _occurrences(url, c) / length
    return urls.select(
        "*",
        F.substring_index("host", ".", -1).alias("suffix"),
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        _occurrences(F.col("host"), F.lit(".")).cast("double").alias("host_depth"),
        _occurrences(F.col("path"), F.lit("/")).cast("double").alias("path_depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / length).alias("digit_ratio"),
        F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                    lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))).alias("entropy"),
        (_occurrences(url, F.lit("&")) + _occurrences(url, F.lit("="))).cast("double").alias("parameters"),
        _occurrences(url, F.lit("-")).cast("double").alias("hyphens"))


def suffix_statistics(features: DataFrame) -> DataFrame:
    """One row per host suffix: how many URLs and hosts it has, and what they look like."""
    per_host = features.groupBy("suffix", "host").agg(
        F.count("*").alias("urls"), F.sum("url_length").alias("length"), F.sum("digit_ratio").alias("digits"))
    return per_host.groupBy("suffix").agg(
        F.log1p(F.sum("urls").cast("double")).alias("suffix_urls"),
        F.log1p(F.count("*").cast("double")).alias("suffix_hosts"),
        (F.sum("length") / F.sum("urls")).alias("suffix_length"),
        (F.sum("digits") / F.sum("urls")).alias("suffix_digits"))


def judge_by_trees(features: DataFrame, label: Column, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """features (page_id, suffix and FEATURES) with predicted: the probability that the URL is to be blocked.

    label is 1.0 (block), 0.0 (allow) or null (not labelled).
    """
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = (features.withColumn("label", label).where("label IS NOT NULL")
                .select("label", "suffix", "page_id", F.xxhash64("page_id").alias("turn"), *FEATURES))
    sample = materialised(hash_sample(labelled, training_rows, "page_id"))
    kinds = [row.label for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return features.withColumn("predicted", F.lit(kinds[0] if kinds else 0.0))
    # Windows over the bounded sample.
    suffix, verdict = Window.partitionBy("suffix"), Window.partitionBy("label")
    mixed = sample.withColumn("mixed", F.min("label").over(suffix) < F.max("label").over(suffix))
    if not mixed.where("mixed").isEmpty():
        mixed = mixed.where("mixed")
    weighed = mixed.withColumn("weight", 1 / F.count("*").over(verdict)).orderBy("turn", *FEATURES)
    model = GBTClassifier(maxIter=15, maxDepth=4, maxBins=64, minInstancesPerNode=20, weightCol="weight",
                          seed=7).fit(vectors.transform(weighed))
    return model.transform(vectors.transform(features)).withColumn(
        "predicted", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """urls (an id column named page_id, and url) with host, path, rule and verdict."""
    parsed = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    features = lexical_features(parsed.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)))
    statistics = materialised(suffix_statistics(features)).withColumnRenamed("suffix", "suffix_")
    features = (features.join(small_side(statistics), F.col("suffix") == F.col("suffix_"), "left")
                .fillna(0.0, [c for c in FEATURES if c.startswith("suffix_")]))
    judged = judge_by_trees(features, (F.col("matched.verdict") == "block").cast("double"), training_rows)
    return judged.select(
        "page_id", "host", "path", F.col("matched.rule").alias("rule"),
        F.coalesce("matched.verdict", F.when(F.col("predicted") >= BLOCK_FROM, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read(spark, sf_dir, "pages"))
