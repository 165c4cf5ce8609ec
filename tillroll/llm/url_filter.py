"""Allow or block pages by their URL: listed rules first, then learnt features.

A crawler meets far more hosts than any list covers.  Gradient-boosted trees
judge the rest from the shape of the URL -- length, depth, digits, entropy,
parameters -- and from how often labelled URLs on the same host suffix were bad.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import settle

#: (verdict, host and path prefix): a rule holds for its host and all subdomains.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]

FEATURES = ["url_length", "path_depth", "digit_ratio", "entropy", "parameters", "bad_2", "bad_3"]
#: How many average URLs a suffix counts as before its own labels outweigh them.
PRIOR = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # later, longer rules go in front
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _shape(urls: DataFrame) -> DataFrame:
    """Add the features that the URL alone decides."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")),
                         lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    return urls.select(
        "*", F.length(url).cast("double").alias("url_length"),
        F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double").alias("path_depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / length).alias("digit_ratio"),
        F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(
            n > 0, n / length * F.log2(length / F.greatest(n, F.lit(1)))).otherwise(0.0)).alias("entropy"),
        F.size(F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda part: part != ""))
        .cast("double").alias("parameters"))


class UrlModel:
    """Boosted trees and, per host suffix, the labelled URLs behind its statistics."""

    def __init__(self, trees: GBTClassificationModel, suffixes: dict[int, DataFrame], average: float):
        self.trees, self.suffixes, self.average = trees, suffixes, average


def _with_suffixes(urls: DataFrame, suffixes: dict[int, DataFrame], average: float, own: Column) -> DataFrame:
    """Add the smoothed bad share of each suffix, leaving out a training row's own label."""
    for labels, counted in suffixes.items():
        seen = F.coalesce("n", F.lit(0)) - F.when(own.isNotNull(), 1).otherwise(0)
        bad = F.coalesce("bad", F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
        urls = (urls.withColumn("suffix", _suffix(labels)).join(counted, "suffix", "left")
                .withColumn(f"bad_{labels}", (bad + PRIOR * average) / (seen + PRIOR)).drop("suffix", "n", "bad"))
    return urls


def learn_urls(labelled: DataFrame, most: int = 20_000) -> UrlModel | None:
    """Learn from the rows of ``labelled`` (``url``, ``bad`` as 0 or 1).

    The figures of host suffixes count every row; the trees are fitted on about
    ``most`` rows, picked by a hash of the URL.  Rows without a URL or label are left out.  Unless both labels occur there is
    no model.
    """
    labelled = labelled.where("url is not null and bad is not null").select("url", F.col("bad").cast("double").alias("label"))
    host, path = host_and_path(F.col("url"))
    ends = F.array(*(F.struct(F.lit(n).alias("labels"), _suffix(n).alias("suffix")) for n in (2, 3)))
    counted = settle(labelled.select("label", host.alias("host")).select("label", F.inline(ends))
                     .groupBy("labels", "suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad")), "url_filter")
    suffixes = {n: counted.where(F.col("labels") == n).drop("labels") for n in (2, 3)}
    total, bad = suffixes[2].agg(F.sum("n"), F.sum("bad")).first()
    if not bad or bad == total:
        return None
    average = bad / total
    # At least about a thousand rows of either label, however rare it is.
    share = F.when(F.col("label") == 1, max(most / total, 1000 / bad)).otherwise(max(most / total, 1000 / (total - bad)))
    sample = (labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)
              .select("url", "label", host.alias("host"), path.alias("path")))
    if sample.select("label").distinct().count() < 2:
        return None
    rows = _with_suffixes(_shape(sample), suffixes, average, F.col("label"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=3, featuresCol="features", labelCol="label")
    return UrlModel(trees.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)),
                    suffixes, average)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides; other URLs are judged by trees learnt from
    ``labelled`` (``url``, ``bad``).  Without usable labels they are allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``, one row per row of ``pages``; other columns are ignored.  A null
    URL and one without ``://`` have empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    model = learn_urls(labelled)
    learnt = F.lit("allow")
    if model:
        urls = _with_suffixes(_shape(urls), model.suffixes, model.average, F.lit(None).cast("double"))
        urls = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls))
        learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return urls.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", learnt).alias("verdict"))
