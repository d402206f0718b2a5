"""URL verdicts by rules and, where none fits, by boosted trees on lexical features."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlog.llm.work import saved

# URLs the trees are trained on, at most; statistics of suffixes cover all labelled ones.
SAMPLE_URLS = 20_000
TREES = 10
DEPTH = 4

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked", "suffix_seen"]


class Rule(NamedTuple):
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    chars = F.array_distinct(F.split(url, ""))
    times = F.transform(F.filter(chars, lambda c: c != ""), lambda c: (length - F.length(F.replace(url, c, F.lit("")))).cast("double"))
    load = F.aggregate(times, F.lit(0.0), lambda total, n: total + n * F.log2(n))
    return urls.select(
        "*",
        length.cast("double").alias("length"),
        (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        F.coalesce(F.try_divide(count("[0-9]"), length), F.lit(0.0)).alias("digits"),
        F.when(length > 0, F.log2(length.cast("double")) - load / length).otherwise(0.0).alias("entropy"),
        count("[?&][^=&#]+=").alias("parameters"),
        F.size(F.split("host", "[.]")).cast("double").alias("labels"),
        count("-").alias("hyphens"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], id_column: str = "page_id", url_column: str = "url", sample: int = SAMPLE_URLS) -> DataFrame:
    """Allow or block every url, as (id, host, path, rule, verdict).

    The longest fitting rule decides. URLs that rules decide are the labelled
    ones: from them gradient-boosted trees learn to judge the rest by length,
    depth, digits, character entropy, parameters, host labels, hyphens and how
    often the host's last label is blocked. At most about ``sample`` of them,
    drawn by a hash of the url, train the trees. If rules give one verdict
    only, so do the trees; without any labelled url the rest is allowed. A null
    url has an empty host and path. Every input row gives one row.
    """
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule, decided = F.when(fits(r), r.host + r.path).otherwise(rule), F.when(fits(r), r.verdict).otherwise(decided)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    rows = rows.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    rows = rows.withColumn("rule", rule).withColumn("decided", decided)

    blocked = (F.col("decided") == "block").cast("double")
    labelled = rows.where("decided IS NOT NULL").withColumn("suffix", F.substring_index("host", ".", -1)).groupBy("suffix")
    suffixes = saved(labelled.agg(F.count("*").alias("n"), F.sum(blocked).alias("blocked")), "suffixes")
    totals = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("blocked")).first()
    names = [F.col("id").alias(id_column), "host", "path", "rule"]
    if totals["blocked"] in (0, totals["n"]):
        return rows.select(*names, F.coalesce("decided", F.lit("block" if totals["blocked"] else "allow")).alias("verdict"))

    overall = totals["blocked"] / totals["n"]
    rates = suffixes.select("suffix", ((F.col("blocked") + 10 * overall) / (F.col("n") + 10)).alias("suffix_blocked"), F.log1p("n").alias("suffix_seen"))
    described = _lexical(rows).join(rates, "suffix", "left").fillna({"suffix_blocked": overall, "suffix_seen": 0.0})
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)
    drawn = F.pmod(F.xxhash64("url", "id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / totals["n"]))
    training = saved(described.where("decided IS NOT NULL").where(drawn).select("features", blocked.alias("label")), "labelled")
    if training.select("label").distinct().count() < 2:
        return rows.select(*names, F.coalesce("decided", F.lit("block" if overall > 0.5 else "allow")).alias("verdict"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(training)
    judged = trees.transform(described).withColumn("score", vector_to_array("probability")[1])
    return judged.select(*names, F.coalesce("decided", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score")


def page_verdicts_job(spark, sf_dir: str) -> DataFrame:
    """Verdicts for the urls of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), PAGE_RULES)
