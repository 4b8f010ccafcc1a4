"""Allow or block URLs: by rules where one fits, else by gradient-boosted trees.

The trees see only the URL's shape (length, depth, digits, entropy, parameters) and
how often URLs with the same host suffix are blocked.  They learn from the URLs that
the rules decide.  Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.llm.common import table, unit_hash, written

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))
SHAPE = ("url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "suffix_blocked",
         "suffix_share")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case), path and query of ``url``; empty if it is null or holds no ``://``."""
    start = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract("_rest", "^[^/?#]*", 0)
    urls = urls.withColumn("_rest", rest).withColumn("_host", host)
    after = F.expr("substring(_rest, length(_host) + 1)")
    return urls.select("page_id", "url", F.translate("_host", string.ascii_uppercase, string.ascii_lowercase).alias("host"),
                       F.regexp_extract(after, "^[^?#]*", 0).alias("path"),
                       F.regexp_extract(after, r"^[^?#]*\?([^#]*)", 1).alias("query"))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits host and path, and its verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_shape(urls: DataFrame) -> DataFrame:
    """Add the lexical features of each URL; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    # Share of each distinct character, from how much shorter the URL gets without it.
    chars = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    share = F.transform(chars, lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    return urls.select(
        "*", F.length(url).cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.length(F.regexp_replace("path", "[^/]", "")).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digit_ratio"),
        F.aggregate(share, F.lit(0.0), lambda s, p: s - p * F.log2(p)).alias("entropy"),
        F.when(F.col("query") == "", 0.0).otherwise(F.size(F.split("query", "&")).cast("double")).alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
          training_rows: int = 20_000, trees: int = 12, depth: int = 4) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score), one row per input row.

    ``rules`` is a short list of (host and path prefix, ``allow`` or ``block``); the
    longest that fits a URL decides it.  The trees decide the rest, trained on about
    ``training_rows`` of the URLs that rules decide; suffix statistics count all of
    those.  If the rules decide no URL, or all the same way, the rest gets that one
    verdict, ``allow`` without any.  Null URLs have empty host and path and are judged
    like others.
    """
    urls = with_parts(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")))
    urls = written(with_shape(urls.withColumn("found", fitting_rule(rules))).drop("url", "query"), "urls")
    blocked = (F.col("found.verdict") == "block").cast("double")
    labelled = urls.where("found is not null")
    by_suffix = written(labelled.groupBy(F.col("suffix").alias("s")).agg(F.sum(blocked).alias("bad"), F.count("*").alias("n")),
                        "url-suffixes")
    bad, n = by_suffix.agg(F.coalesce(F.sum("bad"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if bad in (0, n):
        score = F.lit(1.0 if n and bad == n else 0.0)
        scored = urls.withColumn("block_score", score)
    else:
        # Rates of rare suffixes are drawn towards the overall rate.
        known = by_suffix.select("s", ((F.col("bad") + 10 * bad / n) / (F.col("n") + 10)).alias("suffix_blocked"),
                                 (F.col("n") / n).alias("suffix_share"))
        urls = urls.join(known, F.col("suffix") == F.col("s"), "left").fillna(
            {"suffix_blocked": bad / n, "suffix_share": 0.0})
        urls = VectorAssembler(inputCols=list(SHAPE), outputCol="features").transform(urls)
        sample = urls.where("found is not null").where(unit_hash(F.col("page_id"), F.col("host"), F.col("path"))
                                                       < training_rows / n)
        sample = written(sample.select("features", blocked.alias("label")), "url-sample").coalesce(4)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, maxBins=32).fit(sample)
        scored = model.transform(urls).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's URL, allowed or blocked."""
    return judge(table(spark, data_dir, "pages"))
