"""Judging URLs by curated rules, and by rules mined from what those decide.

A curated rule names a host and the beginning of a path. URLs that no rule
fits are judged by association rules: the URLs with a curated verdict serve as
labels, FP-growth finds combinations of URL tokens that go with blocking, and
an index from tokens to mined rules finds those that a URL satisfies.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.sources.tables import read_table

#: Verdict, host, beginning of the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Share of the labelled URLs that must hold a combination, and share of those that must be blocked.
SUPPORT = 0.01
CONFIDENCE = 0.8
BLOCKED = "verdict=block"


def host_of(url: Column) -> Column:
    """Host of a URL: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL: what follows its host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (verdict, rule) of the longest of ``rules`` that fits, else null; a rule also fits subdomains."""
    found = None
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r), reverse=True):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens of a URL: host labels, and path segments with digits written as 0."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    segments = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("path="), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.endswith("="))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """(antecedent, confidence, support) of token combinations that go with blocking.

    ``labelled`` has ``items`` (array of distinct tokens) and ``verdict``.
    ``SUPPORT`` bounds the number of rules, whatever the number of URLs.
    """
    baskets = labelled.select(F.when(F.col("verdict") == "block", F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=SUPPORT, minConfidence=CONFIDENCE).fit(baskets)
    return stored(
        model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select("antecedent", "confidence", "support"),
        "url-rules",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(items, confidence) of every distinct token set in ``urls`` that satisfies a mined rule.

    The index lists each rule under its first token only, so a URL meets it once.
    """
    index = rules.select(F.element_at(F.array_sort("antecedent"), 1).alias("token"), "antecedent", "confidence")
    sets = urls.select("items").distinct()
    return (
        sets.select("items", F.explode("items").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("antecedent", "items")) == 0)
        .groupBy("items")
        .agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, verdict and confidence, one row for each of its rows.

    ``rule`` is the curated rule, or null where the mined rules decide; then
    ``confidence`` is that of the strongest mined rule, null if none fits and
    the URL is allowed. A null or malformed URL has no tokens and is allowed.
    Columns of ``pages`` that are named like one of these five are replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "confidence")]
    split = pages.select(F.struct(*kept).alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumns({"curated": curated_rule(F.col("host"), F.col("path"), rules), "items": tokens(F.col("host"), F.col("path"))})
    known = ruled.where("curated is not null").select("items", "curated.verdict")
    matched = match_rules(ruled.where("curated is null"), mine_rules(known))
    return ruled.join(matched, (ruled["items"] == matched["items"]) & F.col("curated").isNull(), "left").select(
        "page.*",
        "host",
        "path",
        F.col("curated.rule").alias("rule"),
        F.coalesce(F.col("curated.verdict"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
