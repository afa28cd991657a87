"""Judge URLs by a list of host and path rules, and by association rules mined from what it judges.

The list settles the URLs it covers. Those verdicts are labels: combinations of URL tokens (parts of
the host and the path, query keys) that nearly always come with a block, among all URLs, become
rules of their own, and block the other URLs that hold the same combination. A URL without a label
counts against a rule, as nothing speaks for blocking it. Mined rules are found through an index
from one token of each rule, its rarest, to the rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm import storage

# Verdict, host and path: a rule covers its host with all subdomains, and paths that start like its own.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a URL, as ``(verdict, rule)``; null if none does."""
    verdict = F.lit(None)
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        verdict = F.when(covers, F.struct(F.lit(kind).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(verdict)
    return verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL that can be part of a mined rule."""
    marked = lambda mark, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))
    keys = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(r"([^&=]+)(?:=[^&]*)?"), F.lit(1))
    return F.array_distinct(F.concat(marked("host=", F.split(host, r"\.")), marked("path=", F.split(path, "/")),
                                     marked("key=", F.coalesce(keys, F.array().cast("array<string>")))))


def _weighed_tokens(urls: DataFrame, least: float) -> DataFrame:
    """``token, urls, share``: the tokens of at least ``least`` blocked URLs, how many URLs hold them, and how often they come with a block.

    Tokens that always occur together are one, named by the first of them, as combinations of them tell
    nothing more.
    """
    held = urls.groupBy("tokens").agg(F.count("*").alias("urls"), F.count_if(_is_blocked()).alias("blocked")).select(
        "tokens", F.explode("tokens").alias("token"), "urls", "blocked")
    # Two hashes of all token sets that hold a token are equal only for tokens that always occur together.
    places = [F.bit_xor(F.xxhash64("tokens", F.lit(seed))).alias(f"place{seed}") for seed in (1, 2)]
    frequent = held.groupBy("token").agg(F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked"), *places).where(F.col("blocked") >= least)
    return frequent.groupBy("place1", "place2").agg(F.min("token").alias("token"), F.first("urls").alias("urls"), F.first(F.col("blocked") / F.col("urls")).alias("share")).select("token", "urls", "share")


def _is_blocked() -> Column:
    return F.col("verdict").eqNullSafe("block")


def _combinations(sets: DataFrame, least: int, min_confidence: float) -> list[DataFrame]:
    """``antecedent``: the combinations that come with a block, in one table per number of tokens.

    ``sets`` says how many URLs, blocked URLs and URLs without a verdict hold the tokens ``part`` and, of
    commoner ones, exactly ``rest``. A combination grows by one token a round until it suffices, or until
    no larger one can: a URL to be judged counts against the rule that fits it.
    """
    counts = ("urls", "blocked", "unjudged")
    found = []
    while True:
        sets = storage.written(sets, "url-token-sets")
        useful = (F.col("blocked") >= least) & (F.col("unjudged") > 0) & (F.col("blocked") / (F.col("blocked") + 1) >= min_confidence)
        parts = storage.written(sets.groupBy("part").agg(*[F.sum(c).alias(c) for c in counts]).where(useful)
                                .select("part", (F.col("blocked") / F.col("urls") >= min_confidence).alias("suffices")), "url-combinations")
        found.append(parts.where("suffices").select(F.col("part").alias("antecedent")))
        growing = parts.where("NOT suffices").select("part")
        if growing.isEmpty():
            return found
        sets = (sets.join(growing, "part").select("*", F.posexplode("rest").alias("i", "next"))
                .groupBy(F.array_append("part", F.col("next")).alias("part"), F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest"))
                .agg(*[F.sum(c).alias(c) for c in counts]))


def mined_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``antecedent`` token sets that come with a block, from rows with ``tokens`` and ``verdict``
    (block, allow or null).

    Every URL without a verdict that holds any combination of the given support and confidence holds one of
    the returned ones, however many tokens it has. A token that suffices alone is in no combination, and
    combinations that only URLs with a verdict hold are not looked for.
    """
    least = max(1, math.ceil(min_support * urls.count()))
    weighed = storage.written(_weighed_tokens(urls, least), "url-token-shares")
    # There are at most as many of these as a URL has tokens, divided by the support.
    known = F.broadcast(weighed.select("token", "urls", (F.col("share") >= min_confidence).alias("alone")))
    sets = urls.groupBy("tokens").agg(F.count("*").alias("urls"), F.count_if(_is_blocked()).alias("blocked"),
                                      F.count_if(F.col("verdict").isNull()).alias("unjudged"))
    kept = (sets.select("*", F.explode("tokens").alias("token")).join(known.withColumnRenamed("urls", "held_by"), "token")
            .groupBy("tokens", "urls", "blocked", "unjudged")
            .agg(F.sort_array(F.collect_list(F.when(~F.col("alone"), F.struct("held_by", "token")))).alias("kept"), F.max("alone").alias("settled")))
    rest = F.transform(F.slice("kept", F.col("i") + 2, F.size("kept")), lambda k: k["token"])
    by_rarest = (kept.select("*", F.posexplode("kept").alias("i", "first"))
                 .groupBy(F.array("first.token").alias("part"), rest.alias("rest"))
                 .agg(F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked"),
                      F.sum(F.when(F.col("settled"), 0).otherwise(F.col("unjudged"))).alias("unjudged")))

    rules = weighed.where(F.col("share") >= min_confidence).select(F.array("token").alias("antecedent"))
    for combined in _combinations(by_rarest, least, min_confidence):
        rules = rules.unionByName(combined)
    return storage.written(rules, "url-rules")


def judged(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    A URL that neither the list nor a mined rule covers is allowed, and so is a null URL. Repeated rows are
    judged alike, and an empty table stays empty.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    urls = (urls.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
            .select("page_id", "host", "path", F.col("listed.rule").alias("rule"), F.col("listed.verdict").alias("verdict"), "tokens"))
    urls = storage.written(urls, "url-tokens")
    mined = mined_rules(urls)
    seen = urls.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("seen"))
    index = (mined.select("antecedent", F.explode("antecedent").alias("token")).join(seen, "token")
             .groupBy("antecedent").agg(F.min(F.struct("seen", "token"))["token"].alias("token")))
    # URLs with the same tokens are looked up once.
    rest = urls.where("verdict IS NULL").select("tokens").distinct()
    blocked = (rest.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.size(F.array_except("antecedent", "tokens")) == 0).select("tokens").distinct().withColumn("mined", F.lit("block")))
    return urls.join(blocked, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judged(spark.read.parquet(f"{tables_dir}/pages.parquet"))
