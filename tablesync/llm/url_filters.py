"""URL filters: a fixed list of host and path rules, then rules mined from labelled URLs.

Each URL is split into tokens of its host, path and query keys. FP-growth finds token
combinations that are frequent among labelled URLs, and a combination becomes a blocking rule
when nearly all labelled URLs holding it are bad. Rules are indexed by their rarest token, so a
URL is compared only with rules that share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BAD = "label:bad"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Rules that hold whatever the mined ones say; the longest one that fits a URL decides.
SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path segments without digits, and query keys."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    segments = F.filter(F.split(url_path(url), r"[/._-]+"), lambda x: ~x.rlike(r"\d"))
    parts = (
        F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(segments, lambda x: F.concat(F.lit("path:"), x)),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("key:"), F.substring_index(x, "=", 1))),
    )
    return F.array_distinct(F.filter(F.concat(*parts), lambda x: ~F.endswith(x, F.lit(":"))))


def site_rule(host: Column, path: Column, rules: Sequence[UrlRule] = SITE_RULES) -> Column:
    """Verdict and text of the longest rule that fits, as a struct; NULL if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.text).alias("rule"))).otherwise(found)
    return found


def mine_rules(labelled: DataFrame, min_confidence: float = 0.8, min_urls: int = 25) -> DataFrame:
    """Blocking rules with their confidence. ``parts`` has an array of tokens for each part of a rule.

    A rule fits a URL that holds one token or more of every part. Tokens that exactly the same labelled
    URLs hold are one part: any of them says the same, and combining them would only multiply rules.

    ``labelled`` has ``url`` and ``bad`` (0 or 1). Only rules on which a shorter rule is not
    already as sure are kept. Without labelled URLs, or when no combination is sure enough, the
    result is empty. A combination counts if at least ``min_urls`` bad URLs hold it, however many
    are labelled: fewer prove nothing.

    Tokens that fewer bad URLs hold are in no such combination. Those that only bad URLs hold are
    rules by themselves, and no longer one with them is surer. Only the others are combined.
    """
    urls = labelled.where(F.col("bad").isNotNull()).select(url_tokens(F.col("url")).alias("tokens"), (F.col("bad") == 1).alias("bad"))
    n = urls.count()
    held = (
        urls.select(F.explode("tokens").alias("token"), "bad")
        .groupBy("token")
        .agg(F.count("*").alias("n_urls"), F.count_if("bad").alias("n_bad"))
        .where(F.col("n_bad") >= min_urls)
    )
    sure = held.where("n_bad = n_urls").select(
        F.array(F.array("token")).alias("parts"), F.lit(1.0).alias("confidence"), (F.col("n_bad") / n).alias("support")
    )
    mixed = (
        urls.select("tokens").distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(held.where("n_bad < n_urls").select("token"), "token")
    )
    # Two 64-bit hashes and a count of the token sets that hold a token stand for those sets.
    holders = [F.bit_xor(F.xxhash64("tokens")), F.bit_xor(F.xxhash64(F.lit(1), "tokens")), F.count("*")]
    same = (
        mixed.groupBy("token").agg(F.struct(*holders).alias("holders"))
        .groupBy("holders").agg(F.array_sort(F.collect_list("token")).alias("part"))
        .select(F.col("part")[0].alias("token"), "part")
    )
    combined = mixed.join(same, "token").groupBy("tokens").agg(F.collect_list("token").alias("items"))
    baskets = urls.join(combined, "tokens", "left").select(
        F.concat(F.coalesce("items", F.array()), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())).alias("items")
    )
    # Half a URL less than the count, so that rounding the share cannot ask for one more.
    support = min(1.0, (min_urls - 0.5) / max(n, 1))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support"
    )
    numbered = rules.withColumn("rule_id", F.xxhash64("tokens"))
    shorter = numbered.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    # A rule is pruned by one that leaves out a single token and is at least as sure.
    less = numbered.select("rule_id", "confidence", F.explode("tokens").alias("left_out"), "tokens").select(
        "rule_id", "confidence", F.array_remove("tokens", F.col("left_out")).alias("part")
    )
    needless = less.join(shorter, "part").where(F.col("part_confidence") >= F.col("confidence")).select("rule_id").distinct()
    whole = (
        numbered.join(needless, "rule_id", "left_anti")
        .select("confidence", "support", "rule_id", F.explode("tokens").alias("token"))
        .join(same, "token")
        .groupBy("rule_id", "confidence", "support")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
    )
    return whole.select("parts", "confidence", "support").unionByName(sure)


def index_rules(rules: DataFrame) -> DataFrame:
    """Each rule under the tokens of the one part that the fewest rules have."""
    held = rules.select("parts", F.explode("parts").alias("part"))
    shared = held.groupBy("part").agg(F.count("*").alias("n_rules"))
    rarest = held.join(shared, "part").groupBy("parts").agg(F.min_by("part", F.struct("n_rules", "part")).alias("part"))
    return rarest.select("parts", F.explode("part").alias("token"))


def filter_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[UrlRule] = SITE_RULES, key_col: str = "page_id", **mining
) -> DataFrame:
    """Host, path, site rule and verdict of every URL.

    The longest fitting site rule decides; without one, a URL is blocked when a mined rule has
    a token of each of its parts in it, and allowed otherwise. A NULL URL, or one without ``://``, has an empty
    host and path and is allowed. Repeated rows are each judged.
    """
    url = F.col("url")
    judged = (
        pages.select(F.col(key_col), url_host(url).alias("host"), url_path(url).alias("path"), url_tokens(url).alias("tokens"))
        .withColumn("site", site_rule(F.col("host"), F.col("path"), rules))
    )
    index = index_rules(mine_rules(labelled, **mining)).groupBy("token").agg(F.collect_list("parts").alias("combinations"))
    # Only combinations of tokens that no site rule has judged need the index.
    combos = judged.where(F.col("site").isNull()).select("tokens").distinct()
    blocked = (
        combos.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.exists("combinations", lambda rule: F.forall(rule, lambda part: F.arrays_overlap(part, F.col("tokens")))))
        .select("tokens")
        .distinct()
        .withColumn("mined", F.lit("block"))
    )
    return judged.join(blocked, "tokens", "left").select(
        key_col,
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", "mined", F.lit("allow")).alias("verdict"),
    )


def filtered_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged; pages labelled toxic or of low quality are the bad examples."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    labelled = pages.join(labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")), "page_id").select("url", "bad")
    return filter_urls(pages, labelled)
