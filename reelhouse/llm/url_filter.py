"""Allow or block URLs by rules, and by links between hosts where no rule fits.

A rule names a host and the start of a path.  It fits its host and all
subdomains, and the longest fitting rule decides.

Other URLs are judged by their host's place in the link graph.  Trust starts at
hosts with a page that a rule allows and flows along links, as in personalised
PageRank: a host that trusted hosts link to is trusted.  Distrust starts at hosts
that a rule blocks as a whole, with or without a page of their own, and flows against the links: a host's distrust is the
damped mean of that of the hosts it links to, so it does not depend on how many
others link there.  A rule that blocks one section of a host says nothing of the
rest.  A host is blocked when its distrust reaches ``threshold`` and exceeds its
trust, which is relative to the average trusted host's.

Everything is a DataFrame expression.  Links are counted for each pair of hosts
before any join, ranks are summed in part before each shuffle, and each round's
ranks are checkpointed.

A URL that is null or has no ``://`` has an empty host and path, fits no rule and
is allowed.  Null pages have no links.  Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import read_corpus, written
from reelhouse.session import checkpoint_root

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)`` for each pair of different hosts with a link from one to the other."""
    found = pages.select(
        F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target")
    ).withColumn("target", F.translate("target", UPPER, LOWER))
    return found.where("source != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float, mean: bool = False) -> DataFrame:
    """``(host, score)``: what reaches each host from ``seeds`` along ``(source, target, links)``.

    ``seeds`` has ``host`` and ``score``.  A source's score is divided among its
    targets, or with ``mean`` a target gets the mean of its sources' scores.
    Rounds end when none can add more than ``tolerance``, in all or with ``mean``
    to any host; each adds at most ``damping`` times the one before.
    """
    whole = "target" if mean else "source"
    total = links.groupBy(whole).agg(F.sum("links").alias("total"))
    shares = written(
        links.join(total, whole).select("source", "target", (F.col("links") * damping / F.col("total")).alias("share")),
        "host-shares",
    )
    if mean:  # seeds keep their scores
        shares = shares.join(seeds.select(F.col("host").alias("target")), "target", "left_anti")
    size = F.max("score") if mean else F.sum("score")
    wave = seeds.checkpoint()
    waves = wave
    while (wave.agg(size).first()[0] or 0.0) > tolerance:
        moved = shares.join(wave.withColumnRenamed("host", "source"), "source")
        wave = moved.groupBy(F.col("target").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("score")).checkpoint()
        waves = waves.unionByName(wave).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()
    return waves


def blocked_hosts(
    pages: DataFrame, rules: dict[str, str], threshold: float = 0.5, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """``(host)`` for hosts that the link graph blocks.  ``pages`` has ``host``, ``rule`` and ``html``."""
    checkpoint_root(pages.sparkSession)
    allow = [rule for rule, verdict in rules.items() if verdict == "allow"]
    block = [rule for rule, verdict in rules.items() if verdict == "block" and rule.endswith("/") and rule.count("/") == 1]
    links = written(host_links(pages), "host-links")
    targets = links.select(F.col("target").alias("host")).distinct()
    rules_met = pages.select("host", "rule", F.lit(True).alias("own")).unionByName(
        targets.select("host", fitting_rule(F.col("host"), F.lit("/"), rules).alias("rule"), F.lit(False).alias("own"))
    )
    allowed, blocked = F.col("rule").isin(allow), F.col("rule").isin(block)
    found = rules_met.groupBy("host").agg(
        *(F.coalesce(F.max(seen), F.lit(False)).alias(name) for name, seen in (
            ("trusted", F.col("own") & allowed), ("page_blocked", F.col("own") & blocked), ("host_blocked", blocked),
        ))
    )
    # A host known to have allowed pages is distrusted only for a blocked page.
    distrusted = F.col("page_blocked") | F.col("host_blocked") & ~F.col("trusted")
    hosts = written(found.select("host", "trusted", distrusted.alias("distrusted")), "host-seeds")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")

    trusted = hosts.where("trusted")
    count = max(trusted.count(), 1)
    trust = spread(links, trusted.select("host", F.lit(1.0 / count).alias("score")), damping, tolerance)
    trust = trust.select("host", (F.col("score") * count).alias("trust"))
    distrust = spread(back, hosts.where("distrusted").select("host", F.lit(1.0).alias("score")), damping, tolerance, mean=True)
    distrust = distrust.withColumnRenamed("score", "distrust")
    judged = distrust.join(trust, "host", "left")
    return judged.where((F.col("distrust") >= threshold) & (F.col("distrust") > F.coalesce("trust", F.lit(0.0)))).select("host")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url", html: str = "html", threshold: float = 0.5) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``, which replace columns of these names."""
    kept = [F.col(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    named = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = written(blocked_hosts(ruled.select("host", "rule", F.col(html).alias("html")), rules, threshold), "blocked-hosts")
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    by_host = F.when(F.col("host_blocked"), F.lit("block")).otherwise(F.lit("allow"))
    judged = ruled.join(blocked.withColumn("host_blocked", F.lit(True)), "host", "left")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_host)).select(*named.columns, "rule", "verdict")


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, and the rule behind it if there is one."""
    return judge_urls(read_corpus(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict")
