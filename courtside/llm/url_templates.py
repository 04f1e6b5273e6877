"""Verdicts on web addresses from rules and from a tree of path templates.

Rules name a host and the start of a path; the longest one that fits decides.
Other addresses are judged by their path template, in which variable segments
(numbers, long mixed ids) are wildcards. Templates form a tree, with a branch
for every start of a path, once per host and once over all hosts. From the root
down, each branch corrects the share of blocked labels found so far, by as much as
its own labels weigh; branches that don't differ statistically are merged with it.
So rare branches follow the ones above them, and branches with many labels
keep their own share, however many others lie beside them.

Addresses that a rule decides serve as the labels. Only counts per template
are shuffled for the tree, never pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import ascii_lower

# host, start of the path, verdict
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        choice = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(choice)
    return choice


def template_of(path: Column) -> Column:
    """A path with its plainly variable segments as `*`: those with digits, and those of over 40 characters."""
    segments = F.transform(F.split(path, "/", -1), lambda s: F.when(
        s.rlike("[0-9]") | (F.char_length(s) > 40), F.lit("*")).otherwise(s))
    return F.array_join(segments, "/")


def corrected(share: Column, n: Column, bad: Column, prior_weight: float, z: float) -> Column:
    """A branch's share of blocked labels: the one above it, unless its own labels clearly differ."""
    alike = F.abs(bad / F.greatest(n, F.lit(1)) - share) <= z * F.sqrt(share * (1 - share) / F.greatest(n, F.lit(1)))
    return F.when((n == 0) | alike, share).otherwise((bad + prior_weight * share) / (n + prior_weight))


def template_shares(counts: DataFrame, prior_weight: float, z: float) -> DataFrame:
    """host, template, purity and `labelled` for rows of (host, template, n, bad).

    `labelled` tells whether the host has labels, or any host has some on a branch of the template.
    """
    # A branch is named by a hash of its name and the branch above it.
    down = F.aggregate(F.split("template", "/", -1), F.expr("cast(array() as array<bigint>)"), lambda branches, segment: F.concat(
        branches, F.array(F.xxhash64(F.coalesce(F.try_element_at(branches, F.lit(-1)), F.lit(0).cast("long")), segment))))
    nodes = counts.select("*", F.posexplode(down).alias("depth", "branch"))
    by_host = nodes.groupBy("host", "branch").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    everywhere = nodes.groupBy("branch").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    levels = nodes.select("host", "template", "depth", "branch").join(by_host, ["host", "branch"]).join(everywhere, "branch")
    level = F.struct("depth", "all_n", "all_bad", "host_n", "host_bad")
    correct = lambda share, x: corrected(
        corrected(share, x["all_n"], x["all_bad"], prior_weight, z), x["host_n"], x["host_bad"], prior_weight, z)
    has_labels = F.exists("levels", lambda x: (x["host_n"] > 0) | ((x["depth"] > 0) & (x["all_n"] > 0)))
    root = F.get("levels", F.lit(0))
    start = F.coalesce(F.try_divide(root["all_bad"].cast("double"), root["all_n"]), F.lit(0.0))
    return levels.groupBy("host", "template").agg(F.sort_array(F.collect_list(level)).alias("levels")).select(
        "host", "template", has_labels.alias("labelled"), F.aggregate("levels", start, correct).alias("purity"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               prior_weight: float = 4.0, block_at: float = 0.5, z: float = 1.96) -> DataFrame:
    """Host, path, rule, verdict, template and purity of every row of (page_id, url).

    Purity is the smoothed share of blocked labels of the path's template on
    the host. The share of the branch above counts as `prior_weight` labels;
    a branch whose own share lies within `z` standard errors of it is merged with it. Shares of `block_at` or more block.

    Null addresses and those without `://` have an empty host and path and are
    judged like others. Where neither the host nor any branch of the path has
    labels, addresses are allowed. Rows that repeat are each returned; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    found = (pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("template", template_of(F.col("path"))))
    counts = found.groupBy("host", "template").agg(
        F.count("found").alias("n"), F.count(F.when(F.col("found.verdict") == "block", 1)).alias("bad"))
    learned = F.when(F.col("labelled") & (F.col("purity") >= block_at), F.lit("block")).otherwise(F.lit("allow"))
    return found.join(template_shares(counts, prior_weight, z), ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), F.concat("host", "template").alias("template"), "purity")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every stored web address by the rules, or else by its path template."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
