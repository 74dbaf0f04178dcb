"""Filtering urls by rules and by the reputation of their host.

A host's share of bad pages is estimated by empirical Bayes: labelled page
outcomes of the host are shrunk towards its registered domain, the domain towards
its suffix, and the suffix towards all pages. How strongly each level pulls is
itself estimated from the spread between its members. A host without labelled pages
is judged by the closest level that has some. A host is blocked when the lower bound
of its posterior lies above the tolerated share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.zones import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, rule): the rule's part before the first slash is a host, the rest the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Suffixes of two labels under which names are registered; elsewhere the last label is the suffix.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (after the first `://`, A-Z lower-cased) and path (without query and fragment); empty without `://`."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    at = F.locate("://", text)
    rest = F.when(at > 0, F.substring(text, at + 3, F.length(text))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, NULL where none does; of equal rules the first counts."""
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1]), reverse=True)[::-1]:
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, ports left aside."""
    bare = F.regexp_replace(host, r":\d*$", "")
    two, three = F.substring_index(bare, ".", -2), F.substring_index(bare, ".", -3)
    double = two.isin(*TWO_LABEL_SUFFIXES)
    return F.when(double, three).otherwise(two), F.when(double, two).otherwise(F.substring_index(bare, ".", -1))


def _chance() -> Column:
    """Variance of a single page's outcome."""
    return F.col("mean") * (1 - F.col("mean"))


def _shrunk(members: DataFrame, parents: DataFrame, parent: str) -> tuple[DataFrame, float]:
    """Adds each member's posterior (`mean`, `variance`) given its parent's; also how far members differ (0 to 1).

    The strength of the prior is the beta-binomial moment estimate over all
    members: the less they differ beyond chance, the stronger the pull.
    """
    joined = members.join(bounded_broadcast(parents.select(parent, F.col("mean").alias("prior"), F.col("variance").alias("doubt"))), parent)
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = (F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * chance
    spread = (
        joined.where("n > 1")
        .agg(F.sum(excess).alias("excess"), F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("room"))
        .first()
    )
    likeness = min(max((spread["excess"] or 0.0) / (spread["room"] or 1.0), 0.001), 0.5)
    strength = 1 / likeness - 1
    shrunk = (
        joined.withColumn("weight", F.col("n") + strength)
        .withColumn("mean", (F.col("bad") + strength * F.col("prior")) / F.col("weight"))
        # A prior that is itself uncertain makes the members uncertain, the more the fewer pages they have.
        .withColumn("variance", _chance() / (F.col("weight") + 1) + (strength / F.col("weight")) ** 2 * F.col("doubt"))
        .drop("prior", "doubt", "weight")
    )
    return shrunk, likeness


def _lower(*likenesses: float) -> Column:
    """Lower 95 % bound of a host's share of bad pages, given the posterior of its level (`mean`, `variance`).

    `likenesses`: how far members differ at each level between that one and the host, none for the host's own.
    """
    below = 1.0 - math.prod(1 - x for x in likenesses)
    return F.greatest(F.col("mean") - 1.645 * F.sqrt(F.col("variance") + below * _chance()), F.lit(0.0)).alias("lower")


def reputations(outcomes: DataFrame) -> dict[str, DataFrame]:
    """By level ("host", "domain", "suffix", "world"): its name, pages, mean, lower.

    `mean` is the posterior mean of the share of bad pages, `lower` the lower 95 % bound for a host of
    which no more is known than its level. `outcomes` has one row per labelled page: `host` and `bad`
    (0 or 1). Rows with a NULL in either are left out.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = (
        outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.sum(F.col("bad").cast("double")).alias("bad"), F.count("*").cast("double").alias("n"))
        .withColumns({"domain": domain, "suffix": suffix, "world": F.lit(1)})
    )
    total = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    domains = hosts.groupBy("domain", "suffix", "world").agg(*total)
    suffixes = domains.groupBy("suffix", "world").agg(*total)
    world = suffixes.groupBy("world").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"), F.sum("n").alias("n"))
    world = world.withColumn("variance", _chance() / (F.col("n") + 2))
    suffixes, by_suffix = _shrunk(suffixes, world, "world")
    domains, by_domain = _shrunk(domains, suffixes, "suffix")
    hosts, by_host = _shrunk(hosts, domains, "domain")
    levels = {
        "host": (hosts, ()),
        "domain": (domains, (by_host,)),
        "suffix": (suffixes, (by_host, by_domain)),
        "world": (world, (by_host, by_domain, by_suffix)),
    }
    return {
        name: level.select(name, F.col("n").cast("long").alias("pages"), "mean", _lower(*likenesses))
        for name, (level, likenesses) in levels.items()
    }


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """host, pages, mean, lower of the hosts that have labelled pages; see `reputations`."""
    return reputations(outcomes)["host"]


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, tolerated: float = 0.25) -> DataFrame:
    """page_id, host, path, rule, verdict, bad_share_lower for every page, repeated rows each.

    A rule decides where one fits. Elsewhere a page is blocked when its host's lower bound exceeds
    `tolerated`. Hosts without labelled pages take the bound of their domain, else of their suffix,
    else of all pages; without any labelled page all are allowed.
    """
    host, path = split_url()
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    domain, suffix = _levels(F.col("host"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = found.withColumns({"domain": domain, "suffix": suffix, "world": F.lit(1)})
    levels = reputations(outcomes)
    for name, known in levels.items():
        found = found.join(bounded_broadcast(known.select(name, F.col("lower").alias(f"{name}_lower"))), name, "left")
    lower = F.coalesce(*[f"{name}_lower" for name in levels])
    return found.withColumn("bad_share_lower", lower).select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(ruled, F.when(F.col("bad_share_lower") > tolerated, "block").otherwise("allow")).alias("verdict"),
        "bad_share_lower",
    )
