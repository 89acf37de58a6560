"""URL filtering by rules and by host reputation learnt from labelled pages.

A host's share of bad pages is estimated by empirical Bayes: the beta-binomial posterior of the whole
collection is the prior of each public suffix, a suffix's posterior the prior of its registered
domains, and a domain's posterior the prior of its hosts. How strongly a level holds its members
together is estimated from how much their shares vary. A host is blocked when even the lower end of
its posterior share of bad pages is above the limit, so that few labels never condemn a host.

Explicit rules come first: a rule names a host, which includes its subdomains, and the beginning of
the path; the longest one that fits decides.

Everything is built-in DataFrame functions. Counts are summed per host before anything is joined, so
a host with a third of all pages is one row there. URLs that are NULL or lack ``://`` have an empty
host and path; they share the reputation of the empty host.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level names below which domains are registered, as in example.co.uk.
SHARED_SECOND_LEVEL = r"^(com|co|org|net|edu|gov|ac)$"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty without ``://``."""
    after = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def parent_names(host: Column) -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host name."""
    names = F.split(host, r"\.")
    size = F.size(names)
    shared = (size > 2) & (F.length(F.element_at(names, -1)) == 2) & F.coalesce(F.get(names, size - 2), F.lit("")).rlike(SHARED_SECOND_LEVEL)
    depth = F.when(shared, 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(names, F.greatest(size - n + 1, F.lit(1)), n), ".")
    return last(depth + 1), last(depth)


def shrink(counts: DataFrame, prior: Column, spread: tuple[float, float]) -> tuple[Column, float]:
    """The posterior mean of each row of ``counts (n, bad)`` and the strength, in pages, of its prior.

    The strength comes from the members' shares by the method of moments: shares that vary no more
    than chance alone explains bind their members tightly. It is kept within ``spread``.
    """
    chance = prior * (1 - prior)
    seen, alone, every = counts.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - prior, 2)), F.sum(chance), F.sum(F.col("n") * chance)
    ).first()
    excess = max(seen - alone, 0.0) / (every - alone) if every and every > alone else 0.0
    strength = min(max(1 / excess - 1, spread[0]), spread[1]) if excess else spread[1]
    return (F.col("bad") + strength * prior) / (F.col("n") + strength), strength


def host_reputations(labelled: DataFrame, limit: float, certainty: float, spread: tuple[float, float] = (2.0, 1000.0)) -> DataFrame:
    """``host`` and ``blocked`` for every host in ``labelled (host, bad)``; ``bad`` may be NULL."""
    domain, suffix = parent_names(F.col("host"))
    hosts = labelled.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    hosts = reliable_checkpoint(hosts.withColumns({"domain": domain, "suffix": suffix}))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    n, bad = hosts.agg(*sums).first()
    overall = F.lit(((bad or 0) + 1) / ((n or 0) + 2))
    suffixes = hosts.groupBy("suffix").agg(*sums)
    suffixes = suffixes.select("suffix", shrink(suffixes, overall, spread)[0].alias("suffix_mean"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix")
    domains = domains.select("domain", "suffix", shrink(domains, F.col("suffix_mean"), spread)[0].alias("domain_mean"))
    judged = hosts.join(domains, ["domain", "suffix"])
    mean, strength = shrink(judged, F.col("domain_mean"), spread)
    lower_end = mean - certainty * F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return judged.select("host", (lower_end > limit).alias("blocked"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[Rule] = RULES,
    key: str = "page_id",
    url: str = "url",
    limit: float = 0.5,
    certainty: float = 1.645,
) -> DataFrame:
    """``key``, ``host``, ``path``, the ``rule`` that fits (or NULL) and the ``verdict`` of every page.

    ``outcomes`` has ``key`` and ``bad`` (boolean) for the labelled pages, one row for each.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    labels = outcomes.groupBy(key).agg(F.max("bad").alias("bad"))
    hosts = host_reputations(parsed.join(labels, key, "left").select("host", "bad"), limit, certainty)
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    # From the shortest to the longest, so that the longest ends up outermost and is asked first.
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host)):
        inside = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(inside, found).otherwise(fits)
    own = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    judged = parsed.join(hosts, "host", "left").withColumn("fits", fits)
    return judged.select(key, "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", own).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by rule or by the reputation of its host."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), outcomes)
