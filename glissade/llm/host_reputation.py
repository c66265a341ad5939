"""URL filtering by curated rules and, where none applies, by the reputation of the host.

A host's share of good pages is a beta-binomial estimate: its labelled pages are weighed against those of its
registered domain, those against its suffix's, and those against all pages. A host is blocked when even the
upper bound of its posterior share of good pages is low, so hosts with few labels get the benefit of the doubt.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glissade.llm.text import lower_ascii
from glissade.operators.joins import join_small

SUFFIX_LIST = "public_suffix_list.dat"  # from https://publicsuffix.org/list/


@lru_cache(maxsize=1)
def suffix_rules() -> list[tuple[str, int, bool]]:
    """(name, labels, exception) of the public suffix list: hosts under ``name`` have a public suffix of so many labels.

    Names with letters beyond ASCII are given as written and as in DNS.
    """
    rules = []
    for line in resources.files(__package__).joinpath(SUFFIX_LIST).read_text("utf-8").splitlines():
        rule = line.split("//")[0].strip()
        if rule:
            name = rule.removeprefix("!").removeprefix("*.")
            labels = rule.count(".") + (not rule.startswith("!"))
            rules += [(n, labels, rule.startswith("!")) for n in {name, name.encode("idna").decode()}]
    return rules


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else NULLs.

    A rule is (verdict, host and start of path). It fits its host and all subdomains.
    """
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for action, text in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(action))
    return rule, verdict


def with_domains(hosts: DataFrame) -> DataFrame:
    """``hosts`` (host and other columns, one row per host) with each host's registered domain and public suffix.

    The longest rule that fits counts, but exceptions come first; without a rule the last label is the suffix.
    """
    rules = suffix_rules()
    table = hosts.sparkSession.createDataFrame(rules, "name string, labels int, exception boolean")
    parts, most = F.split("host", r"\."), max(name.count(".") + 1 for name, _, _ in rules)
    size = F.size(parts)
    last = lambda n: F.array_join(F.slice(parts, F.greatest(size - n + 1, F.lit(1)), size), ".")
    ends = F.transform(F.sequence(F.lit(1), F.least(size, F.lit(most))), last)
    fitting = F.max(F.when(F.col("labels") <= size, F.struct("exception", "labels")))["labels"]
    found = hosts.withColumn("name", F.explode(ends)).join(F.broadcast(table), "name", "left")
    found = found.groupBy(*hosts.columns).agg(F.coalesce(fitting, F.lit(1)).alias("labels"))
    return found.select(*hosts.columns, last(F.col("labels") + 1).alias("domain"), last(F.col("labels")).alias("suffix"))


def prior_weight(groups: DataFrame) -> float:
    """How many pages the average of all groups counts for, from how much the groups' shares differ (moments)."""
    groups = groups.where("n > 0")
    size, n, good, parts = groups.agg(F.count(F.lit(1)), F.sum("n"), F.sum("good"), F.sum(1 / F.col("n"))).first()
    if not n or size < 2 or good in (0, n):
        return 10.0
    mean = good / n
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2))).first()[0] * size / ((size - 1) * n)
    chance = mean * (1 - mean)
    beyond = spread - chance * parts / size
    return min(max((chance - spread) / beyond, 1.0), 1000.0) if beyond > 0 else 1000.0


def host_shares(hosts: DataFrame) -> DataFrame:
    """(host, share, spread) from labelled outcomes (host, n, good): posterior mean and spread of the share of good pages."""
    hosts = with_domains(hosts).checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).checkpoint()
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).checkpoint()
    n, good = suffixes.agg(F.sum("n"), F.sum("good")).first()
    overall = (good + 1) / (n + 2) if n else 0.5

    def shrunk(groups: DataFrame, parent: Column) -> Column:
        weight = prior_weight(groups)
        return (F.col("good") + weight * parent) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", shrunk(suffixes, F.lit(overall)).alias("suffix_share"))
    domains = join_small(domains, suffixes, "suffix").select("domain", shrunk(domains, F.col("suffix_share")).alias("domain_share"))
    weight = prior_weight(hosts)
    total = F.col("n") + weight
    share = (F.col("good") + weight * F.col("domain_share")) / total
    return join_small(hosts, domains, "domain").select(
        "host", share.alias("share"), F.sqrt(share * (1 - share) / (total + 1)).alias("spread")
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], least_share: float = 0.5, width: float = 1.645
) -> DataFrame:
    """Allow or block every URL of a table (page_id, url).

    ``outcomes`` (url, good) holds labelled pages. Returns page_id, host, path, rule (NULL if none fits), verdict
    (``allow`` or ``block``) and share, the host's expected share of good pages. Without a rule a page is blocked if
    the share plus ``width`` posterior deviations is under ``least_share``.

    A NULL url or one without ``://`` has empty host and path, which is a host like any other; outcomes with a NULL label
    are left out; repeated rows are judged each, and alike. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.where("good IS NOT NULL").select(host.alias("host"), F.lit(1).alias("n"), F.col("good").cast("int").alias("good"))
    seen = parts.select("host", F.lit(0).alias("n"), F.lit(0).alias("good")).union(known)
    shares = host_shares(seen.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("share") + width * F.col("spread") < least_share, F.lit("block")).otherwise(F.lit("allow"))
    return join_small(parts, shares, "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "share"
    )
