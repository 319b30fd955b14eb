"""Filter pages by their address: fixed rules first, else the host's record.

Few hosts have enough labelled pages to be judged by them alone. So each share
of bad pages is shrunk towards that of the next wider group: the host towards
its registered domain, the domain towards its suffix, the suffix towards all
pages. Each level is a beta-binomial posterior whose prior has the wider
group's mean. How many pages the prior weighs is estimated from the data, level
by level: the more the groups differ, the less they have to share. A host is
blocked only when the lower bound of its share of bad pages is high, so one bad
page on an unknown host blocks nothing.

Counts are combined before they are shuffled, and only one row for each host
meets the pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import materialize

#: Weight of a wider group's share, in pages, where the data can't tell it: no
#: group has a second one beside it, or none has a second page.
PRIOR_PAGES = 8.0
#: Bounds of the estimated weight, for groups that differ entirely or not at all.
LEAST_PRIOR, MOST_PRIOR = 0.1, 10_000.0
#: A host is blocked when its share of bad pages lies above BLOCK_SHARE by
#: this many posterior standard deviations.
BLOCK_SHARE = 0.5
DEVIATIONS = 1.64

#: Kinds of registrants. Before a country's two letters, each makes a suffix of
#: two parts under which domains are registered, such as co.uk or com.br.
REGISTRANT_KINDS = (
    "ac", "co", "com", "edu", "firm", "gen", "go", "gob", "gov", "gouv", "govt", "id", "ind", "info", "ltd", "me", "mil", "ne",
    "net", "nhs", "nic", "nom", "or", "org", "plc", "police", "res", "sch", "school", "web",
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


#: Rules of the standard query.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for a
    null or an address without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _suffix_parts(host: Column) -> Column:
    two = rf"(^|\.)({'|'.join(REGISTRANT_KINDS)})\.[a-z]{{2}}$"
    return F.when(host.rlike(two), 2).otherwise(1)


def _last_parts(host: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.reverse(F.split(host, r"\.")), F.lit(1), count), ".")


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, both with their parts from
    right to left: ``uk.co.example`` and ``uk.co``."""
    return _last_parts(host, _suffix_parts(host) + 1), _last_parts(host, _suffix_parts(host))


def _prior_weights(hosts: DataFrame) -> dict[str, float]:
    """The weight of the prior, in pages, of hosts in a domain, of domains in
    a suffix and of suffixes among all.

    An analysis of variance gives the correlation r of two pages in one group,
    beyond what pages of the wider group have in common; a beta prior of weight
    w stands for r = 1 / (w + 1)."""
    levels = []
    for level, wider in (("host", ["suffix", "domain"]), ("domain", ["suffix"]), ("suffix", [])):
        groups = hosts.groupBy(*dict.fromkeys([*wider, level])).agg(F.sum("pages").alias("n"), F.sum("bad").alias("k"))
        families = groups.groupBy(*wider).agg(
            F.count("*").alias("groups"), F.sum("n").alias("pages"), F.sum("k").alias("bad"),
            F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("k") * F.col("k") / F.col("n")).alias("explained"),
        )
        levels.append(families.filter("pages > 0").agg(
            F.lit(level).alias("level"),
            F.sum(F.col("explained") - F.col("bad") * F.col("bad") / F.col("pages")).alias("between"),
            F.sum(F.col("bad") - F.col("explained")).alias("within"),
            F.sum(F.col("groups") - 1).alias("df_between"),
            F.sum(F.col("pages") - F.col("groups")).alias("df_within"),
            F.sum(F.col("pages") - F.col("squares") / F.col("pages")).alias("spread"),
        ))
    weights = {}
    for row in levels[0].unionByName(levels[1]).unionByName(levels[2]).collect():
        weights[row.level] = PRIOR_PAGES
        if row.df_between and row.df_within:
            between, within = row.between / row.df_between, row.within / row.df_within
            total = between + (row.spread / row.df_between - 1) * within
            if total > 0:
                r = (between - within) / total
                weights[row.level] = min(max(1 / r - 1, LEAST_PRIOR), MOST_PRIOR) if r > 0 else MOST_PRIOR
    return weights


def host_reputation(outcomes: DataFrame, host_col: str = "host", bad_col: str = "bad") -> DataFrame:
    """Per host with a labelled page: host, pages, bad, share (posterior mean
    of its share of bad pages) and lower (the bound that is compared with
    BLOCK_SHARE). Rows without host or outcome are left out; repeated rows count
    as one page each."""
    domain, suffix = registered_domain(F.col("host"))
    hosts = (
        outcomes.select(F.col(host_col).alias("host"), F.col(bad_col).cast("boolean").alias("bad"))
        .filter((F.col("host") != "") & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad"))
        .select("host", "pages", "bad", domain.alias("domain"), suffix.alias("suffix"))
    )
    hosts = materialize(hosts, "reputation")
    weight = _prior_weights(hosts)

    def totals(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("pages").alias("all_pages"), F.sum("bad").alias("all_bad"))

    def shrunk(prior: Column, level: str) -> Column:
        return (F.col("all_bad") + weight[level] * prior) / (F.col("all_pages") + weight[level])

    # Two numbers; without labelled pages the share is one half.
    total = totals().first()
    overall = F.lit(((total.all_bad or 0) + 0.5) / ((total.all_pages or 0) + 1.0))
    suffixes = totals("suffix").select("suffix", shrunk(overall, "suffix").alias("of_suffix"))
    domains = totals("suffix", "domain").join(suffixes, "suffix").select("domain", shrunk(F.col("of_suffix"), "domain").alias("of_domain"))
    a = F.col("bad") + weight["host"] * F.col("of_domain")
    n = F.col("pages") + weight["host"]
    share = a / n
    return hosts.join(domains, "domain").select(
        "host", "pages", "bad", share.alias("share"),
        (share - DEVIATIONS * F.sqrt(share * (1 - share) / (n + 1))).alias("lower"),
    )


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Per page: ``id_col``, host, path, rule (the longest that fits, else
    null), verdict (that of the rule, else of the host's record) and
    bad_share. ``outcomes`` holds a url and a boolean ``bad`` for each
    labelled page. Pages on hosts without a record, or without a host, are
    allowed unless a rule says otherwise. Repeated rows are judged each, and
    further columns of both tables are ignored."""
    host, path = host_and_path(F.col("url"))
    labelled = outcomes.select(host.alias("host"), "bad")
    records = materialize(host_reputation(labelled).select("host", "share", "lower"), "reputation")
    host, path = host_and_path(F.col(url_col))
    placed = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("lower") > BLOCK_SHARE, "block").otherwise("allow")
    return placed.join(records, "host", "left").select(
        F.col("page").alias(id_col), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, learned).alias("verdict"), F.col("share").alias("bad_share"),
    )
