"""URL filter: fixed allow and block rules first, then the reputation of the host.

Reputation is a beta-binomial posterior of the share of bad pages. Its prior shrinks
from the host to the registered domain, to the suffix and to all pages; how strongly
is estimated from how much the groups of each level differ. A host is blocked when
even the lower bound of its posterior lies above the share of bad pages among all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.session import materialize

ALLOW, BLOCK = "allow", "block"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds `host` (A-Z lower-cased) and `path`; both are empty if the url is null or has no `://`."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def fitting_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of the `host/path` rules that fits `host` and `path`, and its verdict; null if none fits.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = (F.col("host").eqNullSafe(host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior of a group counts for: by moments of the groups' bad shares around their parents'.

    `groups` has pages, bad and prior (the parent's share). Without spread between groups, or without groups, it is 1,000.
    """
    within = F.col("prior") * (1 - F.col("prior"))
    x = groups.agg(
        F.sum(F.col("pages") * within).alias("within"),
        F.sum(within).alias("noise"),
        F.sum(F.col("pages") * (F.col("bad") / F.col("pages") - F.col("prior")) ** 2).alias("spread"),
        F.sum("pages").alias("pages"),
        F.count("*").alias("groups"),
    ).first()
    if not x["within"]:
        return 1000.0
    share = (x["spread"] - x["noise"]) / max(x["within"] - x["noise"], 1e-9)
    return min(max(1 / max(share, 1e-3) - 1, 0.5), 1000.0)


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of (host, bad): bad_share (posterior mean), bad_bound (its lower bound) and host_verdict.

    Rows with a null host or outcome don't count. Levels: host, its last two labels, its last label, all pages.
    """
    counted = outcomes.where("host is not null and bad is not null")
    hosts = counted.groupBy("host").agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("double")).alias("bad"))
    hosts = materialize(hosts)  # outcomes may be costly, and each level reads the counts
    hosts = hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    totals = hosts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    overall = ((totals["bad"] or 0) + 1) / ((totals["pages"] or 0) + 2)

    def posterior(groups: DataFrame, name: str) -> DataFrame:
        strength = F.lit(prior_strength(groups))
        return groups.withColumns({name: (F.col("bad") + F.col("prior") * strength) / (F.col("pages") + strength), "weight": F.col("pages") + strength})

    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    suffixes = posterior(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)), "share")
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix")
    domains = posterior(domains, "share")
    hosts = posterior(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain"), "bad_share")
    bound = F.col("bad_share") - z * F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("weight") + 1))
    return hosts.select("host", "bad_share", bound.alias("bad_bound"), F.when(bound > overall, BLOCK).otherwise(ALLOW).alias("host_verdict"))


def looks_bad(html: str = "html", junk_share: float = 0.2) -> Column:
    """Outcome of a page by its visible text: 1 if over `junk_share` of its words carry runs of symbols, or if it has none."""
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), r"(?s)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>", " ")
    return (F.regexp_count(text, F.lit(r"[#$%&*!]{2,}|\s\|\s")) >= junk_share * F.regexp_count(text, F.lit(r"\S+"))).cast("int")


def filter_urls(pages: DataFrame, rules: dict[str, str], outcome: Column) -> DataFrame:
    """Verdict for every page: (page_id, host, path, rule, verdict, bad_share, bad_bound). Other columns are dropped.

    A page without a host, or a host without outcomes, is allowed unless a rule blocks it.
    """
    located = with_host_and_path(pages.select("page_id", "url", outcome.alias("bad")))
    rule, verdict = fitting_rule(rules)
    by_host = F.when(F.col("host") != "", F.col("host_verdict"))
    return (
        located.join(host_reputation(located.where("host != ''")), "host", "left")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host, F.lit(ALLOW)).alias("verdict"), "bad_share", "bad_bound")
    )
