"""URL filters: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages by empirical
Bayes. Rates are shrunk level by level: all pages -> public suffix ->
registered domain -> host. Each level's beta prior has the posterior mean of
the level above it; its strength follows from how much the units of the level
differ (method of moments). A page is blocked when even the lower bound of its
host's bad share lies above the overall one, so a host with little evidence passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefair.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    """The last label of a host, or the last two where a country registers names below these, as in ``co.uk``."""
    return F.when(host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix of a host and the label before it."""
    return F.when(public_suffix(host).contains("."), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules``, pairs of (``allow`` or ``block``, ``host/path``),
    that fits, and its verdict; both NULL if none fits. A rule fits its host and
    all subdomains when the path starts with the rule's path."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _shrunk(units: DataFrame, parent: Column, name: str) -> DataFrame:
    """Posterior ``<name>_a``, ``<name>_b`` of each unit's bad share under a beta
    prior with mean ``parent`` and one strength for all units."""
    n, bad = F.col("n"), F.col("bad")
    sums = units.agg(F.count("*").alias("k"), F.sum(n).alias("all"), F.sum(bad).alias("worse"), F.sum(n * n).alias("squares"), F.sum(bad * bad / n).alias("spread")).first()
    strength = 1e6
    if sums["k"] and sums["k"] > 1:
        mean = sums["worse"] / sums["all"]
        within = mean * (1 - mean)
        freedom = sums["all"] - sums["squares"] / sums["all"]
        if within > 0 and freedom > 0:
            between = (sums["spread"] - sums["all"] * mean**2 - (sums["k"] - 1) * within) / freedom
            ratio = min(max(between / within, 1e-6), 0.5)
            strength = (1 - ratio) / ratio
    return units.withColumns({f"{name}_a": bad + strength * parent, f"{name}_b": n - bad + strength * (1 - parent)})


def host_reputation(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float]:
    """Beta posteriors of the share of bad pages from ``outcomes`` (host, bad 0/1):
    one table each for hosts, registered domains and suffixes, keyed by ``host``,
    ``domain`` and ``suffix``, and the share over all pages (0.5 without any)."""
    hosts = stored(
        outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("*").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))}),
        "host-outcomes",
    )
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    mean = lambda level: F.col(f"{level}_a") / (F.col(f"{level}_a") + F.col(f"{level}_b"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts), F.lit(overall), "suffix").drop("n", "bad")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes, "suffix"), mean("suffix"), "domain").select("domain", "domain_a", "domain_b")
    hosts = _shrunk(hosts.join(domains, "domain"), mean("domain"), "host").select("host", "host_a", "host_b")
    return {"host": hosts, "domain": domains, "suffix": suffixes}, overall


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    page_id: str = "page_id",
    url: str = "url",
    times_worse: float = 1.0,
    deviations: float = 1.645,
) -> DataFrame:
    """One row per page: id, host, path, the rule that fits or NULL, the
    verdict ``allow`` or ``block``, and the lower bound of the bad share.

    A rule's verdict stands. Other pages are blocked when the posterior mean of
    their host, less ``deviations`` standard deviations, exceeds ``times_worse`` times the share
    of bad pages overall, so when it is credibly worse than others. A
    host without labelled pages takes its domain's posterior, then its
    suffix's, then the overall share. A NULL URL, or one without ``://``, has an
    empty host and path and is judged like an unknown host. Repeated pages each
    get a row; other columns of ``pages`` are ignored. ``rules`` become part of
    the query plan, so they suit lists of up to some hundred rules.
    """
    tables, overall = host_reputation(outcomes)
    judged = pages.select(F.col(page_id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))})
    for key, table in tables.items():
        judged = judged.join(table, key, "left")
    a = F.coalesce("host_a", "domain_a", "suffix_a", F.lit(overall))
    b = F.coalesce("host_b", "domain_b", "suffix_b", F.lit(1 - overall))
    bound = a / (a + b) - deviations * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.select(
        page_id, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(bound > times_worse * overall, "block").otherwise("allow")).alias("verdict"),
        F.greatest(bound, F.lit(0.0)).alias("bad_share_bound"),
    )
