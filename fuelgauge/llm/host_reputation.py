"""Filtering URLs by rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    start = F.instr(F.col(url), "://")
    return F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")


def matching_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null.

    A rule ``(verdict, host, path)`` fits its host and all subdomains of it where the
    path starts with the rule's path.
    """
    found = [F.when(((F.col(host) == h) | F.col(host).endswith("." + h)) & F.col(path).startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(children: DataFrame) -> float:
    """Prior pages' worth of trust in the parent's share, from how much children(good, n, prior) scatter around it."""
    expected = F.col("prior") * (1 - F.col("prior"))
    scatter = F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) * F.col("n") / expected
    row = children.where("n > 1 and prior > 0 and prior < 1").agg(F.sum(scatter - 1), F.sum(F.col("n") - 1)).first()
    shared = min(0.99, max(1e-3, row[0] / row[1])) if row[1] else 0.1
    return (1 - shared) / shared


def host_reputation(outcomes: DataFrame, bound_width: float = 1.645) -> DataFrame:
    """``(host, n, share, lower, upper)``: the likely share of good pages of each host.

    ``outcomes(host, good)`` has a row per known page, and a row with a null ``good``
    for a host of which nothing is known.  Counts are beta-binomial: the top-level
    suffix is shrunk to the corpus's share, the registered domain (last two labels) to
    its suffix, and the host to its domain.  How strongly is estimated at each level
    from the scatter of the children.  ``lower`` and ``upper`` lie ``bound_width``
    posterior standard deviations from the mean.  Pages are counted before anything is
    shuffled, so one host may hold any part of them.
    """
    shared_dir(outcomes.sparkSession)
    labels = F.split("host", r"\.")
    hosts = (outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")),
                                                                                F.lit(0)).alias("good"))
             .withColumn("suffix", F.element_at(labels, -1))
             .withColumn("domain", F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), "."))
             .checkpoint())
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    share = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5

    def shrunk(nodes: DataFrame) -> DataFrame:
        m = _strength(nodes)
        return nodes.withColumn("a", F.col("prior") * m + F.col("good")).withColumn(
            "b", (1 - F.col("prior")) * m + F.col("n") - F.col("good"))

    counts = (F.sum("good").alias("good"), F.sum("n").alias("n"))
    mean = F.col("a") / (F.col("a") + F.col("b"))
    suffixes = shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(share)))
    domains = shrunk(hosts.groupBy("suffix", "domain").agg(*counts)
                     .join(suffixes.select("suffix", mean.alias("prior")), "suffix"))
    judged = shrunk(hosts.join(domains.select("domain", mean.alias("prior")), "domain"))
    size = F.col("a") + F.col("b")
    spread = F.sqrt(F.col("a") * F.col("b") / (size * size * (size + 1))) * bound_width
    return judged.select("host", "n", mean.alias("share"), F.greatest(F.lit(0.0), mean - spread).alias("lower"),
                         F.least(F.lit(1.0), mean + spread).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = (),
               least_good: float = 0.5, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one a host is blocked if even the upper
    bound of its share of good pages lies below ``least_good``.  ``outcomes(url, good)``
    holds known pages.  Null URLs and URLs without ``://`` have an empty host and path
    and are judged as one host.  Input columns of the added names are replaced.
    """
    added = {"host": url_host(url_col), "path": url_path(url_col)}
    found = pages.withColumns(added).withColumn("__rule", matching_rule(rules))
    known = outcomes.select(url_host("url").alias("host"), "good").union(
        found.where("__rule is null").select("host").distinct().withColumn("good", F.lit(None).cast("boolean")))
    bad = host_reputation(known).where(F.col("upper") < least_good).select("host", F.lit(True).alias("__bad"))
    return (found.join(bad, "host", "left")
            .withColumn("rule", F.col("__rule.rule"))
            .withColumn("verdict", F.coalesce("__rule.verdict", F.when(F.col("__bad"), "block").otherwise("allow")))
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))
