"""URL filtering by rules and by the reputation of hosts.

Rules decide the pages that they fit; the reputation of their host decides the others. It comes
from labelled pages: the host's share of good pages, shrunk towards the share of its registered
domain, which is shrunk towards that of its suffix, and that towards the share of all labelled
pages. How strongly each level is drawn to the one above comes from how much its members
differ (a beta-binomial prior fitted by moments). A host is blocked when even the upper
bound of its share stays below the bar, so hosts without evidence against them pass.

A page is labelled when its article is the text of a labelled document: good if that has
quality and isn't toxic.

Defined results: a null URL, or one without ``://``, has an empty host and path, which are
judged like any other host; pages without text and documents without a label give no
outcome; repeated rows are pages of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.sources.scratch import stored
from buzzboard.sources.tables import table_path

#: Host and path prefix with the verdict for it; the longest rule that fits wins.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Countries register domains below these names (``com.cn``, ``gov.uk``), or directly.
COUNTRY_SECTORS = "ac|co|com|edu|go|gob|gov|gouv|mil|ne|net|nom|or|org"
#: A host is blocked when its good share lies below the bar with this many deviations to spare.
BAR, DEVIATIONS = 0.5, 1.645
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _A_TO_Z, _A_TO_Z.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Adds each host's ``suffix`` and the ``domain`` registered below it.

    ``suffixes (suffix)``, such as a list of public suffixes, names them one by one; the longest
    that a host ends with wins. Other hosts are cut by the usual form of suffixes. A host that is
    itself a suffix is its own domain.
    """
    labels = F.split("host", r"\.")
    tail = lambda n: F.array_join(F.slice(
        labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    usual = F.when(F.col("host").rlike(rf"(^|\.)({COUNTRY_SECTORS})\.[a-z]{{2}}$"), 2).otherwise(1)
    if suffixes is None:
        hosts = hosts.withColumn("_size", usual)
    else:
        named = (hosts.select("host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("_n"))
                      .withColumn("suffix", tail(F.col("_n")))
                      .join(suffixes.select("suffix"), "suffix", "left_semi")
                      .groupBy("host").agg(F.max("_n").alias("_n")))
        hosts = hosts.join(named, "host", "left").withColumn(
            "_size", F.coalesce("_n", usual)).drop("_n")
    return (hosts.withColumn("suffix", tail(F.col("_size")))
                 .withColumn("domain", tail(F.col("_size") + 1)).drop("_size"))


def prior_strength(units: DataFrame) -> float:
    """How many pages the prior of a level weighs, from ``(good, pages)`` of its members.

    The variance between members beyond what chance gives is compared with that of single
    pages; members that don't differ more than by chance get the largest weight.
    """
    share = F.col("good") / F.col("pages")
    n, total, good, squares, within = units.where("pages > 0").agg(
        F.count(F.lit(1)), F.sum("pages"), F.sum("good"), F.sum(F.col("pages") * F.col("pages")),
        F.sum(F.col("good") * share)).first()
    if not total or n < 2 or good in (0, total):
        return 2.0
    mean = good / total
    single = mean * (1 - mean)
    spread = within - total * mean * mean - (n - 1) * single
    between = spread / max(total - squares / total - (n - 1), 1.0)
    return float(min(1000.0, max(1.0, single / between - 1))) if between > 0 else 1000.0


def pooled(units: DataFrame, strength: float, *level: str) -> DataFrame:
    """Evidence ``(good, pages)`` of the level above ``units``.

    Pages of one member are alike, so they say less about the others than as many pages of
    different members would: however many there are, they count as ``strength + 1`` at most.
    """
    part = (strength + 1) / (F.col("pages") + strength)
    return units.groupBy(*level).agg(F.sum(F.col("good") * part).alias("good"),
                                     F.sum(F.col("pages") * part).alias("pages"))


def host_reputation(outcomes: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior share of good pages per host: ``(host, reputation, upper_bound)``.

    ``outcomes`` has one row per page: ``host`` and ``good`` (1, 0, or null if unlabelled).
    ``suffixes`` is optional, see ``with_domains``.
    """
    hosts = stored(with_domains(outcomes.groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("pages")),
        suffixes), "hosts")
    by_host = prior_strength(hosts)
    domains = stored(pooled(hosts, by_host, "suffix", "domain"), "domains")
    by_domain = prior_strength(domains)
    suffixes = stored(pooled(domains, by_domain, "suffix"), "suffixes")
    good, pages = hosts.agg(F.sum("good"), F.sum("pages")).first()
    overall = ((good or 0) + 1) / ((pages or 0) + 2)

    def shrunk(strength: float, above: Column) -> tuple[Column, Column]:
        weight = F.col("pages") + strength
        return (F.col("good") + strength * above) / weight, weight

    of_suffixes = suffixes.select(
        "suffix", shrunk(prior_strength(suffixes), F.lit(overall))[0].alias("_above"))
    of_domains = domains.join(of_suffixes, "suffix").select(
        "domain", shrunk(by_domain, F.col("_above"))[0].alias("_above"))
    mean, weight = shrunk(by_host, F.col("_above"))
    deviation = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("_weight") + 1))
    return (hosts.join(of_domains, "domain")
                 .select("host", mean.alias("reputation"), weight.alias("_weight"))
                 .select("host", "reputation",
                         (F.col("reputation") + DEVIATIONS * deviation).alias("upper_bound")))


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text without white space; null for a text without any other sign."""
    dense = F.regexp_replace(text, r"\s+", "")
    return F.when(F.length(dense) > 0, F.xxhash64(dense))


def article_key(html: Column) -> Column:
    """``text_key`` of what a page's ``article`` element holds below its headline."""
    body = F.regexp_extract(html, r"(?is)<article\b[^>]*>(?:.*?</h1>)?(.*)</article>", 1)
    text = F.regexp_replace(body, r"<[^>]*>", " ")
    for sign, name in (("<", "&lt;"), (">", "&gt;"), ("\"", "&quot;"), ("'", "&#x27;"),
                       ("'", "&#39;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text_key(text)


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(url, good)`` of the pages whose article is the text of a labelled document."""
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    keys = docs.select("doc_id", text_key(F.col("text")).alias("_key"))
    known = stored(keys.join(labels.select("doc_id", good.alias("good")), "doc_id")
                       .where("_key IS NOT NULL AND good IS NOT NULL")
                       .groupBy("_key").agg(F.min("good").alias("good")), "outcomes")
    return pages.select("url", article_key(F.col("html")).alias("_key")).join(
        known, "_key").select("url", "good")


def judged_urls(pages: DataFrame, outcomes: DataFrame,
                rules: Sequence[tuple[str, str]] = RULES,
                suffixes: DataFrame | None = None) -> DataFrame:
    """Per page ``(page_id, url)``: host, path, rule, verdict and the host's reputation.

    ``outcomes`` has ``url`` and ``good`` (1 or 0) of labelled pages; ``suffixes`` is optional, see
    ``with_domains``.
    """
    cut = pages.select("page_id", url_host(F.col("url")).alias("host"),
                       url_path(F.col("url")).alias("path"))
    ruled = cut.withColumn("_rule", _best_rule(F.col("host"), F.col("path"), rules))
    seen = outcomes.select(url_host(F.col("url")).alias("host"), "good").unionByName(
        cut.select("host", F.lit(None).cast("int").alias("good")))
    # Stored, so that the join shuffles both sides and can split a host with very many pages.
    known = stored(host_reputation(seen, suffixes), "reputation")
    by_host = F.when(F.col("upper_bound") < BAR, "block").otherwise("allow")
    return ruled.join(known, "host").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", by_host).alias("verdict"), "reputation", "upper_bound")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages, docs, labels = (spark.read.parquet(table_path(data_dir, name))
                           for name in ("pages", "documents", "labels"))
    return judged_urls(pages, page_outcomes(pages, docs, labels))
