"""URL filtering by rules and, where no rule applies, by the reputation of the page's host.

Labelled page outcomes give each host a share of bad pages. Few labels say little, so
a host's share is shrunk towards that of its registered domain, the domain's towards
that of its public suffix, and the suffix's towards the overall share, each by a
beta-binomial prior whose strength is estimated from how much the groups differ.
A page's outcome is the quality rules' verdict on its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.quality_rules import judge_documents
from cartwise.llm.shared import staged

#: A rule names a host with its subdomains and the start of the path; the longest that fits decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Public suffixes of two labels; any other suffix is a host's last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in", "com.cn", "co.za")
#: A host is blocked if its share of bad pages lies above MOST_BAD even at the posterior's lower bound.
MOST_BAD = 0.5
DEVIATIONS = 1.64
#: Parts of a page that hold no text of its own, and tags that end a line.
ASIDE = r"(?is)<!--.*?-->|<(head|script|style|title|nav|footer|aside)\b[^>]*>.*?</\1\s*>"
BREAKS = r"(?i)</?(?:p|br|div|h[1-6]|li|tr|article|section)\b[^<>]*>"
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a (rule, verdict) struct; null if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def page_text(html: Column) -> Column:
    """A page's own text, a line per block, without tags, navigation and scripts."""
    text = F.regexp_replace(F.regexp_replace(html, ASIDE, " "), BREAKS, "\n")
    text = F.regexp_replace(text, r"</?[a-zA-Z!][^<>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``bad``: whether the page's text fails the quality rules for the language it states.

    A page without html has no outcome.
    """
    texts = pages.where("html is not null").select(
        "page_id", page_text(F.col("html")).alias("text"),
        F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)).alias("lang"))
    return staged(judge_documents(texts).select("page_id", (~F.col("kept")).alias("bad")), "page-outcomes")


def _strength(groups: DataFrame) -> float:
    """Prior observations that explain how far groups (n, bad) scatter around their parents' shares (prior).

    A group weighs by its observations, not by its pairs of them; otherwise one very
    large host would settle how much all others may differ.
    """
    p = F.col("prior") * (1 - F.col("prior"))
    row = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n")).alias("seen"),
        F.sum(p).alias("chance"), F.sum((F.col("n") - 1) * p).alias("room")).first()
    likeness = (row["seen"] - row["chance"]) / row["room"] if row["room"] else 0.5
    return 1 / min(max(likeness, 0.001), 0.9) - 1


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host: labelled pages ``n``, bad ones, the shrunk share ``bad_share`` and its ``lower_bound``.

    ``outcomes`` has ``page_id`` and ``bad`` (boolean); a page may have several or none,
    and null outcomes are left out. Hosts without labels get their domain's share.
    """
    labelled = outcomes.where("bad is not null").groupBy("page_id").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = pages.select("page_id", url_host(F.col("url")).alias("host")).join(labelled, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    labels = F.split("host", r"\.")
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - (k - 1), F.lit(1)), k), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    hosts = staged(hosts.withColumns({"suffix": F.when(long, last(2)).otherwise(last(1)),
                                      "domain": F.when(long, last(3)).otherwise(last(2))}), "hosts")

    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)
    shares = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + ([above] if above else [])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(shares, above) if above else groups.withColumn("prior", F.lit(overall))
        strength = F.lit(_strength(groups))
        a, b = F.col("bad") + strength * F.col("prior"), F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))
        groups = groups.withColumn("bad_share", a / (a + b)).withColumn(
            "lower_bound", F.col("bad_share") - DEVIATIONS * F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))))
        shares = groups.select(level, F.col("bad_share").alias("prior"))
    return groups.select("host", "n", "bad", "bad_share", "lower_bound")


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Judge every page's url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``bad_share``.

    A null url, or one without ``://``, has an empty host and path and is judged like
    other pages of the host "". Repeated rows are judged alike; an empty table gives an
    empty one.
    """
    known = staged(host_reputation(pages, outcomes).select(F.col("host").alias("_host"), "bad_share", "lower_bound"), "reputation")
    out = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    out = out.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).join(
        known, F.col("host") == F.col("_host"), "left")
    judged = F.when(F.col("lower_bound") > MOST_BAD, "block").otherwise("allow")
    return out.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                      F.coalesce("_rule.verdict", judged).alias("verdict"), "bad_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url verdict, with reputations learnt from the pages' own texts."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return filter_urls(pages, page_outcomes(pages))
