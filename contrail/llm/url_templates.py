"""Judge URLs by hand-kept rules and, beyond them, by what is known of similar paths.

A rule names a host and the start of a path, and blocks or allows all URLs it fits,
subdomains included; of several, the longest decides. URLs under a rule are also
the labelled examples for the rest. For these, each host's paths form a tree of
templates, built level by level:

* a segment stays as it is if it has at least ``LEAST_PAGES`` pages and
  ``LEAST_SHARE`` of all pages that reach its place; all others become ``*``;
* neighbouring branches whose pages are blocked, allowed and unlabelled in shares
  that do not differ significantly become one branch, such as ``{en|fr}``.

A template is rejected if, smoothed by ``PRIOR`` good and bad examples, more than
half of its pages are labelled as blocked. Rules single out bad pages rather than
draw a sample, so pages without a label count as good here.

Trees reach ``DEPTH`` segments deep; what follows is part of the last template, and
counts. Each level is a few grouped counts, so no task holds a host's pages.

A null URL, or one without ``://``, has an empty host and path and is allowed.
Repeated rows and ids are judged each by itself; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, stored
from contrail.llm.text import ascii_lower

# (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

DEPTH = 6
LEAST_PAGES = 20
LEAST_SHARE = 0.02
SIGNIFICANT = 9.21  # chi-squared at 1% with two degrees of freedom
PRIOR = (9.0, 1.0)
OUTCOMES = ("blocked", "allowed", "unknown")


def url_host(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``(name, verdict)`` of the longest rule that fits; null without one."""
    def fits(rule: tuple[str, str, str]) -> Column:
        _, name, start = rule
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(start)

    longest_last = sorted(rules, key=lambda rule: (len(rule[1] + rule[2]), len(rule[1])))
    nothing = F.lit(None).cast("struct<name: string, verdict: string>")
    return reduce(lambda other, rule: F.when(fits(rule), F.struct(
        F.lit(rule[1] + rule[2]).alias("name"), F.lit(rule[0]).alias("verdict"))).otherwise(other), longest_last, nothing)


def _branches(pages: DataFrame, segment: Column) -> DataFrame:
    """``(host, template, segment, branch)`` for the segments that stay as they are."""
    node = ["host", "template"]
    sums = [F.sum(c).alias(c) for c in ("pages", *OUTCOMES)]
    counts = pages.where(segment.isNotNull()).groupBy(*node, segment.alias("segment")).agg(*sums)
    totals = pages.where(segment.isNotNull()).groupBy(*node).agg(F.sum("pages").alias("all"))
    # At most 1 / LEAST_SHARE segments of a node are left for the windows below.
    kept = (counts.where(F.col("pages") >= LEAST_PAGES).join(totals, node)
            .where(F.col("pages") >= LEAST_SHARE * F.col("all")))
    order = Window.partitionBy(*node).orderBy(F.col("blocked") / F.col("pages"), F.col("allowed") / F.col("pages"), "segment")
    before = {c: F.lag(c).over(order) for c in ("pages", *OUTCOMES)}
    # Chi-squared of two branches' outcomes: sum of (a/√(A/B) - b·√(A/B))² / (a + b) for sizes A and B.
    scale = F.sqrt(F.col("pages") / before["pages"])
    apart = sum((F.when(F.col(c) + before[c] > 0, (F.col(c) / scale - before[c] * scale) ** 2 / (F.col(c) + before[c]))
                 .otherwise(0.0) for c in OUTCOMES), F.lit(0.0))
    begins = kept.withColumn("begins", F.coalesce((apart > SIGNIFICANT).cast("int"), F.lit(1)))
    runs = begins.withColumn("run", F.sum("begins").over(order))
    names = F.sort_array(F.collect_set("segment").over(Window.partitionBy(*node, "run")))
    return runs.select(*node, "segment", F.when(F.size(names) > 1, F.concat(F.lit("{"), F.array_join(names, "|"), F.lit("}")))
                       .otherwise(F.col("segment")).alias("branch"))


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to distinct paths.

    ``pages`` has ``host``, ``path``, and the numbers of ``pages`` that are
    ``blocked``, ``allowed`` and ``unknown``.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    pages = pages.withColumn("segments", segments).withColumn("template", F.lit(""))
    deepest = pages.agg(F.coalesce(F.max(F.size("segments")), F.lit(0))).first()[0]
    for level in range(min(deepest, DEPTH)):
        own = F.get("segments", F.lit(level))
        branches = stored(_branches(pages, own), "branches")
        pages = (pages.withColumn("segment", own).join(branches, ["host", "template", "segment"], "left")
                 .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                     F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))))
                 .drop("segment", "branch"))
        pages = stored(pages, "path-templates")
    return pages.drop("segments")


def judged_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(id, host, path, rule, verdict, template, purity)`` for every page.

    ``purity`` is the smoothed share of the template's pages that no rule blocks.
    """
    urls = pages.select(F.col(page_id).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    verdict = matching_rule(F.col("host"), F.col("path"), rules)
    paths = urls.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")).withColumn("rule", verdict)
    known = F.coalesce("rule.verdict", F.lit("unknown"))
    outcomes = {"blocked": "block", "allowed": "allow", "unknown": "unknown"}
    paths = paths.select("*", *[F.when(known == name, F.col("pages")).otherwise(F.lit(0)).alias(c) for c, name in outcomes.items()])
    paths = path_templates(paths)
    good, bad = PRIOR
    purity = (F.sum("allowed") + F.sum("unknown") + good) / (F.sum("pages") + good + bad)
    templates = paths.groupBy("host", "template").agg(purity.alias("purity"))
    judged = paths.join(templates, ["host", "template"]).select(
        "host", "path", F.col("rule.name").alias("rule"), "template", "purity",
        F.coalesce("rule.verdict", F.when(F.col("purity") < 0.5, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))
    return urls.join(stored(judged, "judged-paths"), ["host", "path"]).select(
        "id", "host", "path", "rule", "verdict", "template", "purity")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    return judged_urls(read_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")
