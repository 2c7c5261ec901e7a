"""URL filter: fixed rules first, then a tree of path templates learned per host.

Rules name a host, with all its subdomains, and a path prefix; the longest rule
that fits decides. The urls that rules decide are the labelled examples from
which the rest is judged:

* Paths are cut into segments, and segments that vary (numbers, long codes, names that are
  rare under their parent) become wildcards, level by level.
* Branches of the same parent are merged into one template unless a chi-square test tells their
  shares of blocked urls apart.
* A template is rejected when its smoothed share of blocked urls is high. Templates with
  few labels or none stay near one half and are allowed.

Counting is done on distinct paths, so a host of any size is reduced before it
is shuffled. Only built-in Spark functions are used.

A null url, or one without ``://``, has an empty host and path, fits no rule and is
allowed. Repeated rows are judged alike, each for itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm import urls
from finpulse.llm.common import join_groups, stored
from finpulse.sources.tables import table_path

#: (verdict, host and path) of the fixed rules.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: A name is a branch of its own from this many urls and this share of its parent's on.
LEAST_URLS = 5
LEAST_SHARE = 0.01
#: Labelled urls, half of them blocked, that are added to each template's own to smooth its share.
PRIOR_URLS = 5
MOST_BLOCKED = 0.8
#: Chi-square (one degree of freedom) that two branches of the same kind exceed once in 20 times.
LEAST_CHI_SQUARE = 3.84
#: Segments that are ids whatever their number: with digits, or long codes.
IDENTIFIER = r"[0-9]|^[0-9a-fA-F-]{16,}$|^.{40,}$"


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as it is written; null if none does."""
    tests = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        of_host, _, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith("/" + of_path)
        tests.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def merged_branches(branches: DataFrame) -> DataFrame:
    """host, template, segment and group, a number that like branches of a parent share.

    ``branches`` has those of the common names, so a parent has at most 1 / ``LEAST_SHARE``. In the order of their
    shares of blocked urls, each joins the group before it unless the test tells them apart. Branches without labels
    are a group of their own, as nothing speaks for their being like others.
    """
    def smoothed(blocked: Column, labelled: Column) -> tuple[Column, Column]:
        return blocked + PRIOR_URLS / 2, labelled + PRIOR_URLS

    def chi_square(a: Column, b: Column) -> Column:
        (x, n), (y, m) = smoothed(a["blocked"], a["labelled"]), smoothed(b["blocked"], b["labelled"])
        both = (x + y) / (n + m)
        return (x / n - y / m) ** 2 / (both * (1 - both) * (1 / n + 1 / m))

    def add(so_far: Column, branch: Column) -> Column:
        known = branch["labelled"] > 0
        new = known & (so_far["labelled"] > 0) & (chi_square(so_far, branch) > LEAST_CHI_SQUARE)
        group = so_far["group"] + F.when(new, 1).otherwise(0)
        total = lambda of: F.when(new, branch[of]).otherwise(so_far[of] + branch[of]).alias(of)
        named = F.concat(so_far["named"], F.array(F.struct(branch["segment"].alias("segment"), F.when(known, group).otherwise(-1).alias("group"))))
        return F.struct(group.alias("group"), total("blocked"), total("labelled"), named.alias("named"))

    blocked, labelled = smoothed(F.col("blocked"), F.col("labelled"))
    ordered = F.array_sort(F.collect_list(F.struct((blocked / labelled).alias("share"), "segment", "blocked", "labelled")))
    start = F.struct(F.lit(0).alias("group"), F.lit(0).cast("long").alias("blocked"), F.lit(0).cast("long").alias("labelled"),
                     F.array().cast("array<struct<segment: string, group: int>>").alias("named"))
    parents = branches.groupBy("host", "template").agg(ordered.alias("branches"))
    return parents.select("host", "template", F.inline(F.aggregate("branches", start, add, lambda found: found["named"])))


def path_templates(paths: DataFrame) -> DataFrame:
    """``template`` and ``blocked_share`` of each distinct host and segments.

    ``paths``: host, segments (array), n, blocked and allowed urls. It is read more than once. The tree grows
    by a level as long as a template has enough urls with further segments to branch; what then remains of a path is one wildcard.
    """
    tree, level = paths.withColumn("template", F.lit("")), 0
    key = ["host", "template", "segment"]
    while not tree.where(F.size("segments") > level).groupBy("host", "template").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_URLS).isEmpty():
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        tree = tree.withColumn("segment", F.when(segment.rlike(IDENTIFIER), "*").otherwise(segment))
        parents = tree.groupBy("host", "template").agg(F.sum("n").alias("of_parent"))
        branches = tree.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), F.sum(F.col("blocked") + F.col("allowed")).alias("labelled"))
        common = (F.col("n") >= LEAST_URLS) & (F.col("n") >= LEAST_SHARE * F.col("of_parent")) & ~F.col("segment").isin("", "*")
        groups = merged_branches(join_groups(branches, parents, ["host", "template"]).where(common))
        branch = F.when(F.col("segment") == "", "").otherwise(F.coalesce(F.concat(F.lit("~"), F.col("group").cast("string")), F.lit("*")))
        tree = join_groups(tree, groups, key).withColumn("template", F.concat_ws("/", "template", branch)).drop("segment", "group")
        tree, level = stored(tree, "path-tree"), level + 1
    tree = tree.withColumn("template", F.when(F.size("segments") > level, F.concat("template", F.lit("/*"))).otherwise(F.col("template")))
    share = (F.sum("blocked") + PRIOR_URLS / 2) / (F.sum(F.col("blocked") + F.col("allowed")) + PRIOR_URLS)
    shares = tree.groupBy("host", "template").agg(share.alias("blocked_share"))
    return join_groups(tree, shares, ["host", "template"]).select("host", "segments", "template", "blocked_share")


def segments_of(path: str) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule (null if none fits), verdict, template and blocked_share (both
    null where a rule decides). ``labels`` (url, verdict: block or allow) are learned from as well."""
    rows = pages.select("page_id", urls.host("url").alias("host"), urls.path("url").alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda found, r: found.when(F.col("rule") == r[1], r[0]), rules, F.when(F.lit(False), ""))
    rows = rows.withColumn("by_rule", by_rule).withColumn("segments", segments_of("path"))
    known = rows.select("host", "segments", "by_rule")
    if labels is not None:
        given = labels.select(urls.host("url").alias("host"), urls.path("url").alias("path"), "verdict")
        known = known.union(given.select("host", segments_of("path"), "verdict"))
    paths = known.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count_if(F.col("by_rule") == "block").alias("blocked"), F.count_if(F.col("by_rule") == "allow").alias("allowed"))
    found = join_groups(rows, path_templates(stored(paths, "paths")), ["host", "segments"])
    learned = F.when((F.col("host") != "") & (F.col("blocked_share") >= MOST_BLOCKED), "block").otherwise("allow")
    open_ = F.col("rule").isNull()
    return found.select("page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"),
                        F.when(open_, F.col("template")).alias("template"), F.when(open_, F.col("blocked_share")).alias("blocked_share"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to allow by their address alone, before any of them is read."""
    return judged(spark.read.parquet(table_path(data_dir, "pages")))
