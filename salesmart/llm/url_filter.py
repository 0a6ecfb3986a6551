"""A URL filter that learns from its own rules which other addresses to block.

Rules name a host and the beginning of a path, and decide the addresses they fit.  The rest are judged by
templates: the paths of each host form a tree, in which segments that vary (numbers, titles) become
wildcards and branches that are allowed about equally often are merged.  A template is blocked when too few of the pages that a
rule decided were allowed there.  Where a host has few such pages, the tree over all hosts speaks for it.

Everything is done with column functions, and trees are built from counts of distinct paths, not from pages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

LEVELS = 3  # segments of a path that tell templates apart
LEAST_PAGES, LEAST_SHARE = 5, 0.01  # what a segment needs of its parent's pages to be more than a wildcard
SIMILAR = 2.0  # standard errors by which the allowed shares of two branches may differ and still be merged
PRIOR_PAGES = 10.0  # weight of the wider tree's purity, in pages
PURE = 0.5  # templates with a lower share of allowed pages are blocked

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits an address, or null.

    A rule such as ``example.org/en/`` fits the host and all its subdomains where the path begins as the rule's does.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _steps(path: Column) -> Column:
    """The first segments of a path, with runs of digits made one sign."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(F.slice(segments, 1, LEVELS), lambda s: F.regexp_replace(s, "[0-9]+", "#"))


def path_templates(paths: DataFrame) -> DataFrame:
    """``site``, ``steps``, ``allowed``, ``blocked`` and the ``template`` of every row of ``paths``.

    ``paths`` has one row for each ``site`` and ``steps``, with the number of ``pages`` and how many of them rules
    ``allowed`` and ``blocked``.  The tree grows level by level, so what lies below merged branches is counted together.
    """
    sums = [F.sum(c).alias(c) for c in ("pages", "allowed", "blocked")]
    node = ["site", "template"]
    judged = F.col("allowed") + F.col("blocked")
    share = (F.col("allowed") + 1) / (judged + 2)
    by_share = Window.partitionBy(*node).orderBy(F.col("judged") == 0, "share", "step")
    paths = paths.withColumn("template", F.lit(""))
    for level in range(LEVELS):
        step = F.get("steps", F.lit(level))
        children = paths.where(step.isNotNull()).groupBy(*node, step.alias("step")).agg(*sums)
        parents = children.groupBy(*node).agg(F.sum("pages").alias("all_pages"))
        # At most 1 / LEAST_SHARE children of a parent are kept, so the windows stay small.
        fixed = (
            children.where(F.col("pages") >= LEAST_PAGES)
            .join(parents, node)
            .where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
            .select(*node, "step", judged.alias("judged"), share.alias("share"))
        )
        before, before_judged = F.lag("share").over(by_share), F.lag("judged").over(by_share)
        middle = (before + F.col("share")) / 2
        error = F.sqrt(middle * (1 - middle) * (1 / (F.col("judged") + 1) + 1 / (before_judged + 1)))
        apart = before.isNull() | ((F.col("judged") == 0) != (before_judged == 0)) | (F.col("share") - before > SIMILAR * error)
        members = F.array_sort(F.collect_list("step").over(Window.partitionBy(*node, "branch")))
        name = F.when(F.size(members) > 1, F.concat(F.lit("("), F.array_join(members, "|"), F.lit(")"))).otherwise(F.col("step"))
        merged = fixed.withColumn("branch", F.sum(apart.cast("int")).over(by_share)).withColumn("name", name)
        named = merged.select(F.col("site").alias("_site"), F.col("template").alias("_template"), "step", "name")
        same = (F.col("site") == F.col("_site")) & (F.col("template") == F.col("_template")) & (step == F.col("step"))
        longer = F.when(step.isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
        paths = paths.join(named, same, "left").withColumn("template", longer).drop("_site", "_template", "step", "name")
        paths = stored(paths, "paths")
    return paths


def _purity(prior: Column) -> Column:
    """The share of allowed pages, drawn towards ``prior`` where few pages were judged."""
    return (F.col("allowed") + PRIOR_PAGES * prior) / (F.col("allowed") + F.col("blocked") + PRIOR_PAGES)


def _judged_templates(paths: DataFrame) -> DataFrame:
    return paths.groupBy("site", "template").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every row of ``pages``.

    ``rules`` maps the beginnings of addresses to ``allow`` or ``block``; they are compiled into the scan, so there may be
    hundreds, not millions.  Without a page that a rule decides, everything is as likely allowed as not, and is
    let through.  Null addresses and those without ``://`` have an empty host and path, and are judged together.  Repeated
    rows are returned as often as they occur.
    """
    if wrong := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"a rule says allow or block, not {min(wrong)}")
    address = F.col(url).cast("string")
    found = pages.select(F.col(page_id).alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"))
    found = found.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("rule"), _steps(F.col("path")).alias("steps"))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    counts = [F.count("*").alias("pages"), F.count_if(allowed).alias("allowed"), F.count_if(~allowed).alias("blocked")]
    paths = stored(found.groupBy(F.col("host").alias("site"), "steps").agg(*counts), "paths")

    everywhere = paths.groupBy("steps").agg(*[F.sum(c).alias(c) for c in ("pages", "allowed", "blocked")])
    wide = path_templates(stored(everywhere.select(F.lit("").alias("site"), "*"), "all_paths"))
    total = paths.agg(F.coalesce(F.sum("allowed"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    overall = F.lit((total[0] + 1) / (total[0] + total[1] + 2))
    wide_purity = _judged_templates(wide).select("template", _purity(overall).alias("prior"))
    priors = wide.select("steps", "template").join(wide_purity, "template").select("steps", "prior")

    own = path_templates(paths)
    templates = own.select("site", "steps", "template").join(_judged_templates(own), ["site", "template"])
    templates = templates.join(priors, "steps").select("site", "steps", "template", _purity(F.col("prior")).alias("purity"))
    templates = stored(templates.withColumnsRenamed({"site": "_site", "steps": "_steps"}), "templates")
    judged = found.join(templates, (F.col("host") == F.col("_site")) & (F.col("steps") == F.col("_steps")))
    by_template = F.when(F.col("purity") < PURE, "block").otherwise("allow")
    by_rule = F.when(allowed, "allow").when(~allowed, "block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity")
