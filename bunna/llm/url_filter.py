"""Judge URLs by rules for hosts and paths, and by what rules say about similar URLs.

URLs that a rule covers take its verdict and serve as labelled examples.  For the
others a tree of path templates is grown for each host: numbers and other ids become
a wildcard at once; then, level by level, a node with many rare children turns them
into one wildcard branch, and labelled branches that do not differ in purity from their node are merged.
A template is rejected when the smoothed share of blocked examples under it is high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.rows import passed_through
from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

#: Verdict, host with its subdomains, and start of the path.  The longest fitting rule wins.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Children from which a node is checked for ids, and URLs for each below which they are ids.
MANY_CHILDREN, RARE = 20, 5
#: Labelled URLs a branch needs to be compared with its node, and the deviation that keeps it apart.
LEAST_LABELS, DEVIATION = 10, 3.0
#: Examples that the share of blocked URLs in the node above counts as, and the purity from which a template is rejected.
PRIOR_WEIGHT, REJECTED = 5.0, 0.8


#: Columns of the result, and two that the steps need.
RESULTS = "host string, path string, rule string, verdict string, template string, purity double, ruled string, shape string"


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): host up to the first slash, question mark or hash, A-Z lower-cased; path up to ``?`` or ``#``.

    Both are empty for null and for a URL without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls; a rule is written host and path together."""
    rule = verdict = F.lit(None).cast("string")
    for kind, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        rule, verdict = F.when(fits, rule_host + start).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def segments(path: Column) -> Column:
    """The segments of a path, with ``*`` for ids and numbers."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike(r"^(?=.*[0-9])[0-9a-fA-F_-]+(\.\w{1,5})?$|.{40}"), "*").otherwise(s))


def templates(shapes: DataFrame) -> DataFrame:
    """(host, shape, template, purity) from (host, shape, n, labelled, blocked), one row for each host and shape.

    A level takes a few jobs over the shapes that still share their node with others; a shape alone in its node
    is done, so one very long path adds no levels.  Levels are checkpointed, as the next one reads them several times.
    """
    ensure_checkpoint_dir(shapes.sparkSession)
    rest = shapes.withColumn("template", F.array().cast("array<string>")).checkpoint()
    finished = []
    share = lambda b, n: F.when(n > 0, b / n).otherwise(0.0)
    level = 0
    while not rest.isEmpty():
        level += 1
        part = F.coalesce(F.get("shape", F.lit(level - 1)), F.lit(""))
        branches = rest.withColumn("part", part).groupBy("host", "template", "part").agg(
            F.count("*").alias("shapes"), *(F.sum(c).alias(c) for c in ("n", "labelled", "blocked")))
        child = F.col("part") != ""
        below = lambda c: F.coalesce(F.sum(F.when(child, F.col(c))), F.lit(0)).alias(f"node_{c}")
        nodes = branches.groupBy("host", "template").agg(
            F.count_if(child).alias("children"), F.sum("shapes").alias("node_shapes"), below("n"), below("labelled"), below("blocked"))
        p = share(F.col("node_blocked"), F.col("node_labelled"))
        spread = F.sqrt(F.greatest(p * (1 - p), F.lit(0.01)) / F.greatest("labelled", F.lit(1)))
        ids = (F.col("children") >= MANY_CHILDREN) & (F.col("node_n") < RARE * F.col("children"))
        alike = ((F.col("labelled") >= LEAST_LABELS) & (F.col("node_labelled") > F.col("labelled"))
                 & (F.abs(share(F.col("blocked"), F.col("labelled")) - p) < DEVIATION * spread))
        named = branches.join(nodes, ["host", "template"]).select(
            "host", "template", "part", F.when(ids | alike, "*").otherwise(F.col("part")).alias("step"),
            ((F.col("part") == "") | (F.col("node_shapes") == 1)).alias("done"))
        steps = F.when(F.col("done"), F.slice("shape", level, F.greatest(F.size("shape"), F.lit(1)))).otherwise(F.array("step"))
        rows = (rest.withColumn("part", part).join(named, ["host", "template", "part"])
                .withColumn("template", F.concat("template", steps)).drop("part", "step").checkpoint())
        finished.append(rows.where("done").drop("done"))
        rest = rows.where("NOT done").drop("done")
    rows = reduce(DataFrame.union, finished, rest)
    return rows.select("host", "shape", "template").join(purities(rows), ["host", "template"]).withColumn(
        "template", F.when(F.size("template") > 0, F.concat(F.lit("/"), F.array_join("template", "/"))).otherwise(""))


def ancestors(host: Column, template: Column) -> Column:
    """Names of the nodes above a template and of its own, from the top domain down."""
    labels = F.when(host.rlike(r"^[0-9.:]+$|^\["), F.array(host)).otherwise(F.split(host, r"\."))  # an address has no domains
    count = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), count), lambda k: F.array_join(F.slice(labels, count - k + 1, k), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(template)), lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(template, 1, k), "/")))
    return F.concat(domains, paths)


def purities(rows: DataFrame) -> DataFrame:
    """(host, template, purity): share of blocked examples, smoothed from the top domain down to the template."""
    own = rows.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    placed = own.select("host", "template", "labelled", "blocked", F.posexplode(ancestors(F.col("host"), F.col("template"))).alias("depth", "node"))
    known = placed.where("labelled > 0").groupBy("node").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    above = placed.select("host", "template", "depth", "node").join(known, "node").groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("depth", "labelled", "blocked"))).alias("above"))
    overall = own.agg((F.coalesce(F.sum("blocked"), F.lit(0)) / F.greatest(F.sum("labelled"), F.lit(1))).alias("overall"))
    smoothed = F.aggregate("above", F.col("overall"), lambda p, x: (x["blocked"] + PRIOR_WEIGHT * p) / (x["labelled"] + PRIOR_WEIGHT))
    return own.select("host", "template").join(above, ["host", "template"], "left").join(F.broadcast(overall)).select(
        "host", "template", F.coalesce(smoothed, "overall").alias("purity"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict, template and purity in place of the URL column.

    A null or malformed URL has an empty host and path; it is judged like any other,
    and without labelled examples a template is allowed.
    """
    host, path = split_url(F.col(f"`{url}`"))
    keep = [F.col(f"`{f.name}`") for f in passed_through(pages, url, RESULTS)]
    rows = pages.select(*keep, host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "ruled": verdict, "shape": segments(F.col("path"))})
    shapes = rows.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    learned = F.when(F.col("purity") >= REJECTED, "block").otherwise("allow")
    return rows.join(templates(shapes), ["host", "shape"]).select(
        *keep, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"))
