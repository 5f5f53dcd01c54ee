"""URL verdicts from host and path rules and from templates of paths.

Paths of a host form a tree of segments. A variable segment, one with a digit
or one of very many under its parent, becomes a wildcard. A branch that doesn't
differ from its parent by more than chance is merged with it. The tree grows
level by level until no branch holds different paths. The smoothed share
of bad pages in what is left decides: a template that is mostly bad is blocked,
and so are pages seen later that it fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, written

#: (verdict, host, path): fits the host and its subdomains if the path starts
#: alike; the longest one decides.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Children from which rare segments of a node are variable, and the share of
#: the node's pages below which a segment is rare.
MANY, RARE = 20, 0.05
#: Pages that the parent's share counts for, standard errors that tell a branch
#: from its parent, and the share of bad pages from which a template is blocked.
PRIOR, ERRORS, BAD = 10.0, 3.0, 0.5


def host_of(url: Column) -> Column:
    """What follows the first "://" up to a slash, question mark, number sign
    or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for kind, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        rule, verdict = F.when(fits, F.lit(own + start)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def shape_of(path: Column) -> Column:
    """The path without its first slash, "*" for segments with a digit."""
    return F.regexp_replace(F.regexp_replace(path, "^/", ""), "(^|/)[^/0-9]*+[0-9][^/]*", "$1*")


def _branch(rows: DataFrame, level: int) -> DataFrame:
    """``rows`` one level further down the tree: their node, its share of bad
    pages, and whether the node is ``open``, that is, parts again below."""
    rows = rows.withColumn("step", F.get("steps", F.lit(level)))
    if level:  # hosts are no wildcards
        own = rows.groupBy("node", "step").agg(F.sum("pages").alias("own"))
        whole = own.groupBy("node").agg(F.sum("own").alias("whole"), F.count("*").alias("children")).where(F.col("children") >= MANY)
        rare = own.join(whole, "node").where((F.col("own") < RARE * F.col("whole")) & F.col("step").isNotNull()).select("node", "step", F.lit("*").alias("any"))
        rows = rows.join(rare, ["node", "step"], "left").withColumn("step", F.coalesce("any", "step")).drop("any")
    rows = rows.withColumn("node", F.xxhash64("node", "step"))
    held = rows.groupBy("node").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"), F.count("*").alias("shapes"), F.max(F.size("steps")).alias("longest"))
    rows = rows.join(held, "node")
    error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.col("n"))
    # A branch with all of its parent's labels tells nothing new.
    differs = (F.col("n") > 0) & (F.col("n") < F.col("above")) & (F.abs(F.col("b") / F.col("n") - F.col("share")) > ERRORS * error)
    share = F.when(differs, (F.col("b") + PRIOR * F.col("share")) / (F.col("n") + PRIOR)).otherwise(F.col("share"))
    more = F.col("step").isNotNull() & (F.col("shapes") > 1) & (F.col("longest") > level + 1)
    template = F.when(F.col("step").isNull(), F.col("template")).otherwise(F.concat("template", F.array("step")))
    rest = F.slice("steps", level + 2, F.greatest(F.size("steps"), F.lit(1)))
    return rows.select(
        "host", "shape", "steps", "pages", "labelled", "bad", "node", F.col("n").alias("above"), share.alias("share"),
        F.when(more, template).otherwise(F.concat(template, rest)).alias("template"), more.alias("open"),
    )


def path_templates(urls: DataFrame) -> DataFrame:
    """Per host and ``shape`` of ``urls`` (host, shape, bad): the template,
    with "*" for variable segments, and its ``bad_share``.

    From the root down, a branch takes its parent's share unless its own
    labelled pages differ from it by more than ``ERRORS`` standard errors; then
    its own, smoothed by the parent's.
    """
    bad = F.col("bad").cast("int")
    shapes = written(urls.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad")), "path-shapes")
    labelled, found = shapes.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.sum("bad")).first()
    rows = shapes.withColumn("steps", F.concat(F.array("host"), F.split("shape", "/"))).select(
        "*", F.lit(0).cast("long").alias("node"), F.lit(labelled + 1).cast("long").alias("above"),
        F.lit(found / labelled if labelled else 0.0).alias("share"), F.array().cast("array<string>").alias("template"),
    )
    levels: list[DataFrame] = []
    while not levels or not rows.isEmpty():
        levels.append(written(_branch(rows, len(levels)), "url-branches"))
        rows = levels[-1].where("open").drop("open")
    done = reduce(DataFrame.unionByName, levels).where("not open")
    template = F.concat(F.lit("/"), F.array_join(F.slice("template", 2, F.size("template")), "/"))
    return done.select("host", "shape", template.alias("template"), F.col("share").alias("bad_share"))


def judge_urls(urls: DataFrame, rules=RULES) -> DataFrame:
    """key, host, path, rule, verdict, template and bad_share for each row of
    ``urls`` (key, url, and ``bad``: true, false or null for unknown).

    A null URL, or one without "://", has an empty host and path. Repeated
    rows count and are judged one by one. Without any labels no template is
    blocked.
    """
    split = urls.select("key", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    split = written(split.withColumn("shape", shape_of(F.col("path"))), "url-shapes")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("bad_share") >= BAD, "block").otherwise("allow")
    joined = split.join(path_templates(split), ["host", "shape"])
    return joined.select("key", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"), "template", "bad_share")


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict on every page's URL. The last number of a page's path is the
    id of the document taken from it; the document's labels are the page's."""
    pages, labels = read_table(spark, tables, "pages"), read_table(spark, tables, "labels")
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '([0-9]+)[^0-9/?#]*/?([?#].*)?$', 1) as bigint)")
    urls = pages.select(F.col("page_id").alias("key"), "url", number.alias("doc_id")).join(labels, "doc_id", "left")
    return judge_urls(urls.select("key", "url", "bad")).withColumnRenamed("key", "page_id")
