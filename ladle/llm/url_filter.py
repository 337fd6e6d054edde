"""Allowing or blocking URLs by rules, and by what the rules say about similar URLs.

Where no rule fits, a URL is judged by its template. Each host's paths form a
tree. From its root down, the many different children of a branch become one wildcard, so
that whether a segment varies is decided where it stands. Branches that differ in one
segment and do not differ significantly in their labels are merged. The labels are
the URLs that a rule decides: a template is rejected when the smoothed share of blocked URLs
among its labelled ones is high. A branch without labels is merged only if it mostly repeats its
labelled siblings' URLs, and is allowed otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ladle.llm.common import keep, read

#: (action, host, path): the rules of the registered query.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Different children from which a branch counts as varying.
MANY_CHILDREN = 10
#: Times the paths of an average child that a constant child of a varying branch has.
PROMINENT = 3
#: Levels of the tree; the segments below them are all wildcards.
LEVELS = 8
#: Share of blocked URLs from which a template is rejected.
PURITY = 0.8
#: Weight, in labelled URLs, of the share blocked overall when a template's own is smoothed.
PRIOR_WEIGHT = 4.0
#: Standard errors by which a branch may differ from its siblings and still be merged.
SIMILAR = 2.0

#: The last constant segment of a template, and the variable ones below it.
_BRANCH = r"[^/*]+((?:/\*?)*)$"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of each row's url; both are empty without ``://``."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
            .withColumn("rest", F.coalesce(rest, F.lit("")))
            .withColumn("authority", F.regexp_extract("rest", "^[^/?#]*", 0))
            .select("page_id", F.translate("authority", _UPPER, _UPPER.lower()).alias("host"),
                    F.regexp_extract(F.expr("substring(rest, length(authority) + 1)"),
                                     "^[^?#]*", 0).alias("path")))


def matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(rule, action) of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for action, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"),
                                      F.lit(action).alias("action"))).otherwise(found)
    return found


def constant_children(places: DataFrame, many: int = MANY_CHILDREN,
                      prominent: float = PROMINENT) -> DataFrame:
    """(host, template, segment) of the children that are no wildcards, of one level's ``places``.

    Places have the template of a branch and the ``segment`` that follows in one path. A
    segment with a digit is variable. So is each of ``many`` or more children of a branch,
    unless it leads to at least ``many`` paths and ``prominent`` times as many as the average.
    """
    children = keep(places.groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("paths")))
    # Written out, so that Spark can split a branch with very many children.
    varying = keep(children.groupBy("host", "template")
                   .agg(F.count(F.lit(1)).alias("children"), F.sum("paths").alias("all_paths"))
                   .where(F.col("children") >= many))
    stands_out = ((F.col("paths") >= many)
                  & (F.col("paths") * F.col("children") >= prominent * F.col("all_paths")))
    return (children.where(~F.col("segment").rlike("[0-9]")).join(varying, ["host", "template"], "left")
            .where(F.col("children").isNull() | (F.col("segment") == "") | stands_out)
            .select("host", "template", "segment"))


def path_templates(paths: DataFrame, many: int = MANY_CHILDREN, prominent: float = PROMINENT,
                   levels: int = LEVELS) -> DataFrame:
    """Add ``template`` to distinct ``paths`` (host, path): the path with ``*`` for variable segments.

    The tree is built level by level, each below the wildcards of the one before.
    """
    size = F.size("segments")
    growing = (paths.withColumn("segments", F.split("path", "/"))
               .withColumn("template", F.col("segments")[0]))
    deepest = growing.agg(F.max(size)).first()[0] or 0
    finished = []
    for depth in range(1, min(deepest, levels + 1)):
        finished.append(growing.where(size <= depth))
        places = growing.where(size > depth).withColumn("segment", F.col("segments")[depth])
        constant = keep(constant_children(places, many, prominent).withColumn("shown", F.col("segment")))
        growing = keep(places.join(constant, ["host", "template", "segment"], "left")
                       .withColumn("template", F.concat_ws("/", "template", F.coalesce("shown", F.lit("*"))))
                       .select(growing.columns))
    rest = F.greatest(size - min(deepest, levels + 1), F.lit(0))
    growing = growing.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest)))
    return reduce(DataFrame.unionByName, finished, growing).drop("segments")


def with_siblings(templated: DataFrame) -> DataFrame:
    """Add ``siblings``, the template without its last constant segment, and ``shared``.

    ``shared`` tells whether a sibling has a labelled URL whose path is equal but for that segment.
    """
    below = F.regexp_extract("template", _BRANCH, 1)
    parts = F.split("path", "/")
    branch = F.size(parts) - 1 - F.length(below) + F.length(F.translate(below, "/", ""))
    others = F.array_join(F.transform(parts, lambda part, k: F.when(k == branch, "*").otherwise(part)), "/")
    found = (templated.withColumn("siblings", F.regexp_replace("template", _BRANCH, "*$1"))
             .withColumn("others", F.when(F.col("siblings") == F.col("template"), F.col("path"))
                         .otherwise(others)))
    known = (found.where("labelled > 0").select("host", "siblings", "others").distinct()
             .withColumn("shared", F.lit(True)))
    return found.join(known, ["host", "siblings", "others"], "left").drop("others")


def judge_templates(templates: DataFrame, purity: float = PURITY, prior_weight: float = PRIOR_WEIGHT,
                    similar: float = SIMILAR) -> DataFrame:
    """(host, template, rejected) from each template's ``labelled`` and ``blocked`` URLs.

    Branches that are equal but for their last constant segment are ``siblings``.
    One whose share of blocked URLs is within ``similar`` standard errors of theirs takes part in
    their common count. So does one without labels if more than half of its ``paths`` are
    ``shared`` with labelled siblings, by as many standard errors. Nothing is rejected without labels.
    """
    total = templates.agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    common = templates.groupBy("host", "siblings").agg(F.sum("labelled").alias("common_labelled"),
                                                       F.sum("blocked").alias("common_blocked"))

    def error(share: Column, known: Column, drawn: Column) -> Column:
        return F.sqrt(F.greatest(share * (1 - share), F.lit(0.25) / known) / drawn)

    share = F.col("common_blocked") / F.col("common_labelled")
    alike = F.col("shared") / F.col("paths")
    merged = F.when(
        F.col("labelled") == 0,
        alike - similar * error(alike, F.col("paths"), F.col("paths")) > 0.5).otherwise(
        F.abs(F.col("blocked") / F.col("labelled") - share)
        <= similar * error(share, F.col("common_labelled"), F.col("labelled")))
    labelled = F.when(merged, F.col("common_labelled")).otherwise(F.col("labelled"))
    blocked = F.when(merged, F.col("common_blocked")).otherwise(F.col("blocked"))
    prior = F.coalesce(F.col("all_blocked") / F.col("all_labelled"), F.lit(0.0))
    # The totals are one row by construction.
    return (templates.join(common, ["host", "siblings"]).join(F.broadcast(total))
            .select("host", "template",
                    ((labelled > 0) & ((blocked + prior_weight * prior) / (labelled + prior_weight)
                                       >= purity)).alias("rejected")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides; without one, the URL's template does. A null url or
    one without ``://`` has an empty host and path, and is allowed unless its template
    is rejected. Columns other than page_id and url are ignored.
    """
    urls = with_parts(pages).withColumn("fit", matching_rule(rules))
    paths = keep(urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("fit").alias("labelled"),
        F.count_if(F.col("fit.action") == "block").alias("blocked")))
    templated = keep(path_templates(paths))
    templates = keep(with_siblings(templated).groupBy("host", "siblings", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"),
        F.count(F.lit(1)).alias("paths"), F.count("shared").alias("shared")))
    rejected = keep(templated.where("n > labelled")
                    .join(judge_templates(templates).where("rejected"), ["host", "template"])
                    .select("host", "path", "rejected"))
    return urls.join(rejected, ["host", "path"], "left").select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.action", F.when(F.col("rejected"), "block"), F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(read(spark, data_dir, "pages"))
