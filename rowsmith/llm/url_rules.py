"""Allow and block rules for urls, found by a sweep over sorted host keys.

A host is written backwards by labels (``net.example.blog.``), so that a host
and all its subdomains form one interval of the sorted keys. Hosts and rules
are merged in key order and swept once; the sweep keeps a stack of the rules
last opened, one slot for each number of labels. A slot whose key is no prefix
of the current host has closed. Intervals nest, so no other rule can fit.

The keys are cut into slices of about equal numbers of hosts. A rule goes to
every slice that its interval touches, so slices are swept independently and
no top-level domain, however large, ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.slices import slice_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICES = 64
SAMPLED_PER_SLICE = 32

# Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3))


def host_key(host: Column) -> Column:
    """The host's labels backwards, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _slice_bounds(hosts: DataFrame) -> list[str]:
    """Keys that cut the hosts into slices of about equal size: a bounded hash sample, for balance only."""
    sample = hosts.orderBy(F.xxhash64("key"), "key").limit(SLICES * SAMPLED_PER_SLICE).collect()
    keys = sorted(row.key for row in sample)
    return sorted({keys[len(keys) * i // SLICES] for i in range(1, SLICES)}) if keys else []


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``host`` that a rule's host covers: the rules of all such hosts.

    ``rules`` has ``host``, ``path`` and ``verdict``; the paths listed for one
    host stay together. Returns ``host`` and ``fitting``, an array of rules.
    """
    hosts = hosts.select("host", host_key(F.col("host")).alias("key"))
    by_host = (
        rules.where("host is not null and path is not null")
        .select(host_key(F.col("host")).alias("key"), F.struct("host", "path", "verdict").alias("rule"))
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
        .withColumn("depth", F.size(F.split("key", r"\.")))
    )
    bounds = _slice_bounds(hosts)
    # '/' is the character after '.', so it ends the interval of keys with this prefix.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    opened = by_host.select(
        F.explode(F.sequence(slice_of(F.col("key"), bounds), slice_of(end, bounds))).alias("slice"),
        "key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), "depth", "rules",
    )
    points = hosts.select(
        slice_of(F.col("key"), bounds).alias("slice"), "key", F.lit(1).alias("kind"), "host",
        F.lit(None).cast("int").alias("depth"), F.lit(None).cast(by_host.schema["rules"].dataType).alias("rules"),
    )
    # At most one slot for each number of labels that a rule's host has.
    depths = sorted(row.depth for row in by_host.select("depth").distinct().collect())
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = [F.last(F.when(F.col("depth") == d, F.struct("key", "rules")), ignorenulls=True).over(sweep) for d in depths]
    if not slots:
        return hosts.select("host", F.lit(None).cast(by_host.schema["rules"].dataType).alias("fitting")).limit(0)
    stack = points.unionByName(opened).select("key", "kind", "host", F.array(*slots).alias("stack")).where("kind = 1")
    still_open = F.filter("stack", lambda slot: slot.isNotNull() & F.col("key").startswith(slot["key"]))
    return stack.select(
        "host", F.flatten(F.transform(still_open, lambda slot: slot["rules"])).alias("fitting")
    ).where("size(fitting) > 0")


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Each url's host, path, deciding rule and verdict.

    A rule fits its host and all subdomains where the url's path starts with the
    rule's path. The longest rule wins (host and path together, then the longer
    host, then ``block``); without one the verdict is ``default`` and ``rule``
    null. Null urls and urls without ``://`` have an empty host and path. Every
    row gives one row; columns other than the two named are not read.
    """
    urls = pages.select(
        pages[id_col].alias("id"), url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path")
    )
    fitting = fitting_rules(urls.select("host").distinct(), rules)
    starting = F.filter("fitting", lambda rule: F.startswith(F.col("path"), rule["path"]))
    best = F.array_max(
        F.transform(
            starting,
            lambda rule: F.struct(
                (F.length(rule["host"]) + F.length(rule["path"])).alias("size"),
                F.length(rule["host"]).alias("host_size"),
                rule["verdict"].alias("verdict"),
                F.concat(rule["host"], rule["path"]).alias("rule"),
            ),
        )
    )
    return (
        urls.join(fitting, "host", "left")
        .withColumn("best", best)
        .select(
            F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of ``PAGE_RULES`` on every crawled page."""
    names = ("host", "path", "verdict")
    literals = [F.struct(*(F.lit(value).alias(name) for name, value in zip(names, rule, strict=True))) for rule in PAGE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*literals)))
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)
