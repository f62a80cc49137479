"""Allow or block web pages by rules on host and path.

A rule covers its host, all subdomains, and every path that starts with its own.  Hosts
are written back to front (``com.example``), so the urls under a rule are one interval of
sorted keys, and intervals are either nested or apart.  One sorted sweep over rules and
urls carries along the stack of nested rules opened last; a url takes the innermost one
that it still lies in.  Everything is DataFrame work: the number of rules is not limited,
and equal urls are judged once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint

#: (host, path, verdict) of the rules for web pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Separates host and path in keys; neither can contain it.
BOUNDARY = "#"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules it lies in, itself included, innermost first."""
    keyed = (
        rules.select(
            F.concat(F.array_join(F.reverse(F.split("host", "[.]")), "."), F.lit(BOUNDARY), "path").alias("key"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
        .where("key IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("key", "rule")
        .agg(F.max("verdict").alias("verdict"))
    )
    heads = keyed.select("key", F.explode(F.expr("transform(sequence(1, length(key)), n -> left(key, n))")).alias("head"))
    size, host_size = F.length("key").alias("size"), F.instr("key", BOUNDARY).alias("host_size")
    outer = keyed.select(F.col("key").alias("head"), F.struct(size, host_size, "key", "rule", "verdict").alias("outer"))
    return heads.join(outer, "head").groupBy("key").agg(F.reverse(F.array_sort(F.collect_list("outer"))).alias("stack"))


def judge_urls(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``(host, path)``; rows without one are left out."""
    # No rule covers a suffix with more labels than its own host has.
    most = max(1, rules.agg(F.max(F.size(F.split("host", "[.]")))).first()[0] or 1)
    ends = F.sequence(F.lit(1), F.least(F.size(F.split("host", "[.]")), F.lit(most)))
    suffix = lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    suffixes = F.transform(ends, lambda n: F.array_join(F.reverse(F.split(suffix(n), "[.]")), "."))
    urls = targets.select("host", "path", F.explode(suffixes).alias("above")).select(
        F.concat("above", F.lit(BOUNDARY), "path").alias("key"), "host", "path"
    )
    events = urls.unionByName(_rule_stacks(rules), allowMissingColumns=True)
    # Ranges of the sorted keys; rules (null host) come before urls with the same key.
    ranged = checkpoint(events.repartitionByRange("key", "host", "path").withColumn("part", F.spark_partition_id()))
    last = ranged.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = last.select("part", F.last("stack", ignorenulls=True).over(before).alias("stack"), F.lit("").alias("key"))
    sweep = Window.partitionBy("part").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        ranged.unionByName(carried, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("host IS NOT NULL")
    )
    inner = F.get(F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])), F.lit(0))
    return (
        swept.select("host", "path", inner.alias("found"))
        .where("found IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
        .select("host", "path", "found.rule", "found.verdict")
    )


def filter_pages(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The longest rule wins, of equally long ones that with the longer host; of equal rules
    with different verdicts the later by name (``block``).  Without a fitting rule, ``rule`` is null and the verdict ``otherwise``.  A
    null url or one without ``://`` has an empty host and path.  Repeated rows and null
    ids are kept; other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judge_urls(parsed.select("host", "path").distinct(), rules)
    return parsed.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page judged by the page rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return filter_pages(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
