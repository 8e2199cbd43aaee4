"""URL filter by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path, such as ``example.org/es/``. It
fits the host itself and all its subdomains, when the URL's path starts with
the rule's path. Every URL is expanded into the expressions that rules of the
given shapes could have, short prefixes of their SHA-256 digests are joined
with those of the rules, and the full digests confirm each hit. The longest
fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: (host, path, verdict)
RULES: tuple[tuple[str, str, str], ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_PREFIX_CHARS = 8


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (ASCII capitals lower-cased) and path of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """The rules as a table of host, path and verdict."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the deciding rule as host followed by path, null if none fits;
    the verdict is then ``default``. Of rules with the same wording, ``block``
    wins. Null URLs have an empty host and path, which no rule fits. Columns of
    ``pages`` that carry one of the four result names are replaced; all rows
    are kept, repeated ones included.
    """
    host, path = host_and_path(url)
    judged = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    rules = (
        rules.where(F.length("host") > 0)
        .groupBy(F.concat("host", "path").alias("rule"), (F.size(F.split("host", r"\.")).alias("labels")), F.length("path").alias("chars"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", F.sha2(F.col("rule"), 256))
        .withColumn("prefix", F.substring("digest", 1, _PREFIX_CHARS))
    )
    # the few shapes in which rules come decide which expressions a URL is expanded into
    shapes = rules.agg(F.collect_set(F.struct("labels", "chars"))).scalar()
    addresses = judged.select("host", "path").distinct().withColumn("shapes", shapes)
    suffix = lambda s: F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"])
    fits = lambda s: (F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["chars"])
    expressions = F.transform(F.filter("shapes", fits), lambda s: F.concat(suffix(s), F.substring("path", 1, s["chars"])))
    hits = (
        addresses.select("host", "path", F.explode(expressions).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("prefix", F.substring("full", 1, _PREFIX_CHARS))
        .join(rules, "prefix")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "verdict", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(hits, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
