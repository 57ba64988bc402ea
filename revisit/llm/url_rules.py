"""Allow and block rules for web addresses, matched by hashed host and path expressions.

Every address is expanded into the suffixes of its host, at label boundaries,
combined with the prefixes of its path, at slashes.  Expressions and rules meet
in an equi-join on a short hash prefix; the full digest and the rest of the
rule's path then confirm the match, and the longest matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.sources.tables import read_table

# Hexadecimal digits of the SHA-256 digest that the join compares.
HASH_PREFIX = 8

# Rules of the ready-made query: verdict, host, path.
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _digest(host: Column, folder: Column) -> Column:
    """Digest of one expression; a host has no slash, so the parts can't run together."""
    return F.sha2(F.concat(host, F.lit("/"), folder), 256)


def _pieces(text: str, mark: str) -> Column:
    return F.size(F.split(text, f"[{mark}]"))


def url_verdicts(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", keep: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """The ``keep`` columns of every page with ``host, path, rule, verdict``.

    ``rules`` has columns ``verdict, host, path``.  A rule fits its host and all
    subdomains when the address's path starts with the rule's path; the longest
    host and path together win, a longer host before a longer path, and a block
    before an allow on the same host and path.  ``rule`` is the winner's host and
    path, or null with the ``default`` verdict.  An address that is null or has no
    ``://`` has an empty host and path and fits no rule.  Rules with a null field
    or an empty host are ignored.  Every row of ``pages`` gives one row.
    """
    rules = rules.where("verdict IS NOT NULL AND host != '' AND path IS NOT NULL").select(
        "verdict", lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")
    )
    rules = rules.withColumn("rule_digest", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
    # Expressions longer than any rule can match nothing, so long addresses stay cheap.
    labels, folders = rules.agg(F.max(_pieces("rule_host", ".")), F.max(_pieces("rule_path", "/") - 1)).first()
    located = pages.select(
        *[F.col(f"`{c}`") for c in keep],
        url_host(F.col(f"`{url_col}`")).alias("host"),
        url_path(F.col(f"`{url_col}`")).alias("path"),
    )
    suffixes = F.sequence(F.lit(1), F.least(_pieces("host", "."), F.lit(labels or 1)))
    prefixes = F.sequence(F.lit(0), F.least(_pieces("path", "/") - 1, F.lit(folders or 0)))
    expressions = (
        located.where("host != ''")
        .select("host", "path")
        .distinct()
        .withColumn("labels", F.explode(suffixes))
        .withColumn("folders", F.explode(prefixes))
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .withColumn("prefix", F.expr("if(folders = 0, '', concat(substring_index(path, '/', folders), '/'))"))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
    )
    matches = expressions.join(
        rules, F.substring("digest", 1, HASH_PREFIX) == F.substring("rule_digest", 1, HASH_PREFIX)
    ).where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = matches.groupBy("host", "path").agg(
        F.max_by(
            F.struct(rule.alias("rule"), "verdict"),
            F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == "block"),
        ).alias("best")
    )
    return located.join(best, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in keep],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the default rules allow and block, and by which rule."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return url_verdicts(read_table(spark, data_dir, "pages"), rules)
