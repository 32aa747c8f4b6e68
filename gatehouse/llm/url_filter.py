"""URL allow and block lists matched by hashed expressions.

A rule names a host and the start of a path. A URL is expanded into every expression that could be a rule for it: each
suffix of its host's labels with each start of its path that ends at a slash. Expressions and rules meet on a short prefix
of their digests, as lists of this kind are often shared; full digests then confirm a match. The longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark, hash sign or the end, A-Z lower-cased."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ends(text: Column, mark: str, limit: Column) -> Column:
    """The lengths of the starts of `text` that end with `mark`, up to `limit`."""
    places = F.sequence(F.lit(0), F.least(F.length(text), limit))
    return F.filter(places, lambda n: (n > 0) & (F.substring(text, n, F.lit(1)) == mark))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each page's `page_id`, `host`, `path`, the deciding `rule` and the `verdict`.

    `rules` has `host`, `path` (starting and ending with a slash) and `verdict`. A rule fits its host and all its subdomains
    where the URL's path starts with the rule's path. Of several rules the longest wins; of equal rules, the greater verdict,
    so a block outweighs an allow. Without a rule, `rule` is null and the verdict is `default`. A null URL, or one without
    `://`, has an empty host and path and fits no rule. Repeated pages are judged one by one.
    """
    rules = rules.filter("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    rules = rules.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("digest", F.sha2("rule", 256))
    # No expression longer than the longest rule can match, so very long URLs stay cheap.
    longest = rules.agg(F.max(F.length("rule_host")).alias("h"), F.max(F.length("rule_path")).alias("p")).first()
    limits = F.lit(longest.h or 0), F.lit(longest.p or 0)
    parsed = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    # A host's suffixes are the starts of its reverse that end where a label ends.
    backwards = F.concat(F.reverse("host"), F.lit("."))
    hosts = F.transform(_ends(backwards, ".", limits[0] + 1), lambda n: F.expr("host").substr(F.length("host") - n + 2, n - 1))
    paths = F.transform(_ends(F.col("path"), "/", limits[1]), lambda n: F.substring("path", F.lit(1), n))
    expressions = (
        parsed.select("row", F.explode(hosts).alias("h"), paths.alias("paths"))
        .select("row", "h", F.explode("paths").alias("p"))
        .select("row", F.sha2(F.concat("h", "p"), 256).alias("found"))
    )
    short = lambda c: F.substring(c, 1, PREFIX_HEX)
    matched = (
        expressions.withColumn("prefix", short("found"))
        .join(rules.withColumn("prefix", short("digest")), "prefix")
        .filter(F.col("found") == F.col("digest"))
        .groupBy("row")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    )
    return parsed.join(matched, "row", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
