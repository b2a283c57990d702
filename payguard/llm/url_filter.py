"""URL filter: pattern rules found through their rarest literal token."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.columns import ascii_lower
from payguard.llm.storage import narrow_side, stored
from payguard.sources.tables import read_table

#: Site rules: a host with all its subdomains, then the start of the path.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Words that, as a whole part of a host name, mark gambling, pharmacy, adult and tracking hosts.
BLOCKED_HOST_WORDS = ["ads", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "tracker", "viagra", "xxx"]
RULE_SCHEMA = "rule string, verdict string, site boolean, pattern string, tokens array<string>"


def rule_table(spark: SparkSession, sites: list[tuple[str, str]], host_words: list[str]) -> DataFrame:
    """Rules as patterns over host and path, with the literal tokens that every matching URL holds.

    A token counts only if the rule fixes both its ends; the last one of `example.com/en` doesn't.
    """
    rows = []
    for verdict, rule in sites:
        tokens = [t for t in re.split("[^a-z0-9]+", re.sub("[A-Za-z0-9]+$", "", rule).lower()) if t]
        rows.append((rule, verdict, True, rf"^(?:[^/]*\.)?{re.escape(rule)}", tokens))
    for word in host_words:
        rows.append((word, "block", False, rf"^(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?:[^a-z0-9]|$)", [word]))
    return spark.createDataFrame(rows, RULE_SCHEMA)


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty for null or a URL without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path from the host's end up to ``?`` or ``#``; empty for null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_verdicts(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every row's URL: (page_id, host, path, rule, verdict).

    The longest fitting site rule decides (of equally long ones the first in text order); without one,
    `rule` is null and the URL is blocked if any other rule fits, else allowed.  Each rule is indexed
    by its token that the fewest distinct addresses hold, so an address runs only the patterns of rules
    whose rarest token it has; rules without a literal token are tried on every address.
    """
    address = F.concat("host", "path")
    pages = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    words = F.array_distinct(F.concat(F.split(ascii_lower(address), "[^a-z0-9]+"), F.array(F.lit(""))))
    tokens = pages.select("host", "path").distinct().select("host", "path", F.explode(words).alias("token"))
    literals = stored(rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens"))
                                                          .otherwise(F.array(F.lit(""))))), "rules")
    uses = (tokens.join(narrow_side(literals.select("token").distinct()), "token")
            .groupBy("token").agg(F.count("*").alias("uses")))
    index = stored(literals.join(uses, "token").groupBy("rule", "verdict", "site", "pattern")
                   .agg(F.min(F.struct("uses", "token"))["token"].alias("token")), "rule-index")
    best = (tokens.join(narrow_side(index), "token").filter(F.rlike(address, F.col("pattern")))
            .groupBy("host", "path").agg(F.min(F.struct(
                (~F.col("site")).alias("general"), (-F.length("rule")).alias("size"), "rule", "verdict")).alias("best")))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(~F.col("best.general"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts of the site rules and blocked host words for the whole `pages` table."""
    return url_verdicts(read_table(spark, base_dir, "pages"), rule_table(spark, SITE_RULES, BLOCKED_HOST_WORDS))
