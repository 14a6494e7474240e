"""URL filters: pattern rules indexed by their rarest literal token.

Every rule names the tokens that any URL it fits must contain. It is indexed under the one
that the fewest URLs have. A URL's tokens fetch its candidate rules, and only those run
their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import small, staged

_SPLIT = r"[^\p{L}\p{N}]+"


class Rule(NamedTuple):
    """``pattern`` runs on host and path together; ``name`` is what a match reports, null for
    patterns that only count where no named rule fits."""

    verdict: str
    name: str | None
    pattern: str
    literals: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits the host and its subdomains if the URL's path starts with ``path``."""
    whole = re.split(r"[\W_]+", host) + re.split(r"[\W_]+", path)[:-1]
    return Rule(verdict, host + path, rf"(?s)^([^/]*\.)?{re.escape(host)}{re.escape(path)}",
                tuple(sorted({x.lower() for x in whole if x})))


def word_rule(word: str) -> Rule:
    """Blocks hosts that have the word between dots or hyphens."""
    return Rule("block", None, rf"^([^/]*[.-])?{re.escape(word)}([.-]|/|$)", (word,))


RULES = (
    site_rule("allow", "org", "/"), site_rule("block", "example.org", "/es/"), site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"), site_rule("block", "com", "/de/"),
    *map(word_rule, ("spam", "casino", "porn", "xxx", "malware", "phishing", "warez")),
)


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = [F.coalesce(F.regexp_extract(url, at, i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], upper, upper.lower()), part[1]


def _rule_table(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rows = [F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.name).cast("string").alias("rule"),
                     F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.literals or ("",))).alias("literals"))
            for r in rules]
    return docs.sparkSession.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    The longest named rule that fits decides, equal lengths by name. Without one, a URL is
    blocked if any unnamed pattern fits and allowed otherwise, null URLs included.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule_table = staged(_rule_table(pages, rules), "url-rules")
    urls = rows.select("host", "path").distinct()
    words = F.split(F.lower(F.concat("host", "path")), _SPLIT)
    tokens = urls.select("host", "path", F.explode(F.array_distinct(F.concat(words, F.array(F.lit(""))))).alias("token"))

    literals = rule_table.select("verdict", "rule", "pattern", F.explode("literals").alias("token"))
    named = staged(literals.select("token").distinct(), "url-literals")
    tokens = staged(tokens.join(small(named), "token"), "url-tokens")
    seen = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    index = staged(literals.join(seen, "token").groupBy("verdict", "rule", "pattern")
                   .agg(F.min(F.struct("urls", "token")).alias("rarest"))
                   .select("verdict", "rule", "pattern", F.col("rarest.token").alias("token")), "url-index")

    fits = tokens.join(small(index), "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    verdicts = staged(best.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "best.rule", "best.verdict"),
                      "url-verdicts")
    return (rows.join(verdicts, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
