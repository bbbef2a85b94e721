"""URL filter: rules by host and path first, then a weighted vocabulary.

Strict terms reject a URL on their own, soft ones only when several different
ones occur. Aho-Corasick finds all terms in one pass over the URL; a term counts
only where no letter stands before or after it.
"""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path that decide for the host, its subdomains and all paths below; the longest fitting rule wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

STRICT_TERMS = (
    "casino", "cheap-pills", "escort", "free-bets", "hardcore", "jackpot", "malware", "phishing", "porn", "porno",
    "slots", "spam", "viagra", "warez", "xxx",
)
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "bonus", "cheap", "click", "crack", "deal", "download", "farm", "free", "hot",
    "keygen", "loan", "loans", "pills", "poker", "popup", "prize", "promo", "sex", "torrent", "track", "tracker", "win",
)
SOFT_LIMIT = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def term_finder(strict=STRICT_TERMS, soft=SOFT_TERMS) -> ahocorasick.Automaton:
    """An automaton that knows each term and whether it is strict."""
    finder = ahocorasick.Automaton()
    for term in soft:
        finder.add_word(term, (term, False))
    for term in strict:
        finder.add_word(term, (term, True))
    finder.make_automaton()
    return finder


def count_terms(finder: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``url`` as words of their own."""
    text = url.lower()
    found = set()
    for last, (term, is_strict) in finder.iter(text):
        before, after = last - len(term), last + 1
        if (before < 0 or not text[before].isalpha()) and (after == len(text) or not text[after].isalpha()):
            found.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def judge_urls(pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, limit=SOFT_LIMIT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and term counts of each row's ``url``.

    ``rule`` is the longest rule that fits, else null. Where there is one, it
    decides; else ``verdict`` is ``block`` if the URL holds one strict term or
    ``limit`` different soft ones. A null URL fits no rule, holds no term and is
    allowed. Other columns are ignored; repeated rows are judged each.
    """

    @F.pandas_udf("strict_terms int, soft_terms int")
    def terms(urls: pd.Series) -> pd.DataFrame:
        finder = term_finder(strict, soft)
        return pd.DataFrame([count_terms(finder, u or "") for u in urls], columns=["strict_terms", "soft_terms"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), terms("url").alias("terms"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when(F.expr(f"terms.strict_terms > 0 or terms.soft_terms >= {int(limit)}"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_terms).alias("verdict"), "terms.strict_terms", "terms.soft_terms",
    )
