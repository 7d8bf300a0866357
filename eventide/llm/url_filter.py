"""URL filtering: fixed rules first, then boosted trees on how a URL is written.

The rules judge the URLs they fit, and those verdicts are the labels from which the trees
learn to judge the rest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settle

#: Labelled URLs the trees are fitted on; more would not change them much.
FIT_ROWS = 20_000
SEED = 11
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = ["url_length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_blocked", "section_blocked"]

RESULTS = ("host", "path", "rule", "verdict", "blocked")


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def located(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (in lower case) and ``path``; both empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(whole, pattern, 1), _UPPER, _LOWER),
                              "path": F.regexp_extract(whole, pattern, 2)})


def fitting_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _lexical(pages: DataFrame, url: str) -> DataFrame:
    whole, host = F.coalesce(F.col(url), F.lit("")), F.col("host")
    n = F.greatest(F.length(whole), F.lit(1))
    return pages.withColumns({
        "url_length": F.length(whole), "host_length": F.length(host),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "labels": F.regexp_count(host, F.lit(r"\.")),
        "digit_ratio": F.regexp_count(whole, F.lit("[0-9]")) / n, "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": _entropy(host), "parameters": F.regexp_count(whole, F.lit(r"[?&][^=&#]+=")),
        "suffix": F.substring_index(host, ".", -1), "section": F.regexp_extract("path", "^/([^/]*)/", 1),
    })


def _with_shares(rows: DataFrame, shares: dict[str, DataFrame], base: float) -> DataFrame:
    for name, table in shares.items():
        rows = rows.join(table, name, "left").fillna({f"{name}_blocked": base})
    return rows


def judged(pages: DataFrame, url: str = "url", key: str = "page_id", rules: tuple[Rule, ...] = RULES,
           fit_rows: int = FIT_ROWS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``blocked``, the trees' probability.

    Where a rule fits, it decides. Elsewhere the trees block a URL whose ``blocked`` exceeds
    one half. They are fitted on at most ``fit_rows`` URLs that a rule fits, the first in a
    fixed random order. If those are all judged alike, so are the others; if there are none,
    all are allowed. Columns of ``pages`` that are named like the new ones are replaced.
    """
    # Set aside as one column, so that no name can clash with a feature's.
    whole = pages.select(F.struct(*[c for c in pages.columns if c not in RESULTS]).alias("_page"),
                         F.col(key).alias("_key"), F.col(url).alias("_url"))
    named = located(whole, "_url").withColumn("_rule", fitting_rule(rules)).select("*", "_rule.rule", "_rule.verdict")
    ready = _lexical(named.drop("_rule"), "_url")
    label = (F.col("verdict") == "block").cast("double").alias("label")
    taught = settle(ready.where("rule is not null").select(
        "_key", label, "suffix", "section", *[f for f in FEATURES if not f.endswith("_blocked")])
        .orderBy(F.xxhash64("_key", F.lit(SEED)), "_key").limit(fit_rows)).repartition(4, "_key")
    labelled = ready.where("rule is not null").select("suffix", "section", label)
    n, blocked = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocked in (0, n):
        return ready.withColumn("blocked", F.lit(1.0 if n and blocked == n else 0.0)).select(
            "_page.*", "host", "path", "rule",
            F.coalesce("verdict", F.lit("block" if n and blocked == n else "allow")).alias("verdict"), "blocked")
    # Shares count every URL that a rule judges. They are drawn towards the overall one, as if ten more URLs had been seen.
    shares = {name: labelled.groupBy(name).agg(
        ((F.sum("label") + 10 * blocked / n) / (F.count(F.lit(1)) + 10)).alias(f"{name}_blocked"))
        for name in ("suffix", "section")}
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=SEED).fit(
        vector.transform(_with_shares(taught, shares, blocked / n)).select("label", "features"))
    seen = trees.transform(vector.transform(_with_shares(ready, shares, blocked / n)))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    odds = F.col("probability").cast("string")
    return seen.select("_page.*", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"),
                       F.regexp_extract(odds, r",([^\]]+)\]", 1).cast("double").alias("blocked"))
