"""Quality rules for documents: a table of thresholds, compiled into one projection.

Every measure is a built-in column expression and every rule a comparison on it, so the
whole verdict is evaluated inside Spark without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import common_words, text_or_empty, words


class Rule(NamedTuple):
    """A document passes if ``least <= measure <= most``; a bound of None is open."""

    measure: str
    least: float | None
    most: float | None


#: Without these a text is not worth scoring: too short, or mostly phrases it repeats.
BASE_RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_percent", None, 50),
)
#: Prose keeps well inside these; lists, menus, shouting and markup do not.
RULES = (
    Rule("chars_per_word", 2, 14),
    Rule("symbols_per_word", None, 0.3),
    Rule("common_word_share", 0.02, None),
    Rule("capital_share", None, 0.6),
    Rule("duplicate_line_share", None, 0.5),
)

SYMBOLS = r"[#*$%&|<>]"


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text. A null text is measured as an empty one.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` (words inside
    a three-word window that the text holds twice or more), and the ratios the rules use.
    Columns of ``docs`` with the same names are replaced.
    """
    whole = text_or_empty(F.col(text))
    out = docs.withColumns({"_words": words(F.col(text)), "_lines": F.filter(
        F.split(whole, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))})
    w, n = F.col("_words"), F.size("_words")
    after = [F.slice(w, F.lit(k), F.greatest(n, F.lit(1))) for k in (2, 3)]
    windows = F.slice(F.arrays_zip(w.alias("a"), after[0].alias("b"), after[1].alias("c")),
                      F.lit(1), F.greatest(n - 2, F.lit(0)))
    # Sorted by hash, equal windows stand side by side.
    out = out.withColumn("_sorted", F.sort_array(F.transform(
        windows, lambda x, i: F.struct(F.xxhash64(x).alias("h"), i.alias("at")))))
    beside = F.arrays_zip(F.col("_sorted.h").alias("h"), F.col("_sorted.at").alias("at"),
                          F.slice("_sorted.h", F.lit(2), F.greatest(n, F.lit(1))).alias("h2"),
                          F.slice("_sorted.at", F.lit(2), F.greatest(n, F.lit(1))).alias("at2"))
    out = out.withColumn("_twice", F.filter(beside, lambda p: p["h"] == p["h2"]))
    out = out.withColumn("_starts", F.array_union(F.col("_twice.at"), F.col("_twice.at2")))
    second = F.transform("_starts", lambda i: i + 1)
    third = F.transform("_starts", lambda i: i + 2)
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": (F.length(whole) - F.length(F.regexp_replace(whole, r"[^\x20\x09-\x0D]+", ""))).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.size(F.array_union(F.array_union("_starts", second), third)).cast("long"),
        "_common": F.size(F.filter(w, lambda x: F.lower(x).isin(common_words()))),
        "_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
    })
    some = F.greatest(F.col("n_words"), F.lit(1))
    return out.withColumns({
        "repeat_percent": 100 * F.col("n_repeat_words") / some,
        "chars_per_word": F.col("word_chars") / some,
        "symbols_per_word": F.col("n_symbols") / some,
        "common_word_share": F.col("_common") / some,
        "capital_share": F.col("_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }).drop("_words", "_lines", "_sorted", "_twice", "_starts", "_common", "_capitals")


def passes(rules: tuple[Rule, ...]) -> Column:
    """True where every rule of the table holds."""
    found = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.least is not None:
            found = found & (value >= rule.least)
        if rule.most is not None:
            found = found & (value <= rule.most)
    return found


def judged(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add all measures, ``base_failed`` and ``kept``: whether a document passes both tables."""
    # Always true, and not a constant to Spark: a later filter on the verdict then stays above
    # this projection instead of repeating every measure inside its condition.
    once = F.spark_partition_id() >= 0
    return (measured(docs, text).withColumn("base_failed", ~passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & passes(rules) & once))
