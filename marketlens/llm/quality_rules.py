"""Quality rules for documents: one table of thresholds, compiled into one projection.

Every measure is a Spark expression over the whole text, so the rules run
inside the scan's stage, without user functions and without a shuffle.  Words
are runs of characters other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGS = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in that is was for with are this from by as on be it or at an "
    "der die das und ist nicht mit von zu den auf für im ein eine sich dem des "
    "le la les de et un une que qui dans pour pas sur par est en avec au "
    "el los las y del se por para con no su al lo una"
).split()


class Rule(NamedTuple):
    """A document keeps its place while ``low <= measure <= high``; a missing bound is no bound.
    With ``langs``, the rule is for documents in these languages only; all others pass it."""

    measure: str
    low: float | None
    high: float | None
    langs: tuple[str, ...] | None = None


#: Every document must pass these, whatever else holds.
BASE_RULES = (Rule("n_words", 10, None), Rule("repeat_word_share", None, 0.2))

RULES = (
    Rule("mean_word_chars", 2, 12),
    Rule("symbol_share", None, 0.1),
    Rule("stop_word_share", 0.03, None, STOP_WORD_LANGS),
    Rule("dup_line_share", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _spread(places: Column) -> Column:
    """How many words the five-word windows at these sorted places cover together."""
    gaps = F.transform(places, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(places, i + 1) - p, F.lit(5))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated(windows: Column) -> Column:
    """Words inside windows that occur at least twice, from the windows' hashes in order."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(found: Column) -> Column:
        twice = F.filter(
            F.transform(found, lambda x, k: F.when(
                (F.get(found, k - 1)["h"] == x["h"]) | (F.get(found, k + 1)["h"] == x["h"]), x["i"]
            )),
            lambda i: i.isNotNull(),
        )
        return let(F.sort_array(twice), _spread)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(pairs, places))


def _of_words(words: Column) -> Column:
    count = F.size(words)
    windows = F.when(count >= 5, F.transform(
        F.sequence(F.lit(0), count - 5), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(5)])
    )).otherwise(F.array().cast("array<bigint>"))
    return F.struct(
        count.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        let(windows, _repeated).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def measures(text: Column) -> Column:
    """All counts of a text as one struct; a missing text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(F.array_remove(F.split(text, f"{WHITE}+"), ""), _of_words)
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))
    return F.struct(
        counted.alias("words"), of_lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """``docs`` with the struct ``quality``: every count and share, ``base_failed``
    and ``kept``.  A document without words has shares of zero and fails; repeated
    rows are judged alike; an existing column ``quality`` is replaced.  Documents in
    a language without a list of stop words, or in none that ``lang`` names, are
    judged by the other rules."""
    m = F.col("quality")
    words, lines = m["words"], m["lines"]
    counts = {
        **{name: words[name] for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")},
        **{name: lines[name] for name in ("n_lines", "n_dup_lines")}, "n_symbols": m["n_symbols"],
    }

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))

    shares = {
        "mean_word_chars": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    }
    values = {**counts, **shares}

    def holds(wanted: tuple[Rule, ...]) -> Column:
        passed = F.lit(True)
        for rule in wanted:
            exempt = F.lit(False) if rule.langs is None else ~F.coalesce(F.col("lang").isin(*rule.langs), F.lit(False))
            if rule.low is not None:
                passed = passed & (exempt | (values[rule.measure] >= rule.low))
            if rule.high is not None:
                passed = passed & (exempt | (values[rule.measure] <= rule.high))
        return passed

    judged = F.struct(
        *[column.alias(name) for name, column in values.items()],
        (~holds(base)).alias("base_failed"), (holds(base) & holds(rules)).alias("kept"),
    )
    return docs.withColumn("quality", measures(F.col("text"))).withColumn("quality", judged)
