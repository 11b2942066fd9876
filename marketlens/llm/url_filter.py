"""URL filter with exact membership and no join: a cascade of Bloom filters.

The first filter holds the listed keys.  Over a known universe of keys, its
false positives are known too; a second filter holds those, a third the listed
keys that the second reports wrongly, and so on until none are left.  A key of
the universe is listed if the first filter that doesn't report it is an even one.
Each filter is one constant of the plan, so judging a URL is one projection.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits for each key, at least.  A filter is given more if the other keys are many times as
#: many, so that about as many of them pass it as it holds, however large the universe is.
BITS_PER_KEY, HASHES = 12, 5

#: Words of a host's name that block it where no rule applies.
BLOCKED_WORDS = "casino poker roulette betting porn porno xxx sex escort viagra cialis payday torrent warez".split()


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"),
)


class BloomFilter(NamedTuple):
    bits: np.ndarray
    seed: int

    def reports(self, key: Column) -> Column:
        # Spark folds the text into one constant array when it plans the query.
        bits = F.split(F.lit(",".join(map(str, self.bits.tolist()))), ",").cast("array<bigint>")
        places = F.array(*_places(key, len(self.bits) * 64, self.seed))
        return F.forall(places, lambda p: F.getbit(F.get(bits, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1)


def _places(key: Column, size: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * HASHES + i)), F.lit(size)) for i in range(HASHES)]


def _build(keys: DataFrame, count: int, others: int, seed: int) -> BloomFilter:
    """A filter of ``count`` keys that reports about ``count`` of the ``others`` wrongly, or fewer."""
    passing = min(0.01, count / max(1, others))
    # With k hashes, a share (1 - exp(-k / bits)) ** k of other keys passes.
    bits = max(BITS_PER_KEY, -HASHES / math.log1p(-(passing ** (1 / HASHES))))
    size = -(-math.ceil(count * bits) // 64)
    place = keys.select(F.explode(F.array(*_places(F.col("key"), size * 64, seed))).alias("place"))
    found = place.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    ).toArrow()
    words = np.zeros(size, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return BloomFilter(words, seed)


class Cascade(NamedTuple):
    filters: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Whether ``key``, one of the universe's, is listed."""
        found = F.lit(False)
        for level in range(len(self.filters) - 1, -1, -1):
            reported = self.filters[level].reports(key)
            # Past the last filter, a key reported by it is of the kind that it holds.
            deeper = F.lit(level % 2 == 0) if level == len(self.filters) - 1 else found
            found = F.when(reported, deeper).otherwise(F.lit(level % 2 == 1))
        return found


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """Filters that tell the ``listed`` keys from all others of the ``universe``
    (both with a column ``key``; neither needs to be distinct)."""
    listed = listed.select("key").where("key is not null").distinct().checkpoint()
    held, other, filters = listed, universe.select("key").join(listed, "key", "left_anti"), []
    count, others = held.count(), universe.select(F.approx_count_distinct("key")).first()[0]
    while count:
        filters.append(_build(held, count, others, len(filters)))
        wrong = other.where(filters[-1].reports(F.col("key"))).distinct().checkpoint()
        held, other, count, others = wrong, held, wrong.count(), count
    return Cascade(filters)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path up to
    ``?`` or ``#``; both empty for a missing URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def _rule_keys(rules: tuple[UrlRule, ...]) -> list[Column]:
    """The keys under which a rule for this URL could be listed: one for each
    number of host labels and length of path that the rules have."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    return [
        F.when(F.length("path") >= length, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in shapes
    ]


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, blocked: DataFrame | None = None
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits; else
    null) and ``verdict``: the rule's, or else ``block`` where a word of the host's
    name is ``blocked`` and ``allow`` elsewhere.  ``blocked`` is a table with a column
    ``key``, of any length; a few words that are seldom wanted by default.  Existing columns of these names are
    replaced; repeated rows are judged alike."""
    host, path = host_and_path(F.col("url"))
    urls = pages.withColumns({"host": host, "path": path})
    words = F.split("host", "[.-]")
    keys = urls.select(F.explode(F.array(*_rule_keys(rules))).alias("key")).where("key is not null")
    names = urls.select(F.explode(words).alias("key"))
    cascades = {
        verdict: build_cascade(keys, spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "key string"))
        for verdict in ("allow", "block")
    }
    if blocked is None:
        blocked = spark.createDataFrame([(w,) for w in BLOCKED_WORDS], "key string")
    by_word = build_cascade(names, blocked)

    fitting = [
        F.when(cascade.contains(key), F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict")))
        for key in _rule_keys(rules) for verdict, cascade in cascades.items()
    ]
    otherwise = F.when(F.exists(words, by_word.contains), "block").otherwise("allow")
    judged = urls.withColumn("rule", F.array_max(F.array(*fitting)))
    return judged.withColumn("verdict", F.coalesce(F.col("rule")["verdict"], otherwise)).withColumn("rule", F.col("rule")["rule"])
