"""Judge URLs by host and path rules, and by a blocklist of any size without a join.

The blocklist is packed into a cascade of Bloom filters. The first level holds
the listed hosts. Other hosts of the corpus that it takes for listed go into a
second level, listed hosts that the second level takes for those go into a
third, and so on until a level makes no mistake. Since all hosts of the corpus
took part, the first level that does not know a host settles it exactly.
Filters are bit arrays built by aggregation and held in the query as
constants, so a lookup reads a few bits and moves no rows.

A filter takes about ten bits a listed host. Lists beyond ``MOST_WORDS`` 64-bit
words are cut into shards by hash, each with a cascade of its own, judged in one
pass per shard, so that no task holds more than one shard's filters.

Null URLs and URLs without a scheme have an empty host and path. Repeated rows
are judged one by one.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.session import land

#: Each rule is a host and a path prefix; it fits the host, its subdomains and all longer paths.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Chance that a host is mistaken, at the first level and at all later ones.
FIRST_ERROR, LATER_ERROR = 0.02, 0.5
MOST_WORDS = 1 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as (rule, verdict), or null. ``rules`` is a short list kept in the query."""
    out = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        judged = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, judged) if out is None else out.when(fits, judged)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _bits(key: Column, level: int, hashes: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(words * 64)) for i in range(hashes)]


class BloomLevel:
    """One filter over the ``key`` rows of ``keys``: its 64-bit words as a one-row table, and how keys are hashed into them."""

    def __init__(self, keys: DataFrame, count: int, error: float, level: int):
        self.level = level
        self.hashes = max(1, round(-math.log2(error)))
        self.words = filter_words(count, error)
        bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, self.hashes, self.words))).alias("bit"))
        one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
        empty = keys.sparkSession.range(self.words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        words = bits.select(F.floor(F.col("bit") / 64).alias("word"), one.alias("bits")).union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        packed = F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"])
        self.filter = land(words.agg(packed.alias("filter")), "bloom_level")

    def holds(self, key: Column) -> Column:
        """Whether the filter takes ``key`` for one of its own."""
        out = F.lit(True)
        for bit in _bits(key, self.level, self.hashes, self.words):
            word = F.get(self.filter.scalar(), F.floor(bit / 64).cast("int"))
            out = out & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return out


def filter_words(count: int, error: float) -> int:
    """64-bit words that hold ``count`` keys at this chance of error."""
    return max(1, math.ceil(count * -math.log(error) / math.log(2) ** 2 / 64))


def filter_cascade(listed: DataFrame, others: DataFrame) -> list[BloomLevel]:
    """Levels that tell the ``key`` rows of ``listed`` from those of ``others``; both distinct and landed."""
    levels: list[BloomLevel] = []
    count = listed.count()
    while count:
        levels.append(BloomLevel(listed, count, LATER_ERROR if levels else FIRST_ERROR, len(levels)))
        listed, others = land(others.where(levels[-1].holds(F.col("key"))), "cascade_mistaken"), listed
        count = listed.count()
    return levels


def is_listed(key: Column, levels: list[BloomLevel]) -> Column:
    """Exact for every key the levels were built over: the first level that doesn't know it decides."""
    out = F.lit(len(levels) % 2 == 1)
    for n in range(len(levels) - 1, -1, -1):
        out = F.when(~levels[n].holds(key), F.lit(n % 2 == 1)).otherwise(out)
    return out


def mark_listed(rows: DataFrame, listed_keys: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``rows`` (key and more) with ``listed``: whether ``listed_keys`` has the key. Null keys are not listed."""
    universe = land(rows.select("key").where(F.col("key").isNotNull()).distinct(), "filter_universe")
    inside = land(universe.join(listed_keys.select("key").distinct(), "key", "left_semi"), "filter_listed")
    outside = land(universe.join(inside, "key", "left_anti"), "filter_others")
    shards = math.ceil(filter_words(inside.count(), FIRST_ERROR) / most_words)
    shard = F.pmod(F.xxhash64(F.lit("shard"), "key"), F.lit(shards))
    parts = []
    for n in range(shards):
        part = lambda df: df if shards == 1 else df.where(shard == n)
        levels = filter_cascade(part(inside), part(outside))
        parts.append(part(rows).withColumn("listed", F.coalesce(is_listed(F.col("key"), levels), F.lit(False)) & F.col("key").isNotNull()))
    return reduce(DataFrame.unionAll, parts)


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict and whether the host is ``listed``.

    A fitting rule decides; where none fits, listed hosts are blocked and others allowed.
    ``listed_hosts`` has one column, ``host``.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = mark_listed(split.withColumn("key", F.col("host")), listed_hosts.select(F.col("host").alias("key"))).withColumn(
        "fits", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("fits.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "listed")
