"""Allow and block rules for URLs, held in Bloom filter cascades.

A cascade (Larisch et al., "CRLite", 2017) answers membership exactly for a
known universe of keys. Its first Bloom filter holds the listed keys; the
second holds the universe's other keys that the first wrongly accepts; the
third the listed keys that the second accepts; and so on until no key is left
over. A key is listed when the first filter that rejects it has an odd number,
counted from 0. The universe here is every key that a URL of the corpus can raise, so
judging a URL needs a few bit tests and no join.

Everything is DataFrame expressions; filters are literals of the plan.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_KEYS = 500_000
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]


@dataclass(frozen=True)
class BloomLevel:
    """One filter: its bits, lowest first in each byte, and how many bits a key sets."""

    bits: bytes
    probes: int
    seed: int


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rule keys that would fit a URL, longest first: each domain suffix with each path prefix.

    ``path_lengths`` are the lengths of the rules' paths; no other prefix can be a rule's.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                        lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(
        (-F.length(s) - F.length(p)).alias("order"), (-F.length(s)).alias("host_order"), F.concat(s, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def _bits(key: Column, seed: int, probes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(size)) for i in range(probes)]


def _build_level(keys: DataFrame, count: int, seed: int, false_rate: float) -> BloomLevel:
    bits_per_key = -math.log(false_rate) / math.log(2) ** 2
    words, probes = max(1, math.ceil(count * bits_per_key / 64)), max(1, round(bits_per_key * math.log(2)))
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), seed, probes, words * 64))).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    out = [0] * words
    for row in bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(one).alias("w")).collect():
        out[row["word"]] = row["w"]
    return BloomLevel(struct.pack(f"<{words}q", *out), probes, seed)


def _accepts(level: BloomLevel, key: Column) -> Column:
    test = F.lit(True)
    for bit in _bits(key, level.seed, level.probes, len(level.bits) * 8):
        byte = F.substring(F.lit(level.bits), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
        test = test & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit % 8).cast("int")) == 1)
    return test


def build_cascade(listed: DataFrame, universe: DataFrame, seed: int = 1, false_rate: float = 0.01) -> list[BloomLevel]:
    """Filters that tell the ``listed`` keys from all others of ``universe`` without error (both: column key).

    Null keys take no part and repeated keys count once. Without listed keys
    there are no filters, and no key is listed.
    """
    include = listed.select("key").where(F.col("key").isNotNull()).distinct()
    others, levels = universe.select("key").where(F.col("key").isNotNull()), []
    shared_dir(universe.sparkSession)
    while (count := include.count()) > 0:
        levels.append(_build_level(include, count, seed * 32 + len(levels), false_rate))
        passed = others.where(_accepts(levels[-1], F.col("key"))).distinct()
        if len(levels) == 1:
            passed = passed.join(include, "key", "left_anti")
        include, others = passed.checkpoint(), include
    return levels


def is_listed(levels: list[BloomLevel], key: Column) -> Column:
    """Whether a key of the universe is listed: the first filter that rejects it has an odd number."""
    out = F.lit(len(levels) % 2 == 1)
    for number, level in reversed(list(enumerate(levels))):
        out = F.when(_accepts(level, key), out).otherwise(F.lit(number % 2 == 1))
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, max_keys: int = MAX_KEYS) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's; of those that fit, the longest wins, then the longer host. A
    URL that no rule fits is not listed: its rule is null and its verdict
    allow. Of equal rules that disagree, block wins; rules with a null are
    left out. Repeated pages are judged row by row. More than ``max_keys``
    rules do not fit into literals of the plan; they are joined instead.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = [r["n"] for r in rules.select("n").distinct().orderBy("n").collect()]  # URL paths have bounded lengths
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    blocked = rules.where("verdict = 'block'").select("key").distinct()
    if rules.count() > max_keys:
        verdicts = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))
        named = urls.select("*", F.monotonically_increasing_id().alias("row"), keys.alias("keys")).checkpoint()
        best = (named.select("row", F.posexplode("keys").alias("pos", "key")).join(verdicts, "key")
                .groupBy("row").agg(F.min(F.struct("pos", "key", "verdict")).alias("b")))
        return named.join(best, "row", "left").select("page_id", "host", "path", F.col("b.key").alias("rule"),
                                                      F.coalesce("b.verdict", F.lit("allow")).alias("verdict"))
    levels = build_cascade(rules, urls.select(F.explode(keys).alias("key")))
    block_levels = build_cascade(blocked, rules, seed=2)
    found = urls.withColumn("rule", F.get(F.filter(keys, lambda k: is_listed(levels, k)), 0))
    verdict = F.when(F.col("rule").isNotNull() & is_listed(block_levels, F.col("rule")), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
