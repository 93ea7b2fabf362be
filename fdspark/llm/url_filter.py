"""Judge URLs by lists of sites, held in cascades of Bloom filters.

The first filter of a cascade encodes the listed keys. The second encodes the keys of the corpus that
the first takes for listed by mistake, the third the listed keys that the second takes for mistakes, and so on until
no key is misjudged. As every key of the corpus took part, membership is exact, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fdspark.llm.tables import stored

HASHES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in host names of sites that are not worth crawling: gambling, drug sales, adult content.
UNWANTED_WORDS = ("adult", "bet", "bets", "casino", "pills", "poker", "porn", "viagra")


@dataclass(frozen=True)
class BloomFilter:
    """64-bit words of a bit set; `level` makes the hashes of a cascade's filters differ."""

    words: tuple[int, ...]
    level: int

    @staticmethod
    def _bits(key: Column, level: int, size: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * size)) for i in range(HASHES)]

    @classmethod
    def build(cls, keys: DataFrame, level: int, most_keys: int, others: int = 0) -> BloomFilter:
        """Encode the column `key`. The filter has at least 8 bits a key, and enough to take about as many of `others` keys for
        encoded by mistake as it encodes. It goes through Spark's driver, so more than `most_keys` keys are refused."""
        n = keys.count()
        if n > most_keys:
            raise ValueError(f"{n} keys are more than the {most_keys} that a filter may hold")
        bits = HASHES * n * (others / max(n, 1)) ** (1 / HASHES)  # a share of n / others passes all hashes
        size = 1 << max(n // 8, int(bits / 64)).bit_length()
        bit = F.explode(F.array(*cls._bits(F.col("key"), level, size)))
        rows = (
            keys.select(bit.alias("bit"))
            .groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .collect()
        )
        words = {r["word"]: r["bits"] for r in rows}
        return cls(tuple(words.get(i, 0) for i in range(size)), level)

    def might_contain(self, key: Column) -> Column:
        words = F.lit(np.array(self.words, dtype=np.int64))
        bits = self._bits(key, self.level, len(self.words))
        return reduce(and_, [F.getbit(F.get(words, F.floor(b / 64).cast("int")), (b % 64).cast("int")) == 1 for b in bits])


@dataclass(frozen=True)
class Cascade:
    """Exact membership for all keys that took part in building it."""

    filters: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, universe: DataFrame, most_keys: int = 1_000_000) -> Cascade:
        """`universe` has every key once, in `key`, and whether it is `listed`."""
        inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
        filters: list[BloomFilter] = []
        while not inside.isEmpty():
            filters.append(BloomFilter.build(inside, len(filters), most_keys, outside.count()))
            mistaken = outside.where(filters[-1].might_contain(F.col("key")))
            inside, outside = stored(mistaken, "url_filter"), inside
        return cls(tuple(filters))

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(range(len(self.filters))):
            deeper = found if level + 1 < len(self.filters) else F.lit(level % 2 == 0)
            found = F.when(self.filters[level].might_contain(key), deeper).otherwise(F.lit(level % 2 == 1))
        return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path. Both are empty without a `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All keys under which a site list can name this URL: the host or a parent domain of up to `labels` labels, followed by
    the path's leading folders, of which there are up to `folders` and the last ends with a slash."""
    names, parts = F.split(host, r"\."), F.split(path, "/", -1)
    count = F.least(F.size(names), F.lit(labels))
    domains = F.transform(F.sequence(F.lit(1), count), lambda n: F.array_join(F.slice(names, -n, n), "."))
    depth = F.least(F.size(parts) - 1, F.lit(folders))
    prefixes = F.when(depth > 0, F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    prefixes = F.coalesce(prefixes, F.array().cast("array<string>"))
    return F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))


def judge_urls(pages: DataFrame, blocked: Sequence[str], allowed: Sequence[str], unwanted: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Judge every page by its url.

    `blocked` and `allowed` name domains with a path, such as `example.net/en/`, that end with a slash. A rule fits
    its host and all subdomains if the url's path starts with the rule's; the longest fitting rule wins. Other urls are blocked if
    their host is on the list of the corpus's hosts that have one of the `unwanted` words in their name. Returns page_id, host, path, rule (null if none fits)
    and verdict, `allow` or `block`. A url that is null or has no `://` has an empty host and path and is allowed.
    """
    rules = [*blocked, *allowed]
    labels = max(r.split("/")[0].count(".") + 1 for r in rules)
    folders = max(r.count("/") for r in rules)
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", site_keys(F.col("host"), F.col("path"), labels, folders))

    keys = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url_keys")
    hosts = stored(urls.select(F.col("host").alias("key")).distinct(), "url_hosts")
    ruled = Cascade.build(keys.withColumn("listed", F.col("key").isin(rules)))
    blocking = Cascade.build(keys.withColumn("listed", F.col("key").isin(list(blocked))))
    unwanted_host = F.arrays_overlap(F.split("key", "[.-]"), F.array(*[F.lit(w) for w in unwanted]))
    sites = Cascade.build(hosts.withColumn("listed", unwanted_host))

    fitting = F.filter("keys", lambda k: ruled.contains(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    judged = keyed.withColumn("rule", longest)
    block = F.when(F.col("rule").isNotNull(), blocking.contains(F.col("rule"))).otherwise(sites.contains(F.col("host")))
    return judged.select("page_id", "host", "path", "rule", F.when(block, F.lit("block")).otherwise(F.lit("allow")).alias("verdict"))
