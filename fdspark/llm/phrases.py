"""Phrases whose words occur together more often than apart, mined shard by shard (SON partitioning).

A phrase that reaches the support in the whole corpus reaches its share of it in at least one of the
shards. So each shard is mined completely at the lowered support, the phrases that any shard
finds frequent are united, and only these are counted by their words in all
texts. A shard's phrases are spread over hash ranges, so a shard may be of any size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fdspark.llm import blocks as B
from fdspark.llm.tables import stored

BREAK = b"A"  # stands between pieces; no word is equal to it, since words are lower-cased
PREPARED = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else c for c in range(256)).lower()


def piece_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with a break wherever punctuation or a line end parts them."""
    return text.translate(PREPARED).replace(b"\n", b" " + BREAK + b" ").split()


def language_blocks(docs: DataFrame, most_bytes: int = 4 << 20) -> DataFrame:
    """Texts of one language, joined by line ends to blocks of about `most_bytes`: block, lang, text and n_words.

    A null language is `und`.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
            text = b"\n".join(texts)
            words = piece_words(text)
            return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([text], pa.binary()), pa.array([len(words) - words.count(BREAK)])], ["lang", "text", "n_words"])

        open_blocks: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                open_blocks[lang].append(text.as_py() or b"")
                sizes[lang] += len(open_blocks[lang][-1]) + 1
                if sizes[lang] > most_bytes or sum(sizes.values()) > 8 * most_bytes:
                    fullest = max(sizes, key=sizes.get)
                    sizes.pop(fullest)
                    yield block(fullest, open_blocks.pop(fullest))
        for lang, texts in open_blocks.items():
            yield block(lang, texts)

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    made = rows.mapInArrow(joined, "lang string, text binary, n_words long")
    return stored(made.withColumn("block", F.monotonically_increasing_id()), "language_blocks")


def phrase_places(words: list[bytes], lang: str, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every length up to `longest`: the places where phrases start, and their hashes."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    hashes = B.word_hashes(words) ^ seed
    breaks = np.concatenate([[0], np.cumsum(hashes == (B.word_hashes([BREAK]) ^ seed))])
    for length in range(1, longest + 1):
        starts = np.flatnonzero(breaks[length:] == breaks[: max(0, len(breaks) - length)])
        yield length, starts, B.run_hashes(hashes, length)[starts]


def frequent_phrases(texts: DataFrame, support: int, longest: int, shards: int) -> DataFrame:
    """Phrases of up to `longest` words that occur at least `support` times in their language: lang, phrase and n.

    `texts` comes from `language_blocks`. Counts are exact and include overlapping occurrences.
    """
    least = math.ceil(support / shards)
    parts = B.parts_for(longest * (texts.agg(F.sum("n_words")).first()[0] or 0))

    def local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.rows_of(batches):
            hashes = np.concatenate([h for _, _, h in phrase_places(piece_words(row["text"]), row["lang"], longest)])
            phrases, counts = np.unique(hashes, return_counts=True)
            yield B.dealt(row["block"], B.part_of(phrases, parts), {"keys": phrases.astype(np.uint32), "counts": counts.astype(np.uint32)})

    def frequent_in_a_shard(table: pa.Table) -> pa.Table:
        keys, rows = B.unpacked(table["keys"], np.uint32)
        counts, _ = B.unpacked(table["counts"], np.uint32)
        shard = (table["block"].to_numpy() % shards)[rows]
        phrases, places = np.unique(keys, return_inverse=True)
        frequent = np.zeros(len(phrases), bool)
        for s in range(shards):
            inside = shard == s
            frequent |= np.bincount(places[inside], counts[inside], len(phrases)) >= least
        return B.answers(table, keys, rows, frequent[places])

    def candidate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.rows_of(batches):
            words, candidates = piece_words(row["text"]), B.found_keys(row["found"])
            for length, starts, hashes in phrase_places(words, row["lang"], longest):
                found = B.among(B.ranged_keys(hashes, parts), candidates)
                _, first, counts = np.unique(hashes[found], return_index=True, return_counts=True)
                phrases = [b" ".join(words[at : at + length]) for at in starts[found][first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(phrases), pa.string()), pa.array(phrases, pa.binary()), pa.array(counts)], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(local_counts, "part int, block long, keys binary, counts binary")
    candidates = stored(counted.groupBy("part").applyInArrow(frequent_in_a_shard, B.ANSWERS), "phrase_candidates")
    exact = B.with_answers(texts, candidates).mapInArrow(candidate_counts, "lang string, phrase binary, n long")
    total = exact.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)
    return total.select("lang", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, most: int = 2000, shards: int = 10, inside_percent: int = 80) -> DataFrame:
    """The phrases of each language that are most often found whole when one of their two parts is.

    Texts are lower-cased (A to Z), cut into pieces at `.,;:!?` and line ends, and into words at spaces and tabs.
    Phrases of 2 to `longest` words with at least `support` occurrences inside pieces are candidates. A phrase with a
    occurrences is cut in two at its weakest place: the one with the lowest 2,000,000 * a / (l + r), where l and r are its
    parts' occurrences; the earliest of equal ones. A phrase is left out if a longer candidate that holds it has at least
    `inside_percent` hundredths of its occurrences. Returns the first `most` of each language by score, then a
    (both descending), then phrase: lang, rank, phrase, a, l, r, n (all words of the language) and score.
    A null text is empty; repeated rows count as often as they occur.
    """
    texts = language_blocks(docs)
    counts = stored(frequent_phrases(texts, support, longest, shards).withColumn("words", F.split("phrase", " ")), "frequent_phrases")
    candidates = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def joined(words: Column) -> Column:
        return F.array_join(words, " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"), joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest")
    )
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(2000000 as decimal(20, 0)) * a) div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: joined(F.slice("words", at, n)))))
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {int(inside_percent)} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = texts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
