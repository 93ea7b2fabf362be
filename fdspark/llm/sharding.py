"""Weighted rendezvous hashing: spread records over shards so that few move when a shard is added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fdspark.llm.tables import numbered


def shard_scores(key: Column, weights: Sequence[float]) -> Column:
    """An array with the record's score for every shard, as structs that compare by score.

    Each shard draws a uniform number u from a hash of the key and the shard's own
    number, and scores -weight / ln(u). The highest score wins with a probability in
    proportion to the weight. A shard's score depends on no other shard.
    """

    def score(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-weight / F.log(uniform)).alias("score"), (-shard).alias("minus_shard"))

    return F.transform(F.array(*[F.lit(float(w)) for w in weights]), score)


def winner(scores: Column) -> Column:
    """The shard with the highest score; the lower number wins a tie."""
    return (-F.array_max(scores)["minus_shard"]).cast("int")


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key. Records without a key share one shard."""
    return winner(shard_scores(key, weights))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of `shards` equally weighted shards by its doc_id.

    Returns one row per document: doc_id, size (UTF-8 bytes plus 16 of overhead),
    text_crc32, law (always `key`: the id and the shard count decide), shard, slot (a
    gapless position in the shard) and grown_shard (the shard with one shard more). A null text counts
    as empty. Other columns are ignored. Texts are read once and never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scores = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_scores(F.col("doc_id"), [1.0] * (shards + 1)).alias("scores"),
    )
    placed = scores.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        winner(F.slice("scores", 1, shards)).alias("shard"),
        winner(F.col("scores")).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id"], "slot", docs.count()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
