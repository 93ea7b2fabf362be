"""Rendezvous sharding: stable, weighted, and numbered without gaps."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from fdspark.llm.sharding import rendezvous_shard, shard_documents


def test_a_new_shard_only_takes_rows(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('é', int(id % 5)) text", "'x' shard")
    rows = shard_documents(docs, 7).collect()
    grown = {r["doc_id"]: r["shard"] for r in shard_documents(docs, 8).collect()}
    assert len(rows) == 3000
    for r in rows:
        text = ("é" * (r["doc_id"] % 5)).encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 16, zlib.crc32(text), "key")
        assert r["grown_shard"] == grown[r["doc_id"]] and r["grown_shard"] in (r["shard"], 7)
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
        assert 300 < n < 560


def test_weights_set_the_shares(spark):
    shares = spark.range(8000).groupBy(rendezvous_shard(F.col("id"), [1, 1, 2]).alias("s")).count().collect()
    assert {r["s"]: round(r["count"] / 2000) for r in shares} == {0: 1, 1: 1, 2: 2}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert shard_documents(spark.createDataFrame([], schema), 4).count() == 0
    rows = shard_documents(spark.createDataFrame([(None, None), (None, "a"), (1, ""), (1, "")], schema), 4).collect()
    assert sorted(r["size"] for r in rows) == [16, 16, 16, 17]
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
