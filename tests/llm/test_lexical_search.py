"""Lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fdspark.llm.lexical_search import search

SCHEMA = "text string, rank int, doc_id long"


def expected(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]

    counts = [(doc_id, Counter(terms(text))) for text, _, doc_id in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        ranked = []
        for doc_id, c in counts:
            score = 0
            for t in set(terms(text)) & set(c):
                m = 10 + 90 * c.total() * n_docs // n_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                ranked.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def test_matches_scoring_every_document(spark):
    rng = random.Random(1)
    words = [f"{rng.choice(['The', 'é', 'x', '7'])}{int(rng.paretovariate(0.6)) % 200}" for _ in range(400)]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", "\x1f"]) for _ in range(n))

    docs = [(text(rng.randrange(80)), 1, 3 * i) for i in range(300)] + [(None, 0, 1), ("", 0, 2), ("same words", 0, 4), ("same words", 0, 5), (text(5000), 0, 7)]
    items = [(i, text(rng.randrange(1, 40))) for i in range(30)] + [(100, None), (101, "--"), (102, "nowhere"), (103, "SAME same")]
    rng.shuffle(docs)
    table, asked = spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items, 10)
    assert sorted(map(tuple, search(table, asked).collect())) == want
    assert sorted(map(tuple, search(table, asked, items_at_once=9, owners=2, slice_rows=16).collect())) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert search(docs, items).collect() == []
    assert search(spark.createDataFrame([("a", 1, 1)], SCHEMA), items).collect() == []
    assert search(docs, spark.createDataFrame([(1, "a")], items.schema)).collect() == []
