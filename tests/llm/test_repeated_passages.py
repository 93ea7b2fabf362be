"""Earlier passages against a plain search over all windows."""

from __future__ import annotations

import hashlib
import random

from fdspark.llm.repeated_passages import earlier_passages, kept_digests

SCHEMA = "text string, doc_id long, found string"


def expected(rows: list[tuple[str | None, int, str]], window: int) -> list[tuple]:
    seen: set[tuple[bytes, ...]] = set()
    out = []
    for text, doc_id, _ in sorted(rows, key=lambda r: r[1]):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def test_matches_a_plain_search(spark):
    rng = random.Random(3)
    passages = [" ".join(f"w{rng.randrange(30)}" for _ in range(rng.randrange(5, 60))) for _ in range(12)]
    rows: list[tuple[str | None, int, str]] = [(None, 900, ""), ("", 901, ""), (" \t\n", 902, ""), ("é ß " * 50, 903, "")]
    for doc_id in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else f"u{rng.random()} " * rng.randrange(1, 4) for _ in range(rng.randrange(1, 8))]
        rows.append((rng.choice([" ", "\n", "\t "]).join(parts), doc_id * 7, "x"))
    rows.append((passages[0] + " tail " + " ".join(["again"] * 3000), 5000, ""))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for window in (20, 6):
        got = sorted(map(tuple, kept_digests(earlier_passages(docs, window)).collect()))
        assert got == expected(rows, window)


def test_odd_tables(spark):
    assert earlier_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(25)))
    twice = spark.createDataFrame([(text, 1, ""), (text, 1, ""), (text, None, "")], SCHEMA)
    got = sorted(((r["doc_id"], r["n_removed"]) for r in earlier_passages(twice).collect()), key=str)
    assert got == [(1, 25), (1, 25), (None, 0)]
