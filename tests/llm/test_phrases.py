"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from fdspark.llm.phrases import collocations

SCHEMA = "rank int, lang string, text string"


def expected(rows: list[tuple], support: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        ranked = []
        for phrase, a in chosen.items():
            if any(100 * b >= 80 * a for longer, b in chosen.items() if len(longer) > len(phrase) and phrase in {longer[i : i + len(phrase)] for i in range(len(longer))}):
                continue
            score, _, left, right = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def test_matches_plain_counting(spark):
    rng = random.Random(5)
    words = ["The", "of", "É", "new", "york", "city", "a b", "x", "ß", " "]
    rows = [(1, "en", None), (1, None, ""), (2, None, "one two. " * 40), (3, "en", "New York City! " * 60), (3, "fr", " , ")]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "]) for _ in range(rng.randrange(60)))
        rows.append((i, rng.choice(["en", "en", "fr", "de"]), text))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for support, most in ((30, 2000), (7, 40)):
        assert sorted(map(tuple, collocations(docs, support, most=most).collect())) == expected(rows, support, most)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
