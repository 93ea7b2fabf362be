"""Near-duplicate groups against comparing every pair of shingle sets."""

import random

from fdspark.llm.components import components
from fdspark.llm.near_duplicates import near_duplicates


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = runs
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([40, 120, 400]))
        for copy in range(10):
            text = list(base)
            for _ in range(copy * len(base) // 150):  # copies drift away from the first
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One two"), (1004, "one TWO"), (1005, "two one"), (1006, rows[0][1]), (1007, "É two x"), (1008, "é two x")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n_shingles int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == brute_force(rows, 3, 85)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (None, None), (5, "a b c d e f"), (5, "a b c d e f"), (4, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in got) == [
        (-1, -1, True), (-1, -1, True), (4, 4, True), (5, 4, False), (5, 4, False),
    ]


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id * 7 % 1009 a", "(id + 1) * 7 % 1009 b")
    got = components(links).collect()
    assert len(got) == 201 and {r["component"] for r in got} == {0}
