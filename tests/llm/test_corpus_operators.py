"""Search, language model, toxicity, mixing, URL filter and fingerprints against plain Python, on small invented rows."""

import math
import random
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from fdspark.llm import fingerprints, language_model, mixing, nearest, toxicity, url_filter
from fdspark.llm.tables import held_out


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).tolist()
    vectors[40:140] = [vectors[0]] * 100  # many ties
    rows = [*enumerate(vectors), (1000, None), (1020, [1, None, 1, 1, 1, 1])]
    got = nearest.top_products(spark.createDataFrame(rows, "vec_id long, vector array<int>"), k=5, pivots=4, block_rows=60).collect()
    expected = []
    for q in range(0, 300, 20):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == expected
    assert nearest.top_products(spark.createDataFrame([], "vec_id long, vector array<int>")).count() == 0


def test_language_model_counts_are_exact(spark):
    rng = random.Random(4)
    texts = [None, "", *(" ".join(rng.choices(["the", "cat", "Sat", "on", "rare" + str(i)], k=12)) for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {r[0] for r in docs.where(held_out(F.col("doc_id"), 5, 1)).select("doc_id").collect()}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in language_model.tokens(t))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for remembered in (6, 1000):
        for r in language_model.score_texts(docs, frequent=4, endings=8, remembered=remembered).collect():
            words = language_model.tokens(texts[r["doc_id"]])
            assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
            assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / total) for w in words))
            assert r["score"] < 0


def test_word_order_is_learned_from_long_texts(spark):
    unseen = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)  # an id that is held out
    rows = [(None, "one two three four " * 1500), (unseen, "one two three four " * 5), (unseen, "four three two one " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    same, reverse = sorted((r["score"] for r in language_model.score_texts(docs, frequent=6, endings=4).where("held_out").collect()), reverse=True)
    assert same > reverse / 3


def test_model_probabilities_sum_to_one():
    model = language_model.LogBilinearModel.fit([np.array([1, 2, 3, 0] * 30)], 4)
    sums = model.normalisers()
    one, two = np.full(4, 2), np.full(4, 1)
    chances = np.exp(model.log_probabilities(one, two, np.arange(4), sums))
    assert math.isclose(chances.sum(), 1, rel_tol=1e-5) and chances.argmax() == 3


def test_chain_marginals_match_enumeration():
    scores, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.9, 0.1], [0.4, 0.6]])
    weights = {}
    for n in range(8):
        states = [n >> 2 & 1, n >> 1 & 1, n & 1]
        chance, before = 1.0, 0
        for s, x in zip(states, scores):
            chance, before = chance * moves[before, s] * math.exp(s * x), s
        weights[tuple(states)] = chance
    forward, backward = toxicity.chain_odds(scores, np.array([3, 0, 1]), moves)
    odds = forward * backward
    for t in range(3):
        toxic = sum(w for s, w in weights.items() if s[t])
        assert math.isclose(odds[t] / (1 + odds[t]), toxic / sum(weights.values()))


def test_toxic_words_are_found(spark):
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(plain, k=15) + ["rotten"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    wrong = [r for r in scored if r["predicted"] != int(r["doc_id"] % 3 == 0 and r["doc_id"] < 900)]
    assert len(scored) == 302 and not wrong
    spans = next(r for r in scored if r["doc_id"] == 3)["spans"]
    assert [rows[3][1][s["start"] : s["end"]] for s in spans] == ["rotten"]


def test_rates_meet_the_targets(spark):
    rows = [(i, "the cat and the dog of the house " * 5 if i % 4 else "la casa de la sierra que la vio " * 5) for i in range(80)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "en" if i % 4 else "es") for i in range(20)], "doc_id long, domain string")
    mixed = mixing.mix(docs, labelled, {"en": 0.5, "es": 0.5})
    total = docs.selectExpr("sum(regexp_count(coalesce(text, ''), '[^ ]+'))").first()[0]
    sums = mixed.selectExpr("sum(rate * tokens * posterior[0])", "sum(rate * tokens * posterior[1])").first()
    assert all(abs(s - total / 2) < 0.01 * total for s in sums)
    assert mixing.mixed_documents(docs, mixed).columns == docs.columns


def test_mixing_keeps_a_language_above_its_share(spark, tmp_path):
    german, english = "der Hund und die Katze der Stadt und das Haus ", "the cat and the dog of the house "
    rows = [(i, (german if i % 4 else english) * 5, "de" if i % 4 else "en") for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, "* $ % * $ % " * 9, "en"), (81, "* $ % * $ % " * 9, "en")], "doc_id long, text string, lang string")
    docs.selectExpr("doc_id", "int(doc_id < 80) quality").write.parquet(str(tmp_path / "labels.parquet"))
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in mixed.select("doc_id").distinct().collect()} >= set(range(80))


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "http://a.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"), "https://b.net/de": ("b.net", "/de", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://x.org/fr/a#b": ("x.org", "/fr/a", "org/fr/", "allow"), "http://best-casino.org/en/": ("best-casino.org", "/en/", None, "block"),
        "http://c.net": ("c.net", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == dict(enumerate(urls.values()))


def test_cascade_is_exact(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.Cascade.build(keys)
    assert len(cascade.filters) > 1 and keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_few_rules_misjudge_few_of_many_keys(spark):
    keys = spark.range(300_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 100_000 == 0).alias("listed"))
    cascade = url_filter.Cascade.build(keys, most_keys=60)
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_fingerprints_tell_equality_and_edits(spark):
    text = "One here. Two there.\nThree more.\n\nFour now. Five."
    rows = [(1, text, text, None), (2, text, text.replace("Three", "3"), "Other text."), (3, None, "", "x")]
    got = {r["doc_id"]: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect()}
    assert got[1]["near_edited"] == 1 and got[3]["near_edited"] == 1 and got[1]["fingerprint"] == got[2]["fingerprint"]
    assert 0.7 < got[2]["near_edited"] < 1 and got[2]["near_next"] == 0
    frame = spark.createDataFrame([(got[2]["fingerprint"], got[2]["edited_fingerprint"])], "a string, b string")
    assert frame.select(fingerprints.changed_paragraphs(F.col("a"), F.col("b"))).first()[0] == [1]
