"""Packing: every token comes back, and few sequences are used."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from fdspark.llm.packing import WordEncoder, default_tokenizer, pack, packed_digests, plan_sequences, sequences

ODD_TEXTS = [
    None, "", " ", "\n\n", "É é é ́x", "DON'T we'll <|endoftext|>x 12 3ab4", "a\x1cb\x85c d　e", "ΑΣ Σ. İx... 한국 가", "end.,;:!?*$%&# .x. ,", "The the THE the. the,",
]


def test_word_encoder_equals_the_tokenizer():
    tokenizer, texts = Tokenizer.from_file(default_tokenizer()), [t or "" for t in ODD_TEXTS]
    for remembered in (0, 3, 1000):
        encoder = WordEncoder(default_tokenizer(), remembered)
        for _ in range(2):
            got = [np.frombuffer(ids, "<u4").tolist() for ids in map(encoder.encode, texts)]
            assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_round_trip(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choices(["alpha", "beta.", "gamma", "Delta"], k=rng.choice([1, 5, 20, 40, 63, 64, 200]))) for _ in range(150)]
    texts += [texts[-1]] * 60
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int")
    packed = pack(docs, default_tokenizer(), 64).cache()
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        expected.update((i // 2, s // 64, s, tuple(ids[s : s + 64])) for s in range(0, len(ids), 64))
    assert expected == Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows)

    by_sequence = itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"])
    count = 0
    for _, members in by_sequence:
        at = 0
        for r in members:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
        count += 1
    tokens = sum(r["length"] for r in rows)
    assert count <= 1.1 * tokens / 64 + 1
    assert {r["ids_crc32"] for r in packed_digests(packed).collect()} == {zlib.crc32(r["ids"]) for r in rows}
    assert sequences(packed).selectExpr("sum(length)", "count(*)", "sum(octet_length(ids))").first() == (tokens, count, 4 * tokens)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_plan_places_every_length():
    rng = random.Random(9)
    for _ in range(60):
        capacity = rng.choice([4, 64, 2048])
        counts = {rng.randint(1, capacity): rng.choice([1, 3, 500]) for _ in range(rng.choice([1, 4, 90]))}
        placed = Counter()
        for lengths, n in plan_sequences(counts, capacity):
            assert sum(lengths) <= capacity and n > 0
            for length in lengths:
                placed[length] += n
        assert placed == counts
