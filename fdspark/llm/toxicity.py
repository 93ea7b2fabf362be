"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Two states follow the words of a text: harmless and toxic. A word's letters speak for a
state, and neighbouring states for each other. Only documents are labelled, so words
get their training labels from them: words of toxic documents that clean documents hardly have.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fdspark.llm.tables import held_out

BUCKETS = 1 << 18
RESULT = "struct<score:double,spans:array<struct<start:int,end:int>>>"


def word_features(word: str) -> list[int]:
    """Hashed features of a word without the punctuation around it: the whole word and its first 4, 5 and 6 letters."""
    word = word.strip(".,;:!?*$%&#\"'()[]<>|-")
    return [xxhash.xxh3_64_intdigest(f"{n}:{word[:n]}") % BUCKETS for n in (99, 4, 5, 6)]


def chain_odds(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many texts at once, as odds of the toxic state.

    `scores` holds the words' log-odds, text after text; `moves[i, j]` is the weight of state j after
    state i. Their product gives the odds of each word's marginal. Texts are taken
    side by side, longest first, so a step serves all texts that are long enough.
    """
    weight = np.exp(np.clip(scores, -30, 30))
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    steps = np.arange(int(lengths.max(initial=0)))
    active = np.searchsorted(-lengths[order], -steps, side="left")
    (m00, m01), (m10, m11) = moves
    for t, n in zip(steps.tolist(), active.tolist()):
        at = starts[:n] + t
        if t:
            odds = odds[:n]
            odds = weight[at] * (m01 + m11 * odds) / (m00 + m10 * odds)
        else:
            odds = weight[at] * m01 / m00
        forward[at] = odds
    odds = np.ones(0)
    for t, n in zip(steps[:0:-1].tolist(), active[:0:-1].tolist()):
        at = starts[:n] + t
        odds = np.concatenate([odds, np.ones(n - len(odds))]) * weight[at]
        odds = (m10 + m11 * odds) / (m00 + m01 * odds)
        backward[at - 1] = odds
    return forward, backward


def expected_moves(scores: np.ndarray, forward: np.ndarray, backward: np.ndarray, pairs: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often each state is expected to follow each state, over the words at `pairs`; taken in blocks to bound memory."""
    expected = np.zeros(4)
    for at in range(0, len(pairs), 100_000):
        part = pairs[at : at + 100_000]
        before, after = forward[part - 1], np.exp(np.clip(scores[part], -30, 30)) * backward[part]
        joint = np.stack([np.ones(len(part)), after, before, before * after]) * moves.reshape(4, 1)
        expected += (joint / joint.sum(axis=0)).sum(axis=1)
    return expected.reshape(2, 2)


@dataclass
class ToxicTagger:
    """Weights of hashed word features, of moves between states, and of the document score."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    bias: float = -10.0
    moves: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    slope: float = 1.0
    offset: float = -1.0

    def marginals(self, texts: list[str | None], scores: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        """The probability of the toxic state for every word of every text, and the texts' word counts. `scores` are this tagger's WordScores."""
        found = []
        for text in texts:
            words = (text or "").lower().split()
            found.append(np.fromiter(map(scores.__getitem__, words), np.float64, len(words)))
        lengths = np.array([len(x) for x in found], dtype=np.int64)
        forward, backward = chain_odds(np.concatenate([*found, np.zeros(0)]), lengths, self.moves)
        odds = forward * backward
        return odds / (1 + odds), lengths

    def document_scores(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """0 to 1, from the expected number of toxic words."""
        totals = np.concatenate([[0.0], np.cumsum(marginals)])
        ends = np.cumsum(lengths)
        expected = np.maximum(totals[ends] - totals[ends - lengths], 0)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(expected + 1e-3) + self.offset, -30, 30)))


class WordScores(dict):
    """Log-odds of words under a tagger, worked out when first asked for. At most `remembered` words are kept."""

    def __init__(self, model: ToxicTagger, remembered: int = 200_000):
        super().__init__()
        self.model, self.remembered = model, remembered

    def __missing__(self, word: str) -> float:
        score = self.model.bias + float(self.model.features[word_features(word)].sum())
        if len(self) < self.remembered:
            self[word] = score
        return score


def fit_tagger(texts: Iterable[str], toxic: Iterable[int], toxic_share: float | None = None, rounds: int = 30, least_ratio: float = 20.0, least_share: float = 0.02) -> ToxicTagger:
    """Learn from documents with a label each. With only one label in the sample, nothing is found toxic.

    A feature marks words as toxic if at least `least_share` of the toxic documents, and more than four, have it, and `least_ratio` times the clean documents' share.
    `toxic_share` is the share of toxic documents where the scores will be used; by default that of the sample.
    """
    labels = np.array(list(toxic), dtype=float)
    model = ToxicTagger()
    if not 0 < labels.sum() < len(labels):
        return model
    index: dict[str, int] = {}
    words = [np.array([index.setdefault(w, len(index)) for w in text.lower().split()], dtype=np.int32) for text in texts]
    features = np.fromiter(chain.from_iterable(map(word_features, index)), np.int32).reshape(-1, 4)
    lengths = np.array([len(w) for w in words])
    flat = np.concatenate(words)

    counts = np.ones((2, BUCKETS)) / 2  # documents of either label that have a feature
    for text, label in zip(words, labels.astype(int)):
        counts[label][np.unique(features[text])] += 1
    share = counts / (np.array([[len(labels) - labels.sum()], [labels.sum()]]) + 1)
    telling = (share[1] > least_ratio * share[0]) & (counts[1] > max(5, least_share * labels.sum()))
    tagged = telling[features].any(axis=1)[flat] & (np.repeat(labels, lengths) > 0)

    target = tagged.astype(float)
    inside = np.ones(len(flat), bool)
    inside[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    pairs = np.flatnonzero(inside)  # words with a word before them in their text
    wanted = np.bincount((2 * target[pairs - 1] + target[pairs]).astype(int), minlength=4).reshape(2, 2)
    log_moves, squares, move_squares = np.log((wanted + 1) / (wanted.sum(1, keepdims=True) + 2)), np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    weights, bias = np.zeros(BUCKETS), 0.0
    for _ in range(rounds):
        model.moves = np.exp(log_moves)
        scores = (bias + weights[features].sum(axis=1))[flat]
        forward, backward = chain_odds(scores, lengths, model.moves)
        odds = forward * backward
        missing = target - odds / (1 + odds)
        by_word = np.bincount(flat, missing, len(index))
        slope = sum(np.bincount(column, by_word, BUCKETS) for column in features.T) - 0.02 * weights
        squares += slope**2
        weights += 0.7 * slope / np.sqrt(squares)
        change = wanted - expected_moves(scores, forward, backward, pairs, model.moves)
        move_squares += change**2
        log_moves += 0.1 * change / np.sqrt(move_squares)
    model.features, model.bias, model.moves = weights.astype(np.float32), bias, np.exp(log_moves)

    marginals = odds / (1 + odds)
    totals = np.concatenate([[0.0], np.cumsum(marginals)])
    ends = np.cumsum(lengths)
    known = np.log(np.maximum(totals[ends] - totals[ends - lengths], 0) + 1e-3)
    share = labels.mean()
    expected_share = toxic_share or share
    importance = np.where(labels > 0, expected_share / share, (1 - expected_share) / (1 - share))
    for _ in range(2000):  # logistic regression on one number
        error = labels - 1 / (1 + np.exp(-(model.slope * known + model.offset)))
        model.slope += 0.3 * float((importance * error * known).mean())
        model.offset += 0.3 * float((importance * error).mean())
    return model


def train_tagger(docs: DataFrame, labels: DataFrame, most: int = 2000, longest: int = 20_000) -> ToxicTagger:
    """Fit the tagger on up to `most` documents of either label, of up to `longest` characters each.

    `labels` has doc_id and toxic (0 or 1). The sample is drawn by a hash of the id;
    these two bounds hold for fitting only.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic").distinct()
    drawn = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for v in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]))  # 2 * most ids
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest).join(sample, "doc_id").orderBy("doc_id", "text").toPandas()
    return fit_tagger(rows["text"], rows["toxic"], known.agg(F.avg("toxic")).first()[0])


def toxicity(text: Column, model: ToxicTagger, texts_at_once: int = 200) -> Column:
    """A struct of the text's score and the offsets of its toxic words, in characters, end exclusive.

    A null or empty text is scored as one without toxic words. A task holds the words of `texts_at_once` texts at a time.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    known: list[WordScores] = []

    def scored(texts: list[str | None]) -> pa.Array:
        marginals, lengths = model.marginals(texts, known[0])
        ends = np.cumsum(lengths)
        toxic = np.flatnonzero(marginals > 0.5)
        owners = np.searchsorted(ends, toxic, side="right")
        spans: list[list[dict[str, int]]] = [[] for _ in texts]
        for i in np.unique(owners).tolist():
            places = [m.span() for m in re.finditer(r"\S+", texts[i])]
            spans[i] = [{"start": places[k][0], "end": places[k][1]} for k in (toxic[owners == i] - ends[i] + lengths[i]).tolist()]
        return pa.StructArray.from_arrays([pa.array(model.document_scores(marginals, lengths)), pa.array(spans, spans_type)], ["score", "spans"])

    @F.arrow_udf(RESULT)
    def score(column: pa.Array) -> pa.Array:
        if not known:
            known.append(WordScores(model))
        return pa.concat_arrays([scored(column.slice(at, texts_at_once).to_pylist()) for at in range(0, max(len(column), 1), texts_at_once)])

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text, after learning from the labelled documents that aren't held out.

    Returns doc_id, held_out, score, predicted (1 from a score of 0.5) and spans.
    """
    model = train_tagger(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )
