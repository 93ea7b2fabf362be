"""Score texts with a log-bilinear language model, trained by noise-contrastive estimation.

The model predicts the class of a word from the classes of the two words before it. The most frequent words
are classes of their own; all others share classes by their last letters, and inside such a class a word has the share that its
count in the training texts gives it. Counts of all words are exact, however many there are.

All that the model can learn from a text is how often each class follows each pair of classes. These runs of three are counted over
every training text. Each pass then sums the loss and its slopes over the counts in Spark tasks, and the driver moves the model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fdspark.llm.tables import held_out, stored

END = b"\n"  # the token after each text; no word is a line break
PUNCTUATION = b".,;:!?*$%&#\"'()"


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A to Z in lower case, then the end token."""
    return [*(text or "").encode().lower().split(), END]


def ending(word: bytes, endings: int) -> int:
    """The class of a rare word: a hash of its last two letters or bytes."""
    return xxhash.xxh3_64_intdigest(word.rstrip(PUNCTUATION)[-2:]) % endings


def word_counts(docs: DataFrame, endings: int, most_words: int = 200_000) -> DataFrame:
    """word (a 64-bit hash), ending and n, the count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in counted], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array([ending(w, endings) for w in counted], pa.int32()), pa.array(list(counted.values()), pa.int64())], ["word", "ending", "n"]
            )

        counted: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counted.update(tokens(text.as_py()))
                if len(counted) > most_words:
                    yield rows()
                    counted.clear()
        yield rows()

    partial = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return partial.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class WordClasses(dict):
    """The class of each word; up to `most_words` of them are remembered."""

    def __init__(self, place: dict[int, int], frequent: int, endings: int, most_words: int = 200_000):
        super().__init__()
        self.place = {h % 2**64: at for h, at in place.items()}  # as unsigned hashes
        self.frequent, self.endings, self.most_words = frequent, endings, most_words
        self.by_end: dict[bytes, int] = {}

    def __missing__(self, word: bytes) -> int:
        found = self.place.get(xxhash.xxh3_64_intdigest(word))
        if found is None:
            end = word.rstrip(PUNCTUATION)[-2:]
            found = self.by_end.get(end)
            if found is None:
                found = self.by_end[end] = self.frequent + ending(word, self.endings)
        if len(self) < self.most_words:
            self[word] = found
        return found


def classes_before(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each word of texts that follow each other; a text's end also stands before its first word."""
    first = np.cumsum(lengths) - lengths
    end = classes[first + lengths - 1]
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[first], two[first] = end, end
    two[first[lengths > 1] + 1] = end[lengths > 1]
    return one, two


def run_codes(classes: np.ndarray, lengths: np.ndarray, n_classes: int) -> np.ndarray:
    """One number for each word's class and the two before it."""
    one, two = classes_before(classes, lengths)
    return (one * n_classes + two) * n_classes + classes


def count_runs(docs: DataFrame, place: dict[int, int], frequent: int, endings: int, most_codes: int = 4_000_000) -> DataFrame:
    """context (the two classes before), target (the class) and n, the count over all texts."""
    n_classes = frequent + endings

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate([*held, np.zeros(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes // n_classes, pa.int32()), pa.array(codes % n_classes, pa.int32()), pa.array(n)], ["context", "target", "n"])

        class_of, held, size = WordClasses(place, frequent, endings), [], 0
        for batch in batches:
            for text in batch.column(0):
                words = tokens(text.as_py())
                classes = np.fromiter(map(class_of.__getitem__, words), np.int64, len(words))
                held.append(run_codes(classes, np.array([len(words)]), n_classes))
                size += len(words)
                if size > most_codes:
                    yield rows()
                    held, size = [], 0
        yield rows()

    partial = docs.select("text").mapInArrow(count, "context int, target int, n long")
    return partial.groupBy("context", "target").agg(F.sum("n").alias("n")).repartition("context").sortWithinPartitions("context", "target")


def lowest(at: np.ndarray, measure: Callable[[np.ndarray], tuple[float, np.ndarray]], most_steps: int, memory: int = 10) -> np.ndarray:
    """Walk to a low point of a function by limited-memory BFGS; `measure` gives its value and its slopes."""
    value, slope = measure(at)
    moves: list[tuple[np.ndarray, np.ndarray]] = []  # the last steps and how the slopes changed
    for _ in range(most_steps):
        way, pulls = -slope, []
        for step, change in reversed(moves):
            pulls.append(step @ way / (step @ change))
            way = way - pulls[-1] * change
        way = way * (moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(np.linalg.norm(slope), 1e-9))
        for (step, change), pull in zip(moves, reversed(pulls)):
            way = way + (pull - change @ way / (step @ change)) * step
        length = 1.0
        while True:
            new_value, new_slope = measure(at + length * way)
            if new_value <= value + 1e-4 * length * (slope @ way):
                break
            length /= 4
            if length < 1e-4:
                return at
        step, change = length * way, new_slope - slope
        at, value, slope = at + step, new_value, new_slope
        if step @ change > 1e-12:
            moves = [*moves, (step, change)][-memory:]
    return at


@dataclass
class LogBilinearModel:
    """Vectors of classes as context and as prediction, weights of the two places of the context, and biases."""

    context: np.ndarray
    output: np.ndarray
    places: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, classes: int) -> LogBilinearModel:
        """A model from all its numbers in a row."""
        size = (len(values) - classes) // (2 * classes + 2)
        context, output, places, bias = np.split(values, np.cumsum([classes * size, classes * size, 2 * size]))
        return cls(context.reshape(classes, size), output.reshape(classes, size), places.reshape(2, size), bias)

    @classmethod
    def fit(cls, texts: list[np.ndarray], classes: int) -> LogBilinearModel:
        """Learn from texts given as class numbers; the last class of a text is the end, which also stands before its first word."""
        codes = run_codes(np.concatenate(texts), np.array([len(t) for t in texts]), classes) if texts else np.zeros(0, np.int64)
        runs, n = np.unique(codes, return_counts=True)
        return cls.learn(np.bincount(codes % classes, minlength=classes), lambda model, noise: model.slopes(runs // classes, runs % classes, n, noise))

    @classmethod
    def learn(
        cls, counts: np.ndarray, sums: Callable[[LogBilinearModel, np.ndarray], np.ndarray], size: int = 24, noise: int = 64, steps: int = 40, prior: float = 1e-6, seed: int = 1
    ) -> LogBilinearModel:
        """Learn from the counts of the classes and a function that adds up `slopes` over all runs, with `noise` words for each word."""
        rng, classes, total = np.random.default_rng(seed), len(counts), counts.sum()
        share = (counts + 0.1) / (counts + 0.1).sum()
        start = np.concatenate([rng.normal(0, 0.1, 2 * classes * size), np.ones(2 * size), np.log(share)])
        if not total:
            return cls.of(start, classes)
        rare = np.sqrt(share)  # steps are longer for rare classes, whose slopes are small
        scale = np.concatenate([np.repeat([rare, rare], size), np.ones(2 * size), rare]) ** -1.0
        penalty = prior * (np.arange(len(start)) < 2 * classes * size)

        def measure(values: np.ndarray) -> tuple[float, np.ndarray]:
            values = values * scale
            found = sums(cls.of(values, classes), noise * share) / total
            return found[0] + (penalty * values**2).sum() / 2, (found[1:] + penalty * values) * scale

        return cls.of(lowest(start / scale, measure, steps) * scale, classes)

    def slopes(self, context: np.ndarray, target: np.ndarray, n: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """The contrastive loss of counted runs and its slopes by all numbers of the model. `noise` is how many noise words of each class a word is told from."""
        classes = len(self.bias)
        pairs, row = np.unique(context, return_inverse=True)
        seen = np.zeros((len(pairs), classes), np.float32)
        seen[row, target] = n
        weight = seen + seen.sum(axis=1)[:, None] * noise.astype(np.float32)
        a, b = pairs // classes, pairs % classes
        before = self.context[a] * self.places[0] + self.context[b] * self.places[1]
        output = self.output.astype(np.float32)
        odds = np.minimum(before.astype(np.float32) @ output.T + (self.bias - np.log(noise)).astype(np.float32), 50)
        grown = np.exp(odds)
        loss = (weight * np.log1p(grown) - seen * odds).sum(dtype=float)
        push = weight * (grown / (1 + grown)) - seen
        pull = (push @ output).astype(float)
        vectors = np.zeros_like(self.context)
        np.add.at(vectors, a, pull * self.places[0])
        np.add.at(vectors, b, pull * self.places[1])
        places = [(pull * self.context[a]).sum(0), (pull * self.context[b]).sum(0)]
        return np.concatenate([[loss], vectors.ravel(), (push.T @ before.astype(np.float32)).ravel(), *places, push.sum(0, dtype=float)])

    def normalisers(self) -> np.ndarray:
        """The log of the sum over all classes, for every pair of classes before a word, by one matrix product for each class."""
        out = np.empty((len(self.bias),) * 2, np.float32)
        for a, vector in enumerate(self.context * self.places[0]):
            scores = (vector + self.context * self.places[1]) @ self.output.T + self.bias
            top = scores.max(axis=1)
            out[a] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return out

    def log_probabilities(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        before = self.context[one] * self.places[0] + self.context[two] * self.places[1]
        return np.einsum("ij,ij->i", before, self.output[target]) + self.bias[target] - normalisers[one, two]


def learn_from_runs(runs: DataFrame, classes: int) -> LogBilinearModel:
    """Learn from the table of `count_runs`; only sums of the model's size reach the driver."""
    counts = np.zeros(classes)
    for r in runs.groupBy("target").agg(F.sum("n").alias("n")).collect():  # a row per class
        counts[r["target"]] = r["n"]

    def sums(model: LogBilinearModel, noise: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (model.slopes(*(c.to_numpy() for c in batch.columns), noise) for batch in batches if batch.num_rows)
            total = sum(parts, np.zeros(1))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

        found = (np.frombuffer(r["sums"]) for r in runs.mapInArrow(add_up, "sums binary").collect())
        return sum(found, np.zeros(1))

    return LogBilinearModel.learn(counts, sums)


def score_texts(docs: DataFrame, frequent: int = 300, endings: int = 128, remembered: int = 200_000) -> DataFrame:
    """Score every whole text, after learning from the documents that aren't held out.

    Counts and model cover every training text as a whole. Returns one row per document: doc_id, held_out, n_tokens, n_known (tokens that the training texts have), train_tokens, base_score
    (log10 probability by smoothed word counts) and score (by the model). A null text is one end token.
    """
    part = held_out(F.col("doc_id"), 5, 1)
    training = docs.where(~part)
    counts = stored(word_counts(training, endings), "word_counts")
    total, distinct = (v or 0 for v in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    top = counts.orderBy(F.desc("n"), "word").limit(remembered).toPandas()  # bounded by `remembered`
    own_class = set(top["word"][:frequent].tolist())
    rest = counts.join(F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in own_class], "word long")), "word", "left_anti")
    sizes = {r["ending"]: (r["n"], r["words"]) for r in rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    inside = np.array([np.log10((n + 0.5 * (words + 1))) for n, words in (sizes.get(e, (0, 0)) for e in range(endings))])

    place = {w: i for i, w in enumerate(top["word"][:frequent].tolist())}
    top = top.sort_values("word")
    known, logs = top["word"].to_numpy(), np.log10(top["n"].to_numpy() + 0.5)
    of_known = np.array([place.get(w, frequent + e) for w, e in zip(top["word"].tolist(), top["ending"].tolist())], dtype=np.int64)

    def classify(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of words, their places among the remembered words (or -1), and their classes."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
        at = np.searchsorted(known, hashes)
        at[at == len(known)] = 0
        found = known[at] == hashes if len(known) else np.zeros(len(words), bool)
        at = np.where(found, at, -1)
        classes = np.where(found, of_known[at], 0) if len(known) else np.zeros(len(words), np.int64)
        for i in np.flatnonzero(~found).tolist():
            classes[i] = frequent + ending(words[i], endings)
        return hashes, at, classes

    runs = stored(count_runs(training, place, frequent, endings), "class_runs")
    model = learn_from_runs(runs, frequent + endings)
    normalisers = model.normalisers()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                ids, texts = (c.slice(start, 200) for c in batch.columns)
                split = [tokens(t.as_py()) for t in texts]
                lengths = np.array([len(s) for s in split])
                hashes, at, classes = classify([w for s in split for w in s])
                first = np.cumsum(lengths) - lengths
                one, two = classes_before(classes, lengths)
                natural = model.log_probabilities(one, two, classes, normalisers) / np.log(10)
                rare = classes >= frequent
                natural[rare] -= inside[classes[rare] - frequent]
                common = np.where(at >= 0, logs[at], 0.0) if len(logs) else np.zeros(len(at))
                unknown = np.flatnonzero(at < 0)
                ends = np.searchsorted(unknown, np.append(first, len(at)))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(lengths), pa.array(np.add.reduceat((at >= 0).astype(np.int64), first)), pa.array(np.add.reduceat(common, first)),
                        pa.array(np.add.reduceat(natural + np.where(rare, common, 0.0), first)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[unknown])),
                    ],
                    ["doc_id", "n_tokens", "n_known", "counted", "modelled", "rare"],
                )

    schema = "doc_id long, n_tokens long, n_known long, counted double, modelled double, rare array<long>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "scored_texts")  # fixes the row numbers
    looked_up = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known"))
    )
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 1).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("counted") + rare_logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("modelled") + rare_logs).alias("score"),
    )
