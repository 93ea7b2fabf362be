"""Pack tokenized documents into training sequences of fixed capacity, with little padding.

The plan is made from the histogram of piece lengths, which has at most `capacity`
entries however large the corpus is. Large lengths are rounded up within groups of
equal cardinality (linear grouping), which leaves few sizes; a linear program picks
the configurations of these sizes that need the fewest sequences; real lengths then
take the places of the rounded ones, and best fit puts the rest into the gaps.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fdspark.llm.tables import numbered, stored

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, encoded when first asked for.

    For byte-level tokenizers that lower-case, drop white space, never merge across it
    and never merge letters with punctuation. At most `remembered` words are kept, and as
    many parts of words; others are encoded anew each time.
    """

    PUNCTUATION = ".,;:!?*$%&#"

    def __init__(self, path: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if part.isascii() and part.isalpha():  # one run of letters, which the model alone can encode
                tokens = [t.id for t in self.tokenizer.model.tokenize(part)]
            else:
                tokens = self.tokenizer.encode(part, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
            if len(self.parts) < self.remembered:
                self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.PUNCTUATION)
        if letters.isascii() and letters.isalpha():
            ids = self._part(letters.lower()) + self._part(word[len(letters) :])
        else:
            ids = self._part(word)
        if len(self) < self.remembered:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that what it remembers serves all of the worker's tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, texts_at_once: int = 500) -> DataFrame:
    """Token ids of every document, followed by `end_id`, cut into pieces of at most `capacity`.

    Only documents longer than the capacity are cut. A null text counts as empty,
    and its only token is `end_id`.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(at, texts_at_once)
                encoded = [encode(t or "") for t in part.column(1).to_pylist()]
                rows = [
                    (doc_id, start // capacity, start, (ids + end)[4 * start : 4 * (start + capacity)])
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoded)
                    for start in range(0, len(ids) // 4 + 1, capacity)
                ]
                doc_ids, numbers, starts, cut = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(numbers, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(c) // 4 for c in cut], pa.int64()),
                        pa.array(cut, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def _linear_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Split lengths, largest first, into groups of about equal cardinality; entries are [length, count]."""
    total, out, room = sum(counts.values()), [[]], 0
    size = max(1, -(-total // groups))
    room = size
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            take = min(left, room)
            out[-1].append([length, take])
            left -= take
            room -= take
            if not room:
                out.append([])
                room = size
    return [g for g in out if g]


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations of at most three sizes, and how often to use each: the linear program's
    optimum, rounded down. Every size is over a quarter of the capacity."""
    n = len(sizes)
    upto = itertools.chain.from_iterable(itertools.combinations_with_replacement(range(n), r) for r in (1, 2, 3))
    members = np.array([c + (n,) * (3 - len(c)) for c in upto if sum(sizes[i] for i in c) <= capacity])
    inverse, chosen = np.eye(n), [(i, n, n) for i in range(n)]  # of the basis, whose columns are the chosen configurations
    for _ in range(60 * n):  # every basis on the way is a valid answer
        used = (inverse * demand).sum(axis=1)
        prices = np.append(inverse.sum(axis=0), 0.0)
        values = prices[members].sum(axis=1)
        best = int(values.argmax())
        if values[best] <= 1 + 1e-9:
            break
        column = np.bincount(members[best], minlength=n + 1)[:n].astype(float)
        change = (inverse * column).sum(axis=1)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        row = inverse[leaving] / change[leaving]
        inverse -= change[:, None] * row
        inverse[leaving] = row
        chosen[leaving] = tuple(members[best])
    left, counts = demand.astype(np.int64), []
    for config, use in zip(chosen, (inverse * demand).sum(axis=1)):
        needed = np.bincount([i for i in config if i < n], minlength=n)
        times = max(0, min(int(use + 1e-6), int((left[needed > 0] // needed[needed > 0]).min())))
        left -= times * needed
        counts.append(times)
    return [(tuple(int(i) for i in c if i < n), times) for c, times in zip(chosen, counts) if times]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 100) -> list[tuple[tuple[int, ...], int]]:
    """What to put into sequences: tuples of piece lengths with the number of sequences filled so.

    `counts` gives the number of pieces of each length. All of them are placed. The
    cost depends on the number of different lengths, not on the number of pieces.
    """
    counts = {length: n for length, n in counts.items() if n}
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rest = {length: n for length, n in counts.items() if 4 * length <= capacity}
    large = {length: n for length, n in counts.items() if 4 * length > capacity}
    mask = 0

    def put(lengths: tuple[int, ...], n: int) -> None:
        nonlocal mask
        if n:
            room = capacity - sum(lengths)
            open_bins[room].append((lengths, n))
            mask |= 1 << room

    if large:
        grouped = _linear_groups(large, groups)
        sizes = np.array([g[0][0] for g in grouped])
        demand = np.array([sum(n for _, n in g) for g in grouped], dtype=float)
        for config, n in _configurations(sizes, demand, capacity):
            while n:
                runs = [grouped[i][-1] if k % 2 else grouped[i][0] for k, i in enumerate(config)]
                shared = max(sum(r is other for other in runs) for r in runs)
                take = min(n, *(r[1] for r in runs)) if shared == 1 else min(n, min(r[1] for r in runs) // shared)
                if not take:  # the last pieces of a run that several places share
                    runs, take = [], 1
                    for i in config:
                        run = grouped[i][0]
                        run[1] -= 1
                        runs.append(run[0])
                        if not run[1]:
                            grouped[i].pop(0)
                    put(tuple(runs), 1)
                else:
                    put(tuple(r[0] for r in runs), take)
                    for r in runs:
                        r[1] -= take
                    for i in set(config):
                        grouped[i] = [r for r in grouped[i] if r[1]]
                n -= take
        for group in grouped:
            for length, n in group:
                rest[length] = rest.get(length, 0) + n

    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            fitting = mask >> length
            if not fitting:
                put((), -(-left // (capacity // length)))
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            lengths, n = open_bins[room].pop()
            if not open_bins[room]:
                mask &= ~(1 << room)
            each = min(left, room // length)
            filled = min(n, left // each)
            put(lengths, n - filled)
            put(lengths + (length,) * each, filled)
            left -= filled * each
    return [b for bins in open_bins.values() for b in bins if b[0]]


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of the document before
    it), length, ids (little-endian unsigned 32-bit integers), sequence_id and offset (the place in the sequence).
    Repeated rows are packed as often as they occur; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity), "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = defaultdict(lambda: ([], [], []))
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            ranks, sequences, offsets = places[length]
            ranks.append(taken[length])
            sequences.append(sequence)
            offsets.append(offset)
            taken[length] += n
            offset += length
        sequence += n
    plan = docs.sparkSession.createDataFrame(
        [(length, *columns) for length, columns in places.items()],
        "length long, ranks array<long>, sequences array<long>, offsets array<long>",
    )
    ranked = numbered(pieces, "length", ["doc_id", "piece"], "rank", sum(counts.values()))
    run = F.size(F.filter("ranks", lambda first: first <= F.col("rank"))) - 1
    return (
        ranked.join(F.broadcast(plan), "length")  # a row per length, so never more than `capacity`
        .withColumn("run", run)
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids",
            (F.get("sequences", F.col("run")) + F.col("rank") - F.get("ranks", F.col("run"))).alias("sequence_id"),
            F.get("offsets", F.col("run")).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences: sequence_id, length and ids, joined in the order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_digests(packed: DataFrame) -> DataFrame:
    """The placement of every piece with a checksum in place of its ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
