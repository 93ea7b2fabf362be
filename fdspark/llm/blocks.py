"""Exchange of hashes between blocks of texts and hash ranges.

Some questions about a corpus ask which runs of words occur elsewhere. Blocks of texts, small
enough for one task, send the hashes of their runs, packed and without repeats, to the part that
owns each range of hashes. A part sees every block that holds a run, answers with the hashes
that matter, and the block finds their places again. A run that
occurs everywhere reaches its part once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = np.random.default_rng(11).integers(1 << 62, size=4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HALF = np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(first: np.ndarray, second: np.ndarray, way: int = 0) -> np.ndarray:
    """One hash for each pair; different ways give independent hashes."""
    out = first * FACTORS[way] + second
    out ^= out >> HALF
    out *= FACTORS[3 - way]
    out ^= out >> HALF
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` neighbours; the run at each place starts there."""
    if length == 1:
        return hashes
    n = max(0, len(hashes) - length + 1)
    half = run_hashes(hashes, length // 2)
    both = mixed(half[:n], half[length // 2 : length // 2 + n])
    return mixed(both, hashes[length - 1 : length - 1 + n]) if length % 2 else both


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that owns each hash; parts own neighbouring ranges of equal width."""
    return ((hashes >> HALF) * np.uint64(parts)) >> HALF


def parts_for(entries: int, entries_per_part: int = 3_000_000) -> int:
    """How many parts keep each one small, however large the corpus is."""
    return max(16, math.ceil(entries / entries_per_part))


def binaries(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between neighbouring edges, as one binary each."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def dealt(block: int, parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part that a block sends to: part, block, and the values in `columns`. `parts` is in ascending order."""
    starts = np.flatnonzero(np.diff(parts.astype(np.int64), prepend=-1))
    edges = np.append(starts, len(parts))
    owners = parts[starts].astype(np.int32)
    arrays = [pa.array(owners), pa.array(np.full(len(owners), block))] + [binaries(v, edges) for v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, ["part", "block", *columns])


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of binaries, and the number of the row that each came from."""
    rows = column.to_pylist()
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(rows), dtype), np.repeat(np.arange(len(rows)), sizes)


def answers(table: pa.Table, keys: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen keys of every row of a part, sent back to the rows' blocks: block, part and keys."""
    edges = np.concatenate([[0], np.cumsum(np.bincount(rows[chosen], minlength=table.num_rows))])
    sent = pa.table({"block": table["block"], "part": table["part"], "keys": binaries(keys[chosen], edges)})
    return sent.filter(pa.array(np.diff(edges) > 0))


ANSWERS = "block long, part int, keys binary"


def with_answers(blocks: DataFrame, sent: DataFrame) -> DataFrame:
    """Every block with what the parts sent to it, in a column named `found`."""
    found = sent.groupBy("block").agg(F.collect_list(F.struct("part", "keys")).alias("found"))
    return blocks.join(found, "block", "left")


def ranged_keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A hash's part and its lower half, which is all that a part is told of it."""
    return (part_of(hashes, parts) << HALF) | (hashes & np.uint64(0xFFFFFFFF))


def found_keys(found: list[dict] | None) -> np.ndarray:
    """The keys sent to a block by all parts, comparable with `ranged_keys`."""
    sent = [(np.uint64(f["part"]) << HALF) | np.frombuffer(f["keys"], np.uint32).astype(np.uint64) for f in found or []]
    return np.concatenate(sent) if sent else np.zeros(0, np.uint64)


def among(keys: np.ndarray, wanted: np.ndarray, slots: int = 1 << 22) -> np.ndarray:
    """Which of many keys are among the wanted ones. A table of their lowest bits rules most others out first."""
    last = np.uint64(slots - 1)
    table = np.zeros(slots, bool)
    table[wanted & last] = True
    found = table[keys & last]
    likely = np.flatnonzero(found)
    found[likely] = np.isin(keys[likely], wanted)
    return found


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, one at a time."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]
