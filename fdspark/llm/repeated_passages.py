"""Removal of passages that occurred earlier in the corpus, found through fixed blocks as anchors.

Every document is cut into non-overlapping reference blocks of half a window's length. Any copy of a
window holds one of the blocks of the earlier text, at some offset, so every rolling run of that
length is looked up among the blocks. Around the hits, whole windows are compared by
their hashes; overlapping repeated windows make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fdspark.llm import blocks as B
from fdspark.llm.tables import stored


def document_blocks(docs: DataFrame, most_bytes: int = 1 << 20) -> DataFrame:
    """Documents in the order of their ids, joined to blocks of about `most_bytes`: block, doc_ids, texts and n_words.

    Blocks are numbered in that order. A longer document has a block of its own.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, words = [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary())), pa.array([words], pa.int64())],
                ["doc_ids", "texts", "n_words"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if ids and size + len(text) > most_bytes:
                    yield block()
                    ids, texts, size, words = [], [], 0, 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text) + 50
                words += len(text.split())
        if ids:
            yield block()

    order = ["doc_id", "text_hash"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    made = ranged.mapInArrow(joined, "doc_ids array<long>, texts array<binary>, n_words long")
    return stored(made.withColumn("block", F.monotonically_increasing_id()), "document_blocks")


class Block:
    """The words of a block's documents, and the hashes of their runs."""

    def __init__(self, row: dict):
        self.number, self.doc_ids = row["block"], row["doc_ids"]
        self.documents = [text.split() for text in row["texts"]]
        self.lengths = np.array([len(words) for words in self.documents], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.hashes = B.word_hashes([word for words in self.documents for word in words])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The places where a run of `length` words of one document starts, and the hash at every place."""
        hashes = B.run_hashes(self.hashes, length)
        left = np.repeat(self.ends, self.lengths)[: len(hashes)] - np.arange(len(hashes))
        return np.flatnonzero(left >= length), hashes

    def windows(self, anchor: int, hits: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of the windows of two anchors' length that hold one of the anchors in `hits`, and all windows' hashes."""
        starts, hashes = self.runs(2 * anchor)
        anchors = B.run_hashes(self.hashes, anchor)
        known = np.concatenate([[0], np.cumsum(B.among(B.ranged_keys(anchors, parts), hits))])
        return starts[known[starts + anchor + 1] > known[starts]], hashes


def earlier_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that is covered by a window of `window` words which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one. Windows are
    judged on the input. Returns one row per document: doc_id, n_words, n_removed and kept_text (the
    kept words, UTF-8, joined by one space). Words are separated by ASCII white space; a null text has none. Documents without an
    id come first; rows that share an id follow each other in a fixed order. `window` must be even.
    Windows are equal if their hashes of 64 bits are, and so is the part that owns them.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    anchor = window // 2
    texts = document_blocks(docs)
    parts = B.parts_for(texts.agg(F.sum("n_words")).first()[0] or 0)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.rows_of(batches):
            block = Block(row)
            starts, hashes = block.runs(anchor)
            offsets = starts - np.repeat(block.ends - block.lengths, block.lengths)[starts]
            runs, places, counts = np.unique(hashes[starts], return_inverse=True, return_counts=True)
            state = (counts > 1).astype(np.uint8) * np.uint8(2)
            state[places[offsets % anchor == 0]] |= np.uint8(1)
            yield B.dealt(block.number, B.part_of(runs, parts), {"keys": runs.astype(np.uint32), "state": state})

    def shared_anchors(table: pa.Table) -> pa.Table:
        """Runs that are a reference block somewhere and occur a second time."""
        keys, rows = B.unpacked(table["keys"], np.uint32)
        state, _ = B.unpacked(table["state"], np.uint8)
        runs, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_block = np.bincount(places[state & 1 > 0], minlength=len(runs)) > 0
        again = np.bincount(places[state > 1], minlength=len(runs)) + counts > 1
        return B.answers(table, keys, rows, (is_block & again)[places])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.rows_of(batches):
            block = Block(row)
            starts, hashes = block.windows(anchor, B.found_keys(row["found"]), parts)
            found, first = np.unique(hashes[starts], return_index=True)
            halves = B.run_hashes(block.hashes, anchor)
            owners = B.part_of(B.mixed(halves[starts[first]], halves[starts[first] + anchor], 1), parts)
            order = np.argsort(owners, kind="stable")
            yield B.dealt(block.number, owners[order], {"keys": found[order]})

    def later_windows(table: pa.Table) -> pa.Table:
        """Every window but for the one in the first block that has it."""
        table = table.sort_by("block")
        keys, rows = B.unpacked(table["keys"], np.uint64)
        later = np.ones(len(keys), bool)
        later[np.unique(keys, return_index=True)[1]] = False
        return B.answers(table, keys, rows, later)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in B.rows_of(batches):
            block = Block(row)
            starts, hashes = block.runs(window)
            repeated = np.ones(len(starts), bool)
            repeated[np.unique(hashes[starts], return_index=True)[1]] = False
            sent = [np.frombuffer(f["keys"], np.uint64) for f in row["found"] or []]
            repeated |= B.among(hashes[starts], np.concatenate(sent) if sent else np.zeros(0, np.uint64))
            edges = np.zeros(len(block.hashes) + 1, np.int64)
            edges[starts[repeated]] += 1
            edges[starts[repeated] + window] -= 1
            keep = np.cumsum(edges)[:-1] == 0
            left = np.diff(np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], block.ends])])
            texts = [
                b" ".join(words if n == len(words) else compress(words, keep[end - len(words) : end]))
                for words, n, end in zip(block.documents, left.tolist(), block.ends.tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids, pa.int64()), pa.array(block.lengths), pa.array(block.lengths - left), pa.array(texts, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    probed = texts.mapInArrow(probes, "part int, block long, keys binary, state binary")
    anchors = stored(probed.groupBy("part").applyInArrow(shared_anchors, B.ANSWERS), "shared_anchors")
    compared = B.with_answers(texts, anchors).mapInArrow(windows, "part int, block long, keys binary")
    later = stored(compared.groupBy("part").applyInArrow(later_windows, B.ANSWERS), "later_windows")
    return B.with_answers(texts, later).mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept_text binary")


def kept_digests(found: DataFrame) -> DataFrame:
    """The counts of every document with a checksum in place of its kept text."""
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
