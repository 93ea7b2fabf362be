"""Ranked search for the documents that share weighty terms with each query item.

The terms of all items are dealt to a few owners (pipelined term partitioning). A bundle for every
item and slice of documents travels from owner to owner. Each owner adds its terms'
contributions to the bundle's accumulators, which hold only documents met so far, and the
best documents are chosen after the last one. All scores are integers, so the order of owners does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fdspark.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERMS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()  # everything else in ASCII parts terms
BUNDLES = "slice long, item int, docs binary, scores binary"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text: runs of ASCII letters, digits and all characters beyond ASCII, with A to Z lower-cased."""
    parted = F.regexp_replace(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.array_distinct(F.split(parted, " ")), "")


def document_terms(docs: DataFrame, wanted: set[str], slice_rows: int = 4096) -> DataFrame:
    """Where the wanted terms occur, by slices of documents, in one row per slice and term.

    Columns slice, term and postings: 32-bit integers, first the numbers of the documents in the slice, then the term's
    occurrences in each, then each document's terms. The row without a term holds the slice's
    doc_ids (ascending), and n_docs and n_terms, which count all of its documents with terms.
    """
    vocabulary = sorted(wanted)
    numbers = {term.encode(): i for i, term in enumerate(vocabulary)}

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows).sort_by("doc_id")
                lengths, found = np.zeros(part.num_rows, np.int64), []
                for i, text in enumerate(part.column(1)):
                    words = (text.as_py() or b"").translate(TERMS).split()
                    lengths[i] = len(words)
                    found.append(np.array([numbers[w] for w in words if w in numbers], np.int64))
                owners = np.repeat(np.arange(len(found)), [len(f) for f in found])
                keys, counts = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]) * slice_rows + owners, return_counts=True)
                terms, documents = keys // slice_rows, keys % slice_rows
                starts = np.flatnonzero(np.diff(terms, prepend=-1))
                table = np.stack([documents, counts, lengths[documents]]).astype(np.int32)
                packed = [table[:, a:b].tobytes() for a, b in zip(starts, np.append(starts, len(keys))[1:])]
                n = len(packed)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n + 1, (task << 32) + made)),
                        pa.array([None] + [vocabulary[t] for t in terms[starts].tolist()], pa.string()),
                        pa.array([part.column(0).to_numpy().tobytes()] + packed, pa.binary()),
                        pa.array([int((lengths > 0).sum())] + [0] * n),
                        pa.array([int(lengths.sum())] + [0] * n),
                    ],
                    ["slice", "term", "postings", "n_docs", "n_terms"],
                )
                made += 1

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(postings, "slice long, term string, postings binary, n_docs long, n_terms long")


def contributions(postings: bytes, weight: int, n_docs: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a posting list and what the term adds to the score of each."""
    documents, occurrences, lengths = np.frombuffer(postings, np.int32).reshape(3, -1).astype(np.int64)
    scale = 10 + 90 * lengths * n_docs // n_terms
    return documents, weight * (1_000_000_000 * occurrences // (1000 * occurrences + 8 * scale))


def add_terms(bundles: DataFrame, owned: DataFrame, n_docs: int, n_terms: int, slice_rows: int) -> DataFrame:
    """One stage of the pipeline: every bundle takes up the contributions of the terms that this owner has.

    `owned` has of_slice, weight, postings and items, the numbers of the items that ask for the term.
    """

    def added(left: pa.Table, right: pa.Table) -> pa.Table:
        asked: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for row in right.select(["weight", "postings", "items"]).to_pylist():
            contribution = contributions(row["postings"], row["weight"], n_docs, n_terms)
            for item in row["items"]:
                asked.setdefault(item, []).append(contribution)
        documents, scores = [], []
        for item, docs, known in zip(*(left[c].to_pylist() for c in ("item", "docs", "scores"))):
            if item in asked:
                sums = np.zeros(slice_rows, np.int64)
                sums[np.frombuffer(docs, np.int32)] = np.frombuffer(known, np.int64)
                for at, more in asked[item]:
                    sums[at] += more
                met = np.flatnonzero(sums)
                docs, known = met.astype(np.int32).tobytes(), sums[met].tobytes()
            documents.append(docs)
            scores.append(known)
        return pa.table([left["slice"], left["item"], pa.array(documents, pa.binary()), pa.array(scores, pa.binary())], ["slice", "item", "docs", "scores"])

    return bundles.groupBy("slice").cogroup(owned.groupBy("of_slice")).applyInArrow(added, BUNDLES)


def best_documents(bundles: DataFrame, doc_ids: DataFrame, most: int) -> DataFrame:
    """The highest-scoring documents of every bundle: item, doc_id and score; ties go to the smaller doc_id."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
            for item, docs, scores, ids in zip(*(batch.column(c).to_pylist() for c in ("item", "docs", "scores", "doc_ids"))):
                scores, ids = np.frombuffer(scores, np.int64), np.frombuffer(ids, np.int64)
                best = np.argsort(-scores, kind="stable")[:most]  # documents stand in the order of their ids
                best = best[scores[best] > 0]
                for column, values in zip(columns, (np.full(len(best), item), ids[np.frombuffer(docs, np.int32)[best]], scores[best])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["item", "doc_id", "score"])

    return bundles.join(doc_ids, "slice").select("item", "docs", "scores", "doc_ids").mapInArrow(chosen, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10, owners: int = 4, items_at_once: int = 500, slice_rows: int = 4096) -> DataFrame:
    """The `most` highest-scoring documents for each item: item_id, rank (from 1), doc_id and score.

    `items` has item_id and text. A term's weight falls with the number of documents that hold it, and its contribution
    rises with its occurrences in a document and falls with the document's length. Only scores above 0 count;
    equal scores are ranked by ascending doc_id. Items are taken in blocks of `items_at_once`, each with one pass over
    the documents, so that the terms looked for stay few. Rows that share an item_id are one item with the terms of all of them. Null
    texts have no terms, and documents without an id are left out. Repeated documents are ranked as often as they occur.
    """
    ids = items.select("item_id").distinct().withColumn("item", F.row_number().over(Window.orderBy("item_id")) - 1)
    names = stored(ids, "search_items")
    terms = items.select(F.col("item_id").alias("id"), F.explode(terms_of(F.col("text"))).alias("term")).distinct()
    asked = stored(terms.join(names, F.col("id").eqNullSafe(F.col("item_id"))).select("item", "term"), "search_terms")
    n_items = names.count()
    best = None
    for first in range(0, max(n_items, 1), items_at_once):
        last = min(first + items_at_once, max(n_items, 1)) - 1
        more = _search_block(docs, asked.where(F.col("item").between(first, last)), (first, last), most, owners, slice_rows)
        best = more if best is None else best.union(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).join(names, "item").select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, asked: DataFrame, items: tuple[int, int], most: int, owners: int, slice_rows: int) -> DataFrame:
    """The best documents of every slice for the items numbered `items[0]` to `items[1]`."""
    wanted = {r["term"] for r in asked.select("term").distinct().collect()}
    postings = stored(document_terms(docs, wanted, slice_rows), "postings")
    slices = postings.where("term is null")
    n_docs, n_terms = (n or 0 for n in slices.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    frequency = postings.where("term is not null").groupBy("term").agg(F.sum(F.octet_length("postings") / 12).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight")
    terms = stored(asked.groupBy("term").agg(F.collect_list("item").alias("items")).join(frequency, "term").select("term", "items", weight), "search_weights")
    nothing = F.lit(b"")
    bundles = slices.select("slice", F.explode(F.sequence(F.lit(items[0]), F.lit(items[1]))).alias("item"), nothing.alias("docs"), nothing.alias("scores"))
    for owner in range(owners):
        owned = postings.join(terms.where(F.pmod(F.xxhash64("term"), F.lit(owners)) == owner), "term")
        bundles = add_terms(bundles, owned.select(F.col("slice").alias("of_slice"), "weight", "postings", "items"), n_docs, n_terms, slice_rows)
    return best_documents(bundles, slices.select("slice", F.col("postings").alias("doc_ids")), most)
