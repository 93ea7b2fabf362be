"""Groups of near-duplicate documents by MinHash with tensored banding.

Two small collections of band hashes are drawn for each document, and every pair of a
hash from the first and one from the second is a table key: 2 * m band hashes give
m * m tables. Documents that meet in a table are candidates, and every link is
confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fdspark.llm.components import components
from fdspark.llm.tables import stored

SKETCH = 480
ODD = np.random.default_rng(7).integers(1 << 62, size=2048, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `words` words, after lower-casing A to Z.

    Words are separated by ASCII white space. A text with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))] if found else [], dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    mixed = hashed[:n].copy()
    for i in range(1, words):
        mixed = mixed * ODD[0] + hashed[i : i + n]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * ODD[1])


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """2 * `bands` hashes, each of `rows` MinHash values of its own."""
    values = np.full(2 * bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    factors = ODD[2 : 2 + len(values)]
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * factors
        part ^= part >> np.uint64(32)
        np.minimum(values, (part * ODD[-1]).min(axis=0), out=values)
    mixed = values.reshape(2 * bands, rows)
    return ((mixed ^ (mixed >> np.uint64(29))) * ODD[500 : 500 + rows]).sum(axis=1, dtype=np.uint64).view(np.int64)


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal shingle sets; null for empty ones) and the two collections of band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, hashes = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                hashes.append(band_hashes(shingles, bands, rows))
            flat = pa.array(np.concatenate(hashes) if hashes else np.array([], np.int64))
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def sketch(shingles: np.ndarray) -> bytes:
    """The low bytes of SKETCH further MinHash values; the share that two texts have in common estimates their similarity."""
    values = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * ODD[600 : 600 + SKETCH]
        part ^= part >> np.uint64(32)
        np.minimum(values, (part * ODD[-2]).min(axis=0), out=values)
    return (values & np.uint64(255)).astype(np.uint8).tobytes()


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, its full set of shingles, and their sketch."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingle_set(text.as_py(), words) for text in part.column(1)]
                columns = [part.column(0), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64())), pa.array(map(sketch, found), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, shingles array<long>, sketch binary")


def _likely(block: dict[str, np.ndarray], percent: int, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the documents in `asking`, some at a time: their places in the block, and how many bytes their sketches share with every other.

    Counts are 0 within a group and where the similarity can't reach `percent`. The estimate may fall short by four standard deviations.
    """
    share = percent / 100
    least = SKETCH * share - 4 * (SKETCH * share * (1 - share)) ** 0.5
    sketches, sizes = block["sketch"], block["n_shingles"]
    for at in range(0, len(asking), 64):
        rows = asking[at : at + 64]
        equal = (sketches[rows, None] == sketches[None]).sum(axis=2, dtype=np.int32)
        small, large = np.minimum(sizes[rows, None], sizes[None]), np.maximum(sizes[rows, None], sizes[None])
        apart = (block["component"][rows, None] != block["component"][None]) & (small * 100 >= large * percent)
        if block["lo"][0] != block["hi"][0]:  # documents of one part meet in a block of their own
            apart &= block["own"][rows, None] != block["own"][None]
        equal[~apart | (equal < least)] = 0
        yield rows, equal


def _nearest(block: dict[str, np.ndarray], percent: int) -> list[tuple[int, int, int]]:
    """For each document the likeliest partner of another group: both ids and the number of equal bytes. The largest group doesn't ask."""
    groups, counts = np.unique(block["component"], return_counts=True)
    asking = np.flatnonzero((block["component"] != groups[counts.argmax()]) | (len(groups) == len(block["component"])))
    out = []
    for rows, equal in _likely(block, percent, asking):
        best = equal.argmax(axis=1)
        shared = equal[np.arange(len(rows)), best]
        found = shared > 0
        out += zip(block["doc_id"][rows[found]].tolist(), block["doc_id"][best[found]].tolist(), shared[found].tolist())
    return out


def _joining(block: dict[str, np.ndarray], percent: int) -> list[tuple[int, int, int]]:
    """Links that join the groups of a block as far as any links do, confirmed on full sets: fewer than there are groups."""
    groups, counts = np.unique(block["component"], return_counts=True)
    places = np.searchsorted(groups, block["component"])
    root = np.arange(len(groups))  # of every group, kept flat
    sets, out = block["shingles"], []
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    for rows, equal in _likely(block, percent, np.flatnonzero(places != counts.argmax())):
        for row, shared in zip(rows.tolist(), equal):
            others = np.flatnonzero(shared)
            others = others[np.argsort(-shared[others], kind="stable")]
            while len(others := others[root[places[others]] != root[places[row]]]):
                tried, others = others[:32], others[32:]
                known = np.isin(np.concatenate([sets[i] for i in tried]), sets[row])
                common = np.add.reduceat(known, np.cumsum(sizes[tried]) - sizes[tried], dtype=np.int64)
                for other in tried[common * 100 >= (sizes[tried] + sizes[row] - common) * percent].tolist():
                    one, two = root[places[row]], root[places[other]]
                    if one != two:
                        root[root == two] = one
                        out.append((int(block["doc_id"][row]), int(block["doc_id"][other]), int(shared[other])))
    return out


def likely_pairs(met: DataFrame, sets: DataFrame, percent: int, nearest: bool, block_rows: int = 2000) -> DataFrame:
    """Pairs of documents of different groups that meet in a table and have similar sketches: a, b and equal.

    With `nearest`, every document names its likeliest partner. Otherwise the pairs are confirmed links, as many as join all groups that
    have links in the table. `met` has key, doc_id, n_shingles, component and members, the number of documents under the key. A key with
    more than `block_rows` of them is split into parts, and every two parts are compared in a block of their own.
    """
    names = ["key", "lo", "hi", "own", "doc_id", "component", "n_shingles"]
    compare_block = _nearest if nearest else _joining
    wide = ["sketch"] if nearest else ["sketch", "shingles"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[dict[str, np.ndarray]]:
            kept: dict[str, np.ndarray] | None = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = {n: batch.column(n).to_numpy() for n in names}
                rows["sketch"] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
                if not nearest:
                    rows["shingles"] = np.fromiter((s.values.to_numpy() for s in batch.column("shingles")), object, batch.num_rows)
                rows = {n: np.concatenate([kept[n], v]) if kept else v for n, v in rows.items()}
                changes = (np.diff(rows["key"]) != 0) | (np.diff(rows["lo"]) != 0) | (np.diff(rows["hi"]) != 0)
                edges = [0, *(np.flatnonzero(changes) + 1).tolist()]
                for start, end in zip(edges, edges[1:]):
                    yield {n: v[start:end] for n, v in rows.items()}
                kept = {n: v[edges[-1] :] for n, v in rows.items()}
            if kept:
                yield kept

        def packed(pairs: list[tuple[int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], ["a", "b", "equal"])

        pending: list[tuple[int, int, int]] = []
        for block in blocks():
            pending += compare_block(block, percent)
            if len(pending) > 50_000:
                yield packed(pending)
                pending = []
        if pending:
            yield packed(pending)

    parts = F.ceil(F.col("members") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    placed = met.withColumn("parts", parts).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
    rows = placed.join(sets.select("doc_id", *wide), "doc_id").select(*names, *wide)
    return rows.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi").mapInArrow(compare, "a long, b long, equal long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose Jaccard similarity on full sets is at least `percent` hundredths."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("all"))
        .where(F.col("common") * 100 >= F.col("all") * percent)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 8, rows: int = 3) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` hundredths.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether it is that document). Documents without words are linked with
    nothing. Rows that share a doc_id are one node of the graph. A row without a doc_id is kept, with no component.

    Equal sets are merged first, so copies cost no comparisons. Then each document is linked with
    the likeliest partner that it meets in a table, which joins most groups. At last the likely pairs between
    the remaining groups are compared. A pair at a similarity of 0.85 is missed with a probability of about 0.001.
    """
    signed = stored(signatures(docs, words, bands, rows), "signatures")
    distinct_sets = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    halves = [F.slice("bands", 1, bands), F.slice("bands", bands + 1, bands)]
    tables = F.flatten(
        F.transform(halves[0], lambda x, i: F.transform(halves[1], lambda y, j: F.xxhash64(x, y, i * bands + j)))
    )
    entries = distinct_sets.select("doc_id", "n_shingles", F.explode(tables).alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stored(entries.join(shared, "key"), "tables")
    sets = stored(shingle_sets(docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi"), words), "shingle_sets")

    groups = None
    for nearest in (True, False):
        if groups is None:
            placed = met.withColumn("component", F.col("doc_id"))
        else:
            placed = met.join(groups, met["doc_id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "doc_id"))
            mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
            placed = placed.join(mixed.select("key"), "key", "left_semi")
        likely = likely_pairs(placed, sets, percent, nearest)
        if nearest:
            likely = likely.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))
        more = stored(likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        if nearest:
            more = confirmed(more, sets, percent)
        groups = components(more if groups is None else more.union(groups))

    classes = distinct_sets.select("set_key", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    return (
        signed.join(classes, "set_key", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
