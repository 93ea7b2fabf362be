"""Tab-separated text without quoting or escaping: reading and writing.

Files are read as text and split once per line with the built-in split, which
keeps empty trailing fields; the CSV reader is not used because it turns ''
into NULL and treats quotes as syntax. Writing joins values with tabs and
writes text, with NULL written as ''. A value holding a tab or a line break
cannot be written faithfully, so writing fails on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import TAB, col, split_fields

# How hard the blocks of a single file are compressed, from 1 to 22.
BLOCK_LEVEL = 9


def read_delimited_lines(lines: DataFrame, names: Sequence[str], value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Split lines on tabs into columns named by a declared layout (by position).

    Lines must have exactly len(names) fields; other lines are left out (see
    operators.cleaning.malformed_rows for the complement). Fields stay untrimmed.
    """
    fields = split_fields(col(value))
    parsed = lines.select(*[col(k) for k in keep], fields.alias("__f")).filter(F.size("__f") == len(names))
    return parsed.select(*[col(k) for k in keep], *[F.col("__f").getItem(i).alias(n) for i, n in enumerate(names)])


def read_delimited_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated text file whose first line names the fields; every column is text."""
    text = spark.read.text(path)
    header = text.first()
    if header is None:
        raise ValueError(f"{path} is empty")
    names = header["value"].split(TAB)
    body = text.filter(F.col("value") != F.lit(header["value"]))
    return read_delimited_lines(body, names)


def _bad_values(df: DataFrame) -> DataFrame:
    cond = None
    for c in df.columns:
        v = col(c).cast("string")
        term = F.coalesce(v.contains("\t") | v.contains("\n") | v.contains("\r"), F.lit(False))
        cond = term if cond is None else cond | term
    return df.filter(cond) if cond is not None else df.limit(0)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every batch of lines as one compressed block of text."""
    for batch in batches:
        if batch.num_rows:
            text = "\n".join(batch["value"].to_pylist()).encode()
            block = pa.Codec("zstd", BLOCK_LEVEL).compress(text, asbytes=True)
            yield pa.record_batch({"__o": pa.array([batch["__o"][0].as_py()], pa.int32()), "block": [block], "length": [len(text)]})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each block, one block at a time; its lines are still joined by line breaks."""
    for batch in batches:
        for block, length in zip(batch["block"], batch["length"]):
            yield pa.record_batch({"value": [pa.decompress(block.as_py(), length.as_py(), "zstd", asbytes=True).decode()]})


def write_delimited_file(df: DataFrame, path: str, single_file: bool = True, checked: bool = False) -> None:
    """Write df as unquoted tab-separated text with one header line of its column names.

    Values are written as text, untrimmed, NULL as ''. Fails when a value holds
    a tab or a line break. With `single_file` the lines are gathered into one
    partition at the write, in compressed blocks, so that the one writing task reads a fraction of the text (the
    formatting before it stays parallel), and the header is sorted first; otherwise each partition writes its own part file and the
    first holds the header alone.
    `checked` skips the tab and line-break scan when the caller has made it.
    """
    if not checked and _bad_values(df).limit(1).count() > 0:
        raise ValueError("a value contains a tab or a line break; it cannot be written as tab-separated text")
    spark = df.sparkSession
    header = spark.createDataFrame([(0, TAB.join(df.columns))], "__o int, value string").coalesce(1)
    text = F.concat_ws(TAB, *[F.coalesce(col(c).cast("string"), F.lit("")) for c in df.columns])
    body = df.select(F.lit(1).alias("__o"), text.alias("value"))
    lines = header.unionByName(body)  # the header is a partition of its own, the first
    if single_file:
        # One partition, header first: the sort key only separates the header from the body.
        blocks = lines.mapInArrow(_packed, "__o int, block binary, length long")
        lines = blocks.repartition(1).sortWithinPartitions("__o").mapInArrow(_unpacked, "value string")
    lines.select("value").write.text(path)
