"""Parsing raw snapshot lines against the declared field layout.

A snapshot line is one physical line of a delivered tab-separated file. The
layout (field names by position) comes from the layout table, and only its
names travel to the driver; cell values never do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TAB, UNICODE_WHITESPACE, n_fields, split_fields, trim_all


@dataclass(frozen=True)
class Layout:
    """Field names in position order, and the names the cleaning job always removes."""

    names: tuple[str, ...]
    always_drop: frozenset[str] = frozenset()
    kinds: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def header_text(self) -> str:
        return TAB.join(self.names)

    def kept(self) -> list[str]:
        return [n for n in self.names if n not in self.always_drop]

    def position(self, name: str) -> int:
        return self.names.index(name)


def load_layout(layout_fields: DataFrame) -> Layout:
    """Collect the layout table (one row per field position, a few dozen rows)."""
    rows = layout_fields.select("position", "field_name", "always_drop", "field_kind").orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(len(rows))):
        raise ValueError("layout positions must run 0, 1, 2, ... without gaps")
    return Layout(
        names=tuple(r["field_name"] for r in rows),
        always_drop=frozenset(r["field_name"] for r in rows if r["always_drop"]),
        kinds=tuple(r["field_kind"] for r in rows),
    )


def header_array(layout: Layout) -> Column:
    return F.array(*[F.lit(n) for n in layout.names])


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the parsed form of each line.

    Adds `fields` (raw pieces between tabs), `n_fields`, `well_formed` (exactly
    the layout's width), `trimmed` (each field trimmed of Unicode white space)
    and `is_header` (the trimmed fields equal the layout names). All of it is
    narrow: one split per line, no shuffle. Only a line that holds the layout's first name
    is compared with the header, so a filter on `is_header` need not trim the others.
    """
    fields = split_fields(F.col("value"))
    return (
        lines.withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields"))
        .withColumn("well_formed", F.col("n_fields") == F.lit(layout.width))
        .withColumn("trimmed", trim_all(F.col("fields"), F.col("value")))
        .withColumn("is_header", F.col("well_formed") & F.col("value").contains(layout.names[0]) & (F.col("trimmed") == header_array(layout)))
    )


def data_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Well-formed, non-header lines with their trimmed fields; stored repeats are kept."""
    parsed = parse_lines(lines, layout)
    return parsed.filter(F.col("well_formed") & ~F.col("is_header"))


def _data_fields(lines: pa.Array, layout: Layout, positions: Sequence[int]) -> list[pa.Array]:
    """The trimmed fields at some positions of the data rows among a batch of lines."""
    fields = pc.split_pattern(lines, TAB)
    fields = fields.filter(pc.equal(pc.list_value_length(fields), layout.width)).flatten()

    def at(position: int) -> pa.Array:
        return pc.utf8_trim(fields.take(pa.array(np.arange(position, len(fields), layout.width))), characters=UNICODE_WHITESPACE)

    header = pc.equal(at(0), layout.names[0])
    for i in range(1, layout.width):
        if not pc.any(header).as_py():
            return [at(p) for p in positions]
        header = pc.and_(header, pc.equal(at(i), layout.names[i]))
    return [at(p).filter(pc.invert(header)) for p in positions]


def data_columns(lines: DataFrame, layout: Layout, names: Sequence[str]) -> DataFrame:
    """The named fields of all data rows as trimmed text columns; the other fields are neither trimmed nor handed on."""
    positions = [layout.position(n) for n in names]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(_data_fields(batch["value"], layout, positions), names=[f"c{p}" for p in positions])

    parsed = lines.select("value").mapInArrow(parse, ", ".join(f"c{p} string" for p in positions))
    return parsed.toDF(*names)


def data_frequencies(lines: DataFrame, layout: Layout) -> DataFrame:
    """Data rows per field position and trimmed value: (position, value, n). Values are counted batch by batch before Spark adds them up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [c.value_counts() for c in _data_fields(batch["value"], layout, range(layout.width))]
            positions = np.repeat(np.arange(layout.width, dtype=np.int32), [len(c) for c in counted])
            values, numbers = (pa.concat_arrays([c.field(i) for c in counted]) for i in (0, 1))
            yield pa.record_batch([pa.array(positions), values, numbers], names=["position", "value", "n"])

    counted = lines.select("value").mapInArrow(count, "position int, value string, n long")
    return counted.groupBy("position", "value").agg(F.sum("n").alias("n"))


def data_neighbours(lines: DataFrame, layout: Layout, positions: Sequence[int]) -> DataFrame:
    """Values of the fields at some positions with those of their right neighbours, over all data rows: (position, l, r), repeats mostly left out."""
    used = sorted({p + side for p in positions for side in (0, 1)})

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = dict(zip(used, _data_fields(batch["value"], layout, used)))
            for p in positions:
                pairs = pa.table({"l": fields[p], "r": fields[p + 1]}).group_by(["l", "r"], use_threads=False).aggregate([])
                position = pa.array(np.full(len(pairs), p, np.int32))
                yield from pa.table({"position": position, "l": pairs["l"], "r": pairs["r"]}).to_batches()

    return lines.select("value").mapInArrow(pair, "position int, l string, r string")


def fields_as_columns(layout: Layout, names: list[str] | None = None, source: str = "trimmed") -> list[Column]:
    """Columns named by the layout, taken by position from an array of fields (NULL past a short line)."""
    wanted = layout.names if names is None else names
    return [F.get(F.col(source), layout.position(n)).alias(n) for n in wanted]


def fields_as_map(layout: Layout, source: str = "trimmed") -> Column:
    """A map from every layout name to the field at its position."""
    return F.map_from_arrays(header_array(layout), F.col(source))


def line_field_count(value: Column) -> Column:
    return n_fields(value)
