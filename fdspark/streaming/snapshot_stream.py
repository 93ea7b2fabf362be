"""Structured Streaming over arriving snapshot lines.

Every stream reads parquet files of snapshot lines as they land in a folder,
keeps its progress in a checkpoint below the shared folder, and writes to
sinks that survive a restart without losing or doubling rows:

* row sinks (parsed lines, quarantine) are file sinks, which commit each
  micro-batch exactly once through the checkpoint and their own log;
* ranges of values are appended per batch and merged by their readers, without state;
* other running aggregates are written in update mode by `foreachBatch`, appending
  the changed keys tagged with the batch id. A retried batch rewrites the same
  rows with the same id, so readers take, per key, the row of the newest batch
  and drop repeats.

Stored copies of a line share (file_id, line_no); streams that count lines
deduplicate on that key in state, so a copy arriving in a later batch, or again
after a restart, is not counted twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.snapshot import Layout, fields_as_map, parse_lines
from ..sources.tables import table_exists

# Name of the stored county column in the typed table, whose layout fields include a county_id of their own.
STORED_COUNTY = "line_county_id"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("county_id", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_table_stream(spark: SparkSession, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of a parquet table, stored as one file or as a folder that gets more part files.

    The last character stands in brackets, a pattern that matches this path alone. It makes Spark list the path
    anew for each batch, whichever of the two it is.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_line_stream(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of snapshot lines from a parquet table."""
    return read_table_stream(spark, table, LINE_SCHEMA, files_per_batch)


def stream_key(*parts: str) -> str:
    """A stable name for one input and request, so that a restarted stream finds its checkpoint."""
    local = [os.path.abspath(p) if "://" not in p and p.startswith("/") else p for p in parts]
    return hashlib.sha1("|".join(local).encode()).hexdigest()[:16]


def run_to_end(query) -> None:
    """Wait for an available-now query to process what has arrived, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _dedup(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["file_id", "line_no"])


# ---------------------------------------------------------------------------
# Row sinks
# ---------------------------------------------------------------------------


def start_ingest(lines: DataFrame, layout: Layout, table: str, checkpoint: str, available_now: bool = True):
    """Parse arriving lines into the typed table: one row per distinct data line, one text column per field."""
    parsed = parse_lines(_dedup(lines), layout)
    rows = parsed.filter(F.col("well_formed") & ~F.col("is_header")).select(
        "file_id", "line_no", F.col("county_id").alias(STORED_COUNTY), *[F.col("trimmed").getItem(i).alias(n) for i, n in enumerate(layout.names)]
    )
    w = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_quarantine(lines: DataFrame, width: int, table: str, checkpoint: str, available_now: bool = True):
    """Divert distinct lines whose field count is not `width` into a quarantine table with the count."""
    n = F.size(F.split(F.col("value"), "\t", -1))
    bad = _dedup(lines).withColumn("n_fields", n).filter(F.col("n_fields") != width)
    w = bad.select("file_id", "line_no", "county_id", "value", "n_fields").writeStream.format("parquet")
    w = w.option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_typed_table(spark: SparkSession, table: str, layout: Layout) -> DataFrame:
    """The typed table with its fields gathered into a map from layout name to text."""
    t = spark.read.schema(_typed_schema(layout)).parquet(table)
    m = F.map_from_arrays(F.array(*[F.lit(n) for n in layout.names]), F.array(*[F.col(f"`{n}`") for n in layout.names]))
    return t.select("file_id", "line_no", F.col(STORED_COUNTY).alias("county_id"), m.alias("fields"))


def _typed_schema(layout: Layout) -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.LongType()),
            T.StructField(STORED_COUNTY, T.IntegerType()),
            *[T.StructField(n, T.StringType()) for n in layout.names],
        ]
    )


def start_append(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append arriving rows to a table, each stored row exactly once. No state is kept between batches."""
    w = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------


def _append_batches(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return write


def start_aggregate(agg: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation in update mode, appending changed keys with their batch id."""
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_append_batches(table))
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_partials(lines: DataFrame, partial: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, available_now: bool = True):
    """Append what each batch of lines amounts to. For aggregates that ignore repeats, such as min and max.

    No state is kept between batches: readers aggregate the appended rows once more, and a retried batch adds nothing.
    """
    append = _append_batches(table)
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: append(partial(batch), batch_id))
    return (w.trigger(availableNow=True) if available_now else w).start()


def latest_per_key(spark: SparkSession, table: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row per key of an appended aggregate table (repeats of a retried batch collapse)."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], schema)
    t = spark.read.parquet(table).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return t.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r", "batch_id")


def county_line_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per county: lines, data rows, header lines and malformed lines over distinct (file_id, line_no)."""
    parsed = parse_lines(_dedup(lines), layout)
    return parsed.groupBy("county_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("well_formed") & ~F.col("is_header")).alias("n_data_rows"),
        F.count_if("is_header").alias("n_header_lines"),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
    )


def field_value_counts(lines: DataFrame, layout: Layout, fields: Sequence[str]) -> DataFrame:
    """Per layout field and trimmed value: distinct data lines holding it."""
    parsed = parse_lines(_dedup(lines), layout).filter(F.col("well_formed") & ~F.col("is_header"))
    elems = [F.struct(F.lit(f).alias("field_name"), F.col("trimmed").getItem(layout.position(f)).alias("value")) for f in fields]
    return parsed.select(F.inline(F.array(*elems))).groupBy("field_name", "value").agg(F.count(F.lit(1)).alias("n"))


__all__ = [
    "LINE_SCHEMA",
    "county_line_counts",
    "field_value_counts",
    "fields_as_map",
    "latest_per_key",
    "read_line_stream",
    "read_table_stream",
    "read_typed_table",
    "run_to_end",
    "start_aggregate",
    "start_append",
    "start_ingest",
    "start_partials",
    "start_quarantine",
    "stream_key",
    "table_exists",
]
