"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwise.session import scratch_path

# Words are separated by the ASCII white space characters only, which is also
# what bytes.split() separates by.
WORD = r"[^\x20\x09-\x0D]+"
# Rows up to which a table counts as small enough to send to every task.
BROADCAST_ROWS = 100_000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: later steps
    read the written rows instead of computing them again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_once(df: DataFrame, purpose: str) -> DataFrame:
    """``staged`` for a ``df`` that nothing else computes: its shuffle files are removed as soon as it
    is written, instead of when the JVM next collects garbage, so they don't add to those of later steps."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return staged(df, purpose)
    finally:
        conf.set(setting, before)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by ``fields`` (DDL)."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def small(table: DataFrame) -> DataFrame:
    """Marks a staged table for a broadcast join when its counted rows allow it;
    a larger one is left to an ordinary join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_bytes(column: pa.Array) -> list[bytes]:
    """A string column of an Arrow batch as UTF-8 bytes; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def parts(batches: Iterator[pa.RecordBatch], size: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text (one row at least), so that
    very long texts do not add up in a task's memory."""
    for batch in batches:
        yield from _slices(batch, size)


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch, which may lie inside a ``doc`` struct."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("doc").field("text")


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    start = held = 0
    for row, n in enumerate(pc.binary_length(texts_of(batch)).to_pylist()):
        held += n or 0
        if held >= size:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def total_before(df: DataFrame, groups: list[str], bucket: Column, order: list, value: str,
                 name: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows before each row of its group.

    ``bucket`` must not fall while ``order`` rises. Sums of whole buckets come from
    a small table, so that a window only spans one bucket and a group that holds
    most rows is spread over many tasks.
    """
    rows = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(*groups, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [*groups, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_bucket", "_start"))
