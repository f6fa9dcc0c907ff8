"""Shared steps of the corpus operators: reading tables, staging results, splitting rows by hash."""

import pyarrow as pa
from pyspark.sql import functions as F

from trendline.session import staged

__all__ = ["id_remainder", "read_table", "record_batch", "staged"]


def read_table(spark, folder, name):
    """One exported table, by any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(column, divisor):
    """crc32 of the id's decimal text, modulo divisor; a null id counts as the empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % F.lit(divisor)


def record_batch(schema, columns):
    """An Arrow batch of the given (name, type) pairs."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, t) for c, (_, t) in zip(columns, schema)],
        schema=pa.schema(schema))
