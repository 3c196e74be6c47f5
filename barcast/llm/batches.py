"""Helpers for running NumPy code over a text column in Arrow slices that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
BATCH_BYTES = 1 << 21

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless a limit is already configured.

    Each batch has several off-heap copies, and Spark's default lets it grow to 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Temporarily switch Arrow to the system memory pool and release unused memory on exit.

    Workers are reused across tasks and would otherwise retain their peak Arrow allocation.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        system_pool.release_unused()
        pa.set_memory_pool(previous_pool)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    encoded = column.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in slices whose `text` column holds one value plus at most `max_bytes`."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
        )
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def iter_string_slices(columns: Iterable[pa.Array]) -> Iterator[list[str]]:
    """Slice a single column with `iter_text_slices` and decode each slice with `decode_strings`."""
    batches = (pa.record_batch([column], ["text"]) for column in columns)
    return (decode_strings(batch["text"]) for batch in iter_text_slices(batches))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, object]], ddl: str
) -> DataFrame:
    """Apply `func` to each slice of `df`. It must return the columns in `ddl`, keyed by name."""
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return df.mapInArrow(map_batches, ddl)


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Like `map_texts`, but `func` yields any number of rows as tuples."""
    names = arrow_schema(ddl).names

    def build_columns(batch: pa.RecordBatch) -> dict:
        rows = list(func(batch))
        return {name: [row[index] for row in rows] for index, name in enumerate(names)}

    return map_texts(df, build_columns, ddl)
