"""Helpers for running NumPy code on DataFrame text columns in size-bounded slices."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell.llm.arrays import lengths_to_offsets
from afterbell.llm.columns import with_struct_fields

# Target text size per slice, chosen so that its arrays fit in the CPU cache. Each row adds a fixed
# overhead to its text size, which also bounds the row count.
_SLICE_BYTES = 1 << 18
_ROW_BYTES = 128


def _slices(texts: pa.Array, *other_columns: pa.Array) -> Iterator[tuple]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // _SLICE_BYTES)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].to_pylist(), *(
            column[start:end] for column in other_columns
        )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield small slices of each batch: the first column as a list of bytes, the rest as arrays."""
    for batch in batches:
        yield from _slices(*batch.columns)


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    if dtype == pa.string():
        # Spark allows invalid UTF-8 in strings, which Arrow would reject on conversion.
        return _to_arrow_array(values, pa.binary()).view(dtype)
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_list_array(offsets: np.ndarray, values: Any) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` as bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: Any) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_text(
    text: Column, return_type: str, func: Callable[[list[bytes]], pa.Array]
) -> Column:
    """Apply ``func`` to ``utf8`` text as a scalar Arrow UDF. Multiple such UDFs share a worker."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for (text_slice,) in _slices(texts)])

    return arrow_udf(compute_batch, return_type)(text)


def _release_freed_memory() -> None:
    """Return freed memory to the OS so reused workers don't retain every operator's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_text_columns(
    df: DataFrame, schema: str, func: Callable[..., Sequence], *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``utf8`` text and any additional inputs.

    ``func`` takes one slice, as yielded by ``iter_text_slices``, and returns one sequence per
    column. Only the input columns are sent to Python, and results are streamed back slice by slice.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_freed_memory()
        for batch in batches:
            for columns in _slices(*batch.flatten()):
                yield _to_record_batch(func(*columns), arrow_schema).to_struct_array()

    result = arrow_udf(compute_batches, spark_schema)(struct(*input_cols))
    return with_struct_fields(df, result, spark_schema.names)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields one sequence per schema field."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[pa.Table, pa.Table], Sequence],
) -> DataFrame:
    """Cogroup by ``keys`` and apply a function that returns one sequence per schema field.

    Groups must be bounded in size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(func(left_table, right_table), arrow_schema)]
        )

    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(compute_group, schema)
    )


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, even where its class is not installed."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker keeps one copy for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
