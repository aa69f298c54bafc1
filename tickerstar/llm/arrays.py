"""Utilities for running NumPy code over text columns in cache-sized slices.

Variable-length lists are stored as a flat array plus an offsets array, `bounds`: list `i` is
`flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to slices of texts, treating nulls as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = slice_by_size(pc.binary_length(texts).to_numpy())
        results = pa.concat_arrays(
            [func(texts[chunk]).cast(arrow_type) for chunk in chunks]
        )
        release_memory()
        return results

    return arrow_udf(apply_in_slices, spark_type)


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_by_size(
    sizes: np.ndarray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes` each, without splitting any item."""
    chunk_ids = counts_to_offsets(sizes)[:-1] // target_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def to_utf8_buffer(texts: pa.Array, margin: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of non-null texts, each padded with `margin` on both sides."""
    if margin:
        padding = pa.scalar(margin, texts.type)
        texts = pc.binary_join_element_wise(padding, padding, texts)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy view of each list as a single binary value."""
    offsets = np.multiply(bounds, flat.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of start and count."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values
