"""Arrow helpers for passing text to vectorized code in size-bounded chunks and returning the results to Spark."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimtide.llm.arrays import lengths_to_offsets, find_run_offsets

# Sized so that a chunk's working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices covering about ``chunk_bytes`` of text each. Individual texts are never split."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return [
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(cumulative_bytes // chunk_bytes).tolist()
        )
    ]


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], chunk_bytes)
        )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF, producing one value per row.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(return_type)
            for row_slice in chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return text_udf(sanitize_text())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def python_values(values: pa.Array) -> list:
    """Convert numeric, binary, list and struct arrays like ``to_pylist``, without an Arrow scalar per value."""
    if values.null_count:
        non_null_values = iter(python_values(values.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in python_values(values.is_valid())
        ]
    if pa.types.is_struct(values.type):
        names = values.type.names
        return [
            dict(zip(names, row)) for row in zip(*map(python_values, values.flatten()))
        ]
    if pa.types.is_list(values.type):
        items = python_values(values.flatten())
        return [
            items[start:end]
            for start, end in pairwise(
                lengths_to_offsets(values.value_lengths().to_numpy()).tolist()
            )
        ]
    return values.to_numpy(zero_copy_only=False).tolist()


def content_hash(docs_df: DataFrame, struct_col: str) -> Column:
    """Hash all ``docs_df`` columns except ``text``, read from ``struct_col``, to break ties between duplicates."""
    fields = [
        F.col(struct_col)[name].alias(name)
        for name in docs_df.columns
        if name != "text"
    ]
    return F.xxhash64(F.struct(*fields).cast("string"))
