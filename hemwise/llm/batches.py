"""Adapters between Spark's Arrow batches and the NumPy kernels."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemwise.llm.kernels.segments import chunk_by_cost

CHUNK_BYTES = 2**19
# Per-row overhead counted towards the chunk size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 64
_RECORDS_PER_BATCH = 128


def valid_text(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` sized to fit the CPU cache, without splitting any single text."""
    return chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any other columns.

    Chunking makes task memory depend on the longest single text rather than on the batch size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = f"_{uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields one record at a time, skipping empty partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            records = func(chain([first_batch], batches))
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(apply, schema)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer ``key`` so that no key spans two batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted as for :func:`align_batches_by_key`."""
    for batch in align_batches_by_key(batches, key):
        _, offsets, counts = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, counts)
