"""Convert between Arrow record batches and Python rows within a task, using bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BATCH_BYTES = 8 * 1024**2
BATCH_ROWS = 10_000


def values_in(array: pa.Array) -> Iterator:
    """Yield an Arrow array's values as Python objects, converting them in chunks."""
    chunk_size = max(1, len(array) * BATCH_BYTES // max(array.nbytes, BATCH_BYTES))
    for start in range(0, len(array), chunk_size):
        yield from array.slice(start, chunk_size).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples."""
    for batch in batches:
        yield from zip(*map(values_in, batch.columns))


def to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Batch rows, flushing at ``BATCH_ROWS`` rows or when total ``size`` reaches ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size(row)
        if buffered_bytes >= BATCH_BYTES or len(buffer) == BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build a ``ListArray`` with one list per NumPy array, casting the values to ``dtype``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).astype(dtype) if arrays else np.empty(0, dtype)
    return pa.ListArray.from_arrays(offsets, values)
