"""Convert between Arrow batches and Python rows in small chunks, for record-by-record parsing."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import pyarrow as pa

_ROW_BATCH_SIZE = 256


def _to_pylist(column: pa.Array) -> list:
    """Equivalent to `to_pylist`, but several times faster for types that convert losslessly to NumPy."""
    if pa.types.is_list(column.type) and not column.null_count:
        values = _to_pylist(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_nested(column.type) or column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *map(_to_pylist, batch.slice(start, _ROW_BATCH_SIZE).columns)
            )


def iter_batches(
    rows: Iterable[tuple], schema: pa.Schema, at_once: int = _ROW_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, at_once)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
