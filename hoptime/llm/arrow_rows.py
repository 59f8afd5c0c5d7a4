"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


class RowBuffer:
    """Collects output rows and hands them out in batches of bounded size."""

    def __init__(self, schema: pa.Schema, max_bytes: int = 4 << 20, max_rows: int = 4096):
        self.schema, self.max_bytes, self.max_rows = schema, max_bytes, max_rows
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, row: tuple, size: int = 64) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.bytes += size
        if self.bytes >= self.max_bytes or len(self.rows) >= self.max_rows:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.schema.types)]
            self.rows, self.bytes = [], 0
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)


def texts_of(column: pa.Array, step: int = 256) -> Iterator[str]:
    """The strings of a column, null as the empty text, a few at a time."""
    for at in range(0, len(column), step):
        for text in column.slice(at, step).to_pylist():
            yield text or ""
