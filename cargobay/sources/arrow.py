"""Helpers for executor-side decoders that run inside ``mapInArrow``.

Decoders read one landed file per input row and yield output rows; these
helpers turn such row streams into bounded Arrow record batches, so a task
never holds more than one file plus one output batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BATCH_ROWS = 512
BATCH_BYTES = 64 * 1024 * 1024


def rows_to_batches(rows: Iterable[dict], schema: pa.Schema, batch_rows: int = BATCH_ROWS,
                    batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Group dict rows into record batches that end at ``batch_rows`` rows or ``batch_bytes`` of file content."""
    buf: list[dict] = []
    held = 0
    for row in rows:
        buf.append(row)
        held += sum(len(v) for v in row.values() if isinstance(v, bytes))
        if len(buf) >= batch_rows or held >= batch_bytes:
            yield pa.RecordBatch.from_pylist(buf, schema=schema)
            buf, held = [], 0
    if buf:
        yield pa.RecordBatch.from_pylist(buf, schema=schema)


def map_rows(batches: Iterator[pa.RecordBatch], fn: Callable[[dict], Iterable[dict]], schema: pa.Schema
             ) -> Iterator[pa.RecordBatch]:
    """Apply ``fn`` to each input row and stream its output rows as batches."""

    def gen():
        for batch in batches:
            for row in batch.to_pylist():
                yield from fn(row)

    yield from rows_to_batches(gen(), schema)
