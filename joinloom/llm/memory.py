"""Memory of Python workers, which stay alive between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa


def gives_memory_back(rows: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Return a task's freed memory to the system once its last row is out.

    Allocators keep what was freed for later use. An idle worker would so hold
    several hundred megabytes that other processes of its executor need.
    """

    @wraps(rows)
    def run(*args, **options) -> Iterator:
        try:
            yield from rows(*args, **options)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
            if trim is not None:
                trim(0)

    return run


def in_parts(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows.

    A batch is freed before the next one is read, if the caller lets go of each
    slice before it asks for more.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
