"""Memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

BatchWork = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frees_memory(work: BatchWork) -> BatchWork:
    """Give back what Arrow and the C library keep for reuse when a task ends, as idle workers count against their executor."""
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return run
