"""Give memory that Python workers have freed back to the system.

Spark reuses its Python workers from stage to stage, and each would keep its
largest footprint for good, beside the memory of the next stage.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory of Arrow and, where the C library can do it, of everything else."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same task over batches, which releases its memory once it has ended."""
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            release_memory()
    return run
