"""Memory of Python workers, which Spark keeps alive and uses again for later steps."""

from __future__ import annotations

import ctypes
from functools import wraps

import pyarrow as pa


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can do so.

    Arrow and the C library keep what was freed for their next use, often more than a step needs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(step):
    """Let a function over record batches return its freed memory when a task ends.

    Otherwise workers that wait for their next task add to the memory of those at work.
    """
    @wraps(step)
    def run(batches, *args, **kwargs):
        try:
            yield from step(batches, *args, **kwargs)
        finally:
            return_memory()
    return run
