"""Memory management policies for Python workers.

Workers are reused across tasks. Releasing freed memory stops a worker from holding its peak usage indefinitely, but
costs a page fault for each page it needs again. On a virtual machine those faults can cost as much as the work itself.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

# How much freed memory `reusing_memory` retains at the top of the heap, and the largest block size it reuses.
_SPARE_BYTES, _BLOCK_BYTES = 256 << 20, 32 << 20

# Parameter constants for glibc's `mallopt`.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def release_memory() -> None:
    """Release freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    _call_allocator("malloc_trim", 0)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory on exit. Use for tasks with variable memory usage."""
    yield
    release_memory()


@contextmanager
def reusing_memory() -> Iterator[None]:
    """Share one heap between NumPy and Arrow and retain it across tasks. Use when memory usage is low and uniform."""
    _call_allocator("mallopt", _M_MMAP_THRESHOLD, _BLOCK_BYTES)
    _call_allocator("mallopt", _M_TRIM_THRESHOLD, _SPARE_BYTES)
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def _call_allocator(func_name: str, *args: int) -> None:
    if sys.platform == "linux" and (
        func := getattr(ctypes.CDLL(None), func_name, None)
    ):
        func(*args)
