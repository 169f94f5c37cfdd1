"""Decorators for Arrow UDFs that release freed memory to the operating system.

Python workers are reused across tasks, and their allocators would otherwise retain their peak memory. That memory would
be unavailable to the executor in later stages, even those that run no Python.
"""

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from inspect import signature

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def batch_task(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap a `mapInArrow` function to release unused memory after its last batch."""

    @wraps(function)
    def wrapper(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    return wrapper


def group_task(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap an `applyInArrow` function to release unused memory. Preserves the signature, which Spark inspects."""

    @wraps(function)
    def wrapper(*groups: pa.Table) -> pa.Table:
        result = function(*groups)
        _release_memory()
        return result

    wrapper.__signature__ = signature(function)
    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, on glibc.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
