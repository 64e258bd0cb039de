"""Memoize large Column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def reused(build: Callable) -> Callable:
    """Memoize the expressions returned by ``build``, whose arguments must be hashable.

    Every expression node costs several JVM calls, which adds up to half a second for a job that
    rebuilds its plan in each micro-batch. Columns are immutable, so they can be shared for the
    lifetime of their SparkContext.
    """
    cached_build = lru_cache(maxsize=64)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
