"""Memoization of column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize ``build`` per SparkContext. Calls with a ``Column`` argument bypass the cache.

    Every operator in an expression is a call into the JVM, so a large expression takes a noticeable
    fraction of a second to build, and a streaming query would rebuild it for every micro-batch.
    """
    cached_build = lru_cache(maxsize=256)(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Column:
        if any(isinstance(arg, Column) for arg in args):
            return build(*args)
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
