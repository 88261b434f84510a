"""Remembering results within a task."""

from collections.abc import Callable
from functools import wraps

_CACHE_SIZE = 256


def remembering(function: Callable) -> Callable:
    """Keep a function's latest results. Unlike `lru_cache`, this can be sent to executors that lack the package."""
    results = {}

    @wraps(function)
    def recall(*arguments):
        if arguments not in results:
            if len(results) >= _CACHE_SIZE:
                results.clear()
            results[arguments] = function(*arguments)
        return results[arguments]

    return recall
