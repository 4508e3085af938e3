"""What a Python worker process keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_held: dict[Hashable, object] = {}


def held(key: Hashable, build: Callable[[], T]) -> T:
    """``build()``, made once per worker process and kept until another key is asked for.

    A worker outlives its task and serves later jobs too.  Keeping one thing
    only, jobs that run one after another do not add up in memory.
    """
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def release() -> None:
    """Forget what is held and hand unused Arrow memory back; for tasks that need room and hold nothing."""
    _held.clear()
    pa.default_memory_pool().release_unused()
