"""What a Python worker keeps from one task to the next.

Workers serve many tasks, also of different operators. Each cache of words or
tokens is bounded, but a worker that kept one for every operator it ever served
would run out of memory. It therefore keeps that of the latest one only.
"""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa

_kept: dict[object, object] = {}


def kept(key: object, make: Callable[[], object]):
    """The object that this worker holds for ``key``; others are dropped when it is new."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Drop what is kept; for operators that keep nothing themselves."""
    if _kept:
        _kept.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
