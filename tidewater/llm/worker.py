"""What a Python worker keeps from task to task.

Spark reuses its Python workers, also for other operators.  A worker keeps one
thing at a time, and operators that need the room themselves have it dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_KEPT: dict[Any, Any] = {}


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """The thing made for this key, made anew if the worker keeps another."""
    if key not in _KEPT:
        drop_kept()
        _KEPT[key] = make()
    return _KEPT[key]


def drop_kept() -> None:
    """Free what the worker keeps."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
