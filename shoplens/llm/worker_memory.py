"""What a Python worker remembers from task to task.

Spark keeps its workers, so what one operator remembers would stay beside what
the next one needs.  A worker therefore holds one such thing at a time.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def forget() -> None:
    """Drop what is remembered and give free memory back; for operators that remember nothing themselves."""
    import pyarrow

    _held.clear()
    gc.collect()
    pyarrow.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory otherwise
    if trim:
        trim(0)


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for ``key``; made anew, in place of all else, if it isn't at hand."""
    if key not in _held:
        forget()
        _held[key] = make()
    return _held[key]
