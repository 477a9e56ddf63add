"""Keeping Python workers small.

A worker lives on after its task, beside those of other tasks. By default the C
library keeps most of what large arrays took for later use, which adds up over
the stages of a job.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa

#: Arrays from this size on get pages of their own, which go back to the system when they are freed.
LARGE_ARRAY = 1 << 20
_MMAP_THRESHOLD = -3  # its number in the C library's mallopt


def return_large_arrays() -> None:
    """Let this process give back the memory of large arrays at once, where the C library can."""
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)
    if set_option is not None:
        set_option(_MMAP_THRESHOLD, LARGE_ARRAY)
        pa.set_memory_pool(pa.system_memory_pool())
