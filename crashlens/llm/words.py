"""Words of many texts at once, as byte spans and 64-bit hashes.

Texts arrive in Arrow batches. Their UTF-8 bytes are scanned with array
operations, so no Python code runs per word. All separators used in this
package are ASCII, which never occurs inside a multi-byte character, so
working on bytes equals working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crashlens.llm.memory import return_large_arrays

return_large_arrays()

#: Bytes of text scanned at a time; bounds the memory of the scan. A longer text is scanned alone.
SLICE_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and every character outside ASCII.
LETTER_OR_DIGIT = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


@dataclass
class Scan:
    """The words of the texts ``first`` to ``first + texts - 1`` of a batch."""

    first: int
    texts: int
    data: np.ndarray  # bytes of the texts, end to end
    starts: np.ndarray  # first byte of each word in data
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    hashes: np.ndarray
    texts_at: np.ndarray  # first byte of each text in data


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket number."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_INVERSE_BASE, 1)}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count > SLICE_BYTES + 1:
        return _powers(_BASE, count), _powers(_INVERSE_BASE, count)
    if len(_tables["up"]) < count:
        _tables["up"] = _powers(_BASE, SLICE_BYTES + 1)
        _tables["down"] = _powers(_INVERSE_BASE, SLICE_BYTES + 1)
    return _tables["up"], _tables["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal spans have equal hashes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data, offsets


def scan_words(
    texts: pa.Array, word_bytes: np.ndarray, lower: bool = True, cut_after: np.ndarray | None = None
) -> Iterator[Scan]:
    """The words of each text: longest runs of ``word_bytes``, lower-cased in A-Z if asked.

    ``cut_after`` may name a class (1, 2, ...) for each byte; a run is also
    cut where the class changes between two classes that are not 0.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first] : offsets[last]]
        cuts = offsets[first : last + 1] - offsets[first]
        if lower:
            part = ASCII_LOWER[part]
        inside = word_bytes[part]
        # A word starts where its first byte follows a separator or a text's beginning.
        fresh = np.ones(len(part) + 1, bool)
        fresh[1:-1] = ~inside[:-1]
        if cut_after is not None:
            classes = cut_after[part]
            fresh[1:-1] |= (classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0)
        fresh[cuts] = True
        starts = np.flatnonzero(inside & fresh[:-1])
        ends = np.flatnonzero(inside & (fresh[1:] | ~np.append(inside[1:], False))) + 1
        yield Scan(
            first,
            last - first,
            part,
            starts,
            ends,
            np.searchsorted(starts, cuts),
            hash_spans(part, starts, ends),
            cuts[:-1],
        )
        first = last


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words, in order."""
    runs = max(len(hashes) - width + 1, 0)
    total = np.zeros(runs, np.uint64)
    for shift in range(width):
        total = total * _MIX + hashes[shift : shift + runs]
    return mix(total)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
