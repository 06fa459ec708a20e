"""Words of whole columns of texts, found and hashed on their UTF-8 bytes without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about so many bytes, which bounds a task's memory but for single longer texts.
SLICE_BYTES = 1 << 19

BYTES = np.arange(256, dtype=np.uint8)
#: A-Z in lower case, every other byte as it is.
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
#: Space and the control characters from tab to carriage return.
WHITE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, different for different input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
#: An odd number and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Slice:
    """Some consecutive texts: their bytes, and where each begins and the last ends."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every run of marked bytes; no run goes over the end of a text."""
        before, after = np.append(False, marked[:-1]), np.append(marked[1:], False)
        before[self.offsets[:-1][self.offsets[:-1] < len(marked)]] = False
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        return np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """For rising positions: where each text's share of them begins, and the end of the last."""
        return np.searchsorted(positions, self.offsets)

    def hasher(self, data: np.ndarray):
        """A function that hashes the spans (begin, end) of the given bytes, all at once."""
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        back = np.full(len(data) + 1, INVERSE, np.uint64)
        back[0] = 1
        powers, back = np.cumprod(powers), np.cumprod(back)
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers[:-1]))
        return lambda begin, end: mixed((sums[end] - sums[begin]) * back[begin])


def slices(texts: pa.Array) -> Iterator[Slice]:
    """A column of texts in slices; null counts as the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
