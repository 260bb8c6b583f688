"""Words and rolling hashes of many texts at once, as numpy arrays.

The texts of an Arrow batch lie one after another in one buffer of UTF-8
bytes. All functions here work on that buffer, so the cost per text is small
and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash; it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Grows with the longest buffer seen by this worker."""

    up = powers(1 << 12)
    down = powers(1 << 12, _INVERSE)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            cls.up, cls.down = powers(2 * n), powers(2 * n, _INVERSE)
        return cls.up, cls.down


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their ``len(texts) + 1`` offsets. A null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of ``column`` each, or
    one row if it is longer: bounds the memory that whole texts take."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        _, offsets = text_buffer(texts)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield batch.slice(start, end - start)
            start = end


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums; the hash of ``data[a:b]`` is
    ``(sums[b] - sums[a]) * down[a]`` with the second array as ``down``."""
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    return sums, down


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes other than ASCII white space, A-Z lower-cased.

    Returns the 64-bit hash, start and end of each word, and for each text the
    number of words before it (one more entry than texts)."""
    blank = np.ones(len(data) + 1, bool)
    blank[:-1] = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word ends with its text
    before = np.ones(len(data) + 1, bool)
    before[1:] = blank[:-1]
    starts = np.flatnonzero(~blank & (before | edge))
    ends = np.flatnonzero(~before & (blank | edge))
    sums, down = prefix_hashes(_LOWER[data])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of ``width``-word shingles of each text, as hashes.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none. Returns the distinct hashes, ascending within each
    text, and the texts' offsets into them."""
    hashes, _, _, first = words(data, offsets)
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(begin[-1]) - begin[text] + first[text]
    rolled = np.zeros(len(at), np.uint64)
    for i in range(width):
        here = at + i < first[text + 1]
        rolled = mix(rolled * np.uint64(BASE) + np.where(here, hashes[np.minimum(at + i, len(hashes) - 1)] if len(hashes) else 0, np.uint64(i)))
    order = np.lexsort((rolled, text))
    rolled, text = rolled[order], text[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    rolled, text = rolled[new], text[new]
    return rolled, np.searchsorted(text, np.arange(len(n) + 1))
