"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy.

Several operators compare words but never need to show them. They hash the
words of all texts of an Arrow batch at once instead of making one Python
string per word. Work happens in segments of ``SEGMENT`` bytes that end
between two words, so memory stays small beside the batch itself, however long
one text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 18
#: Bytes of text whose words are in work at once.
BATCH = 4 << 20

# Multiplier of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = 32
# Bytes 0x09-0x0D and 0x20 separate words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[*range(9, 14), SPACE]] = True
# Everything in ASCII but letters and digits separates words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``size``."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SEGMENT + 4096), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def small_batches(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH`` bytes of text, or of one longer text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(column).fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.unique([0, *np.searchsorted(size, np.arange(BATCH, int(size[-1]) if len(size) else 0, BATCH)), len(batch)])
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            yield batch.slice(a, b - a)


def joined_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space after each, and where each text starts.

    The start array has one more entry, the total length. Null counts as empty.
    ``lower`` maps A-Z to a-z and leaves all other characters alone.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    joined = np.insert(data, offsets[1:] - offsets[0], SPACE)
    if lower:
        joined = _LOWER[joined]
    return joined, offsets - offsets[0] + np.arange(len(offsets))


def hash_words(joined: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``joined``, which must end with a separator."""
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(joined):
        end = min(at + SEGMENT, len(joined))
        while end < len(joined) and not separators[joined[end - 1]]:
            gap = np.flatnonzero(separators[joined[end:end + SEGMENT]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + SEGMENT, len(joined))
        part = joined[at:end]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~separators[part]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(part)), out=sums[1:])
        starts.append(first + at)
        hashes.append(mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(part) + 1)[first]))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def text_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text column and, for each text, the index of its first word (plus the total)."""
    joined, at = joined_bytes(texts)
    starts, hashes = hash_words(joined, separators)
    return hashes, np.searchsorted(starts, at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words, one for each place; with fewer words, of the whole sequence."""
    size = min(size, len(words))
    if size == 0:
        return words
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words[k:k + count])
    return out
