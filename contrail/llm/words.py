"""Word hashing over Arrow string columns, vectorised with numpy.

Texts are read as UTF-8 bytes. Every separator that the operators use is an
ASCII character, so word boundaries can be found on bytes alone. A word becomes
a 64-bit hash of its bytes; equal words always have equal hashes, and two
different words share one with a chance of about 2**-60.

Texts are worked on in blocks of about ``BLOCK_BYTES``, so memory follows the
block (or the longest single text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 * 1024 * 1024

_BYTES = np.arange(256)
# Everything but the space and the characters from tab to carriage return.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_GRAM = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n + 1, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts. Words ``offsets[i]`` to ``offsets[i+1]``
    belong to text ``first + i``; ``starts`` and ``ends`` are byte positions."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n`` consecutive words of one text, and the position
        of each one's first word."""
        return grams(self.hashes, self.offsets, n)


def grams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        total *= _GRAM
        total += hashes[k: len(hashes) - n + 1 + k]
    inside = np.ones(len(total), bool)
    for end in range(1, n):  # a gram must not begin in the last n - 1 words of a text
        at = offsets[1:] - end
        at = at[(at >= offsets[:-1]) & (at < len(total))]
        inside[at] = False
    at = np.flatnonzero(inside)
    return mixed(total[at]), at


def words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = SPACED,
          lower: bool = True, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text, block by block; a null text has none.

    ``lower`` folds A-Z before bytes are tested and hashed.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    bounds = np.frombuffer(at, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    fold = _BYTES.copy()
    if lower:
        fold[0x41:0x5B] += 32
    is_word = word_bytes[fold]
    values = np.where(is_word, _BYTE_VALUES[fold], np.uint64(0))
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
        ends_at = bounds[row: last + 1] - bounds[row]
        block = data[bounds[row]: bounds[last]]
        yield _block(row, block, ends_at, is_word, values)
        row = last


def _block(first: int, block: np.ndarray, bounds: np.ndarray, is_word: np.ndarray,
           values: np.ndarray) -> Words:
    inside = is_word[block]
    if not inside.any():
        none = np.empty(0, np.int64)
        return Words(first, np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), none, none, block)
    begins, stops = inside.copy(), inside.copy()
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(block))]
    before, after = inside[:-1].copy(), inside[1:].copy()
    before[edges - 1] = False
    after[edges - 1] = False
    begins[1:] &= ~before
    stops[:-1] &= ~after
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.cumsum(values[block] * _power(_BASE, len(block))[: len(block)], dtype=np.uint64)
    total = sums[ends - 1]
    total[1:] -= sums[starts[1:] - 1]
    if starts[0]:
        total[0] -= sums[starts[0] - 1]
    total *= _power(_BASE_INVERSE, len(block))[starts]
    return Words(first, mixed(total), np.searchsorted(starts, bounds).astype(np.int64), starts, ends, block)
