"""Words of Arrow text columns as 64-bit hashes, computed on whole byte blocks.

Both word definitions split at ASCII bytes only, so UTF-8 text can be split
byte by byte: every byte of a longer character is part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
#: Everything but the space and the ASCII controls from tab to carriage return.
NON_BLANK = np.array([c != 0x20 and not 0x09 <= c <= 0x0D for c in range(256)])

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)])
_EXACT_CODES = np.random.default_rng(20_231).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES = _EXACT_CODES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64, from the zeroth on."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, UTF-8 bytes, row offsets)`` of consecutive rows.

    A block holds ``max_bytes`` at most, or one longer text. Null is empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first byte of each word, the byte after its last, and the word offsets of the rows."""
    is_word = np.zeros(len(data) + 2, bool)
    is_word[1:-1] = inside[data]
    begins = is_word[1:] & ~is_word[:-1]
    ends = is_word[:-1] & ~is_word[1:]
    # A word that reaches the end of its row ends there, and the next row begins a new one.
    joined = offsets[is_word[offsets] & is_word[offsets + 1]]
    begins[joined] = ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, ASCII capitals lowered unless ``exact``, and the word offsets of the rows.

    ``inside`` says of every byte value whether it is part of a word. Equal
    words have equal hashes; a text of any length takes bounded scratch space
    besides its words, since it is cut at word ends.
    """
    byte_codes = _EXACT_CODES if exact else _BYTE_CODES
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(~inside[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(len(data), end + BLOCK_BYTES)
        part = data[at:end]
        is_word = inside[part]
        begins = is_word.copy()
        begins[1:] &= ~is_word[:-1]
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[rows] = is_word[rows]
        found = np.flatnonzero(begins)
        if len(found):
            codes = np.where(is_word, byte_codes[part], np.uint64(0))
            codes *= powers(_BASE, len(part))[: len(part)]
            hashes.append(mixed(np.add.reduceat(codes, found) * powers(_BASE_INVERSE, len(part))[found]))
            starts.append(found + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, also across rows."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    n = len(words) - length + 1
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mixed(total)
