"""CRC-32 of many byte strings at once, and of strings put together from parts.

A checksum's state is linear in the bytes and in the state before them, so the
state after two parts follows from those of the parts and the second's length.
"""

from __future__ import annotations

from functools import cache

import numpy as np

START = np.uint32(0xFFFFFFFF)
_POLYNOMIAL = 0xEDB88320


def _byte_states() -> np.ndarray:
    states = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        states = (states >> np.uint32(1)) ^ np.where(states & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return states


_BYTES = _byte_states()


def _applied(steps: np.ndarray, states: np.ndarray, first: np.ndarray | int = 0) -> np.ndarray:
    """The states after the steps whose table of 4 times 256 entries begins at ``first``."""
    flat = steps.ravel()
    out = flat[first + (states & 255)]
    for place in (1, 2, 3):
        out ^= flat[first + 256 * place + (states >> np.uint32(8 * place) & 255)]
    return out


@cache
def _steps(level: int) -> np.ndarray:
    """What 0 to 255 times 256**level zero bytes make of each value of each byte of a state."""
    same = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    once = _BYTES[same & 255] ^ (same >> np.uint32(8)) if level == 0 else _applied(_steps(level - 1)[1], _steps(level - 1)[255])
    tables = [same]
    for _ in range(255):
        tables.append(_applied(once, tables[-1]))
    return np.array(tables)


@cache
def _late_bytes() -> np.ndarray:
    """What each byte adds to a state that 0 to 255 other bytes reach after it."""
    return np.array([_applied(steps, _BYTES) for steps in _steps(0)]).ravel()


def advanced(states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The states after as many more zero bytes."""
    level = 0
    while level == 0 or (lengths >> 8 * level).any():
        states = _applied(_steps(level), states, (lengths >> 8 * level & 255) * 1024)
        level += 1
    return states


def spaced(states: np.ndarray) -> np.ndarray:
    """The states after one more space."""
    return _BYTES[(states ^ 32) & 255] ^ (states >> np.uint32(8))


def parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the bytes of each part add to a state that has passed its length in zero bytes.

    The parts follow each other and none is empty.
    """
    if not len(starts):
        return np.empty(0, np.uint32)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum(), dtype=np.int32)
    after = np.repeat((first + sizes - 1).astype(np.int32), sizes) - place
    place += np.repeat((starts - first).astype(np.int32), sizes)
    added = _late_bytes()[((after & 255) << 8) + data[place]]
    far = np.flatnonzero(after > 255)
    if len(far):
        added[far] = advanced(added[far], after[far] & ~255)
    return np.bitwise_xor.reduceat(added, first)
