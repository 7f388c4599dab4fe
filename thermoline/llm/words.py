"""Words of texts as bytes, and their hashes for whole stretches of text at once."""

from __future__ import annotations

import functools

import numpy as np

#: Odd, so that its powers have inverses among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
SPACE, LINE_FEED = 32, 10


def token_bytes(text: str | None) -> bytes:
    """A text as tokens: A to Z lower-cased, every word followed by a space, then a line feed as the end.

    Words are runs of characters other than ASCII white space.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    return b" ".join([*words, b"\n"])


def token_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each token of joined ``token_bytes``, and the byte after its last."""
    stops = np.flatnonzero((raw == SPACE) | (raw == LINE_FEED))
    starts = np.concatenate([[0], stops[:-1] + 1]).astype(np.int64)
    return starts[: len(stops)], stops + (raw[stops] == LINE_FEED)


@functools.lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    grown = [np.full(length, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for g in grown:
        g[0] = 1
    return np.cumprod(grown[0]), np.cumprod(grown[1])


def token_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """63-bit hashes of byte ranges, each a polynomial in its bytes taken from running sums over all of them."""
    power, inverse = _powers(1 << (len(raw) + 1).bit_length())
    byte_values = np.random.default_rng(256).integers(0, 1 << 64, 256, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values[raw] * power[: len(raw)])])
    hashed = (sums[ends] - sums[starts]) * inverse[starts]
    return ((hashed ^ hashed >> np.uint64(29)) >> np.uint64(1)).astype(np.int64)
