"""A compressed set of offsets into a text that answers "where does the n-th one lie?".

Offsets are split by their upper 16 bits into containers, each kept in the smallest of three
forms: a sorted array, a bitmap, or runs of consecutive offsets. The containers' running
cardinalities name the container that holds an offset of a given rank, and the rest of the
rank is looked up inside it.
"""

from __future__ import annotations

import numpy as np

CONTAINER_BITS = 16
BITMAP_BYTES = (1 << CONTAINER_BITS) // 8


class ArrayContainer:
    """Sorted values; two bytes each."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class BitmapContainer:
    """One bit for each possible value, and how many are set up to the end of each word."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[values] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.upto, rank, side="right"))
        rank -= int(self.upto[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[rank])


class RunContainer:
    """First value of each run of consecutive values, and how many values there are up to its end."""

    def __init__(self, values: np.ndarray):
        ends = np.flatnonzero(np.diff(values, append=-1) != 1)
        self.upto = ends + 1
        self.starts = values[np.concatenate([[0], ends[:-1] + 1])].astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.upto, rank, side="right"))
        return int(self.starts[run]) + rank - (int(self.upto[run - 1]) if run else 0)


def container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending values below 2**16."""
    runs = 1 + np.count_nonzero(np.diff(values) != 1)
    if 4 * runs < min(2 * len(values), BITMAP_BYTES):
        return RunContainer(values)
    return ArrayContainer(values) if 2 * len(values) <= BITMAP_BYTES else BitmapContainer(values)


class BoundarySet:
    """Ascending, distinct offsets of any size."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> CONTAINER_BITS
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys = high[starts]
        self.upto = np.append(starts[1:], len(offsets))
        self.containers = [container(part) for part in np.split(offsets & (1 << CONTAINER_BITS) - 1, starts[1:]) if len(part)]

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, rank: int) -> int:
        """The offset that ``rank`` others are smaller than."""
        n = int(np.searchsorted(self.upto, rank, side="right"))
        before = int(self.upto[n - 1]) if n else 0
        return (int(self.keys[n]) << CONTAINER_BITS) + self.containers[n].select(rank - before)
