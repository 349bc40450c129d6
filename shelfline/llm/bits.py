"""Bitmasks for 64-bit fingerprints, represented as signed integers to match Spark's long type."""

from itertools import pairwise

BITS = [1 << bit for bit in range(63)] + [-(1 << 63)]
ALL_BITS = -1


def split_bitmask(mask: int) -> list[int]:
    """Return a single-bit mask for each set bit of ``mask``."""
    return [bit for bit in BITS if mask & bit]


def cut(mask: int, num_parts: int) -> list[int]:
    """Partition the set bits of ``mask`` into ``num_parts`` masks of nearly equal size."""
    bits = split_bitmask(mask)
    bounds = [len(bits) * part // num_parts for part in range(num_parts + 1)]
    return [sum(bits[start:end]) for start, end in pairwise(bounds)]
