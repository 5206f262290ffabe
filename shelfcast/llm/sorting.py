"""Stable argsort of integer columns at the speed of NumPy's value sort."""

from __future__ import annotations

import numpy as np

from shelfcast.tasks import take_unchecked


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of 64-bit integers by the first column, then the second, and so on.

    Sorting values is many times faster than an argsort, so the varying bits are packed above the row index into
    as few 64-bit keys as possible. The keys are then sorted from least to most significant.
    """
    row_indices = np.arange(len(columns[0]))
    index_bits = len(row_indices).bit_length()
    keys = []
    used_bits = 64
    for column in reversed(columns) if len(row_indices) else ():
        min_value = column.min()
        if remaining_bits := (int(column.max()) - int(min_value)).bit_length():
            offsets = (column - min_value).view(np.uint64)
        while remaining_bits:
            if used_bits == 64:
                keys.append(np.zeros(len(row_indices), np.uint64))
                used_bits = index_bits
            keys[-1] |= offsets << used_bits
            packed_bits = min(remaining_bits, 64 - used_bits)
            offsets >>= packed_bits
            remaining_bits = remaining_bits - packed_bits
            used_bits = used_bits + packed_bits
    order = row_indices
    for key in keys:
        key = key if order is row_indices else take_unchecked(key, order)
        key |= row_indices.view(np.uint64)
        key.sort()
        key &= (1 << index_bits) - 1
        order = (
            key.view(np.int64)
            if order is row_indices
            else take_unchecked(order, key.view(np.int64))
        )
    return order
