"""Utilities that reduce task overhead in Python workers."""

from __future__ import annotations

import gc
import sys

import numpy as np
from pyspark import StorageLevel, cloudpickle

# RDD elements are already pickled. A serialised storage level would force every job to decompress them.
UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

_IMPORTED_OBJECTS = 20_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = 0
) -> np.ndarray:
    """Return the values at `indices`, which must be in range. NumPy's bounds check costs more than the lookup."""
    return values.take(indices, axis, mode="clip")


def freeze_worker_gc() -> None:
    """Exclude a worker's imported objects from the full garbage collection that runs after each task.

    Rescanning NumPy, Arrow and PySpark objects often takes longer than the task. Call this at the start of a task.
    """
    if len(gc.get_objects()) > _IMPORTED_OBJECTS:
        gc.freeze()
