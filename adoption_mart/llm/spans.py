"""Ranges of indexes as arrays."""

from __future__ import annotations

import numpy as np


def spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indexes of the ranges that start at ``first`` and have ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
