"""Position of grid cells along a Hilbert curve of any dimension.

Cells whose positions are close are close in space, so rows sorted by position
fill blocks of small extent.  Gray-code construction after J. Skilling,
"Programming the Hilbert curve" (2004), on whole columns of cells at once.
"""

from __future__ import annotations

import numpy as np


def positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Keys of the cells (rows of coordinates from 0 to 2**bits - 1): rows of bytes
    whose order is the order along the curve."""
    axes = cells.T.astype(np.uint32)
    halves = [np.uint32(1 << b) for b in range(bits - 1, 0, -1)]
    for half in halves:
        below = half - np.uint32(1)
        for axis in axes:
            upper = (axis & half) > 0
            swap = np.where(upper, np.uint32(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.uint32)
    for half in halves:
        turn ^= np.where(axes[-1] & half, half - np.uint32(1), np.uint32(0))
    axes ^= turn
    planes = np.concatenate([(axes >> np.uint32(b)) & np.uint32(1) for b in range(bits - 1, -1, -1)])
    return np.packbits(planes.T.astype(np.uint8), axis=1)
