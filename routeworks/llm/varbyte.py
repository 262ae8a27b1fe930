"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores each 32-bit integer in one to four bytes.

Lengths are stored separately from the data. Each control byte holds `length - 1` for four values, two bits
each, starting at the lowest bits. The data stream holds each value's significant bytes in little-endian order.
"""

import numpy as np

GROUP_SIZE = 4

_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
# For each control byte, a mask of which of the group's 16 bytes are stored.
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes. The value count must be a multiple of `GROUP_SIZE`."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::GROUP_SIZE] << 2 * i for i in range(GROUP_SIZE))
    return control, np.compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def data_lengths(control: np.ndarray) -> np.ndarray:
    """Return the number of data bytes for each control byte."""
    return _LENGTHS.sum(axis=1).take(control)


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode all values at once, using the mask lookup table to scatter the data bytes."""
    values = np.zeros(4 * GROUP_SIZE * len(control), np.uint8)
    values[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return values.view("<u4")
