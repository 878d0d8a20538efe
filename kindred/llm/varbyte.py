"""Stream VByte: byte-aligned variable-length integers with separate control bytes (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. A control byte stores the byte lengths of four
integers, each minus one, in two bits apiece starting from the lowest bits. Decoding never has to inspect a
data byte to locate the next integer, so it reduces to a table lookup, a prefix sum and a gather.
"""

import numpy as np

from kindred.llm.arrays import lengths_to_offsets

GROUP_SIZE = 4

# For each control byte: the byte lengths of its four integers, and the masks that extract them from 32-bit words.
BYTE_LENGTHS = (
    1 + ((np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE)) & 3)
).astype(np.uint8)
MASKS = (256 ** BYTE_LENGTHS.astype(np.int64) - 1).astype(np.uint32)

# For each control byte: which of the 16 bytes of its four 32-bit integers are stored, and how many.
STORED_BYTE_MASK = (np.arange(4) < BYTE_LENGTHS[:, :, None]).reshape(256, -1)
GROUP_BYTES = BYTE_LENGTHS.sum(axis=1, dtype=np.uint8)


def encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode integer sequences as (control bytes, control offsets, data bytes, data offsets).

    Offsets are per sequence. Each sequence is zero-padded to a multiple of four values so that it can be
    decoded independently.
    """
    padding = -np.diff(offsets) % GROUP_SIZE
    values = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], padding), 0
    )
    length_codes = sum(
        (values > limit).view(np.uint8) for limit in (0xFF, 0xFFFF, 0xFFFFFF)
    ).reshape(-1, GROUP_SIZE)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = values.view(np.uint8)[STORED_BYTE_MASK.take(control, axis=0).ravel()]
    control_offsets = lengths_to_offsets(n_groups(np.diff(offsets)))
    return (
        control,
        control_offsets,
        data,
        lengths_to_offsets(GROUP_BYTES.take(control))[control_offsets],
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode consecutive sequences of the given `lengths` into a flat array, dropping the padding."""
    # A strided view with one overlapping 32-bit word starting at each data byte.
    words = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(3, np.uint8)]), strides=1
    )
    starts = lengths_to_offsets(BYTE_LENGTHS.take(control, axis=0).ravel())[:-1]
    values = words[starts] & MASKS.take(control, axis=0).ravel()
    padding = -lengths % GROUP_SIZE
    return np.delete(
        values,
        np.repeat(lengths_to_offsets(lengths)[1:], padding) + np.arange(padding.sum()),
    )


def n_groups(lengths: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each sequence length."""
    return (lengths + GROUP_SIZE - 1) // GROUP_SIZE
