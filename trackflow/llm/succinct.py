"""Compressed integer sequences: varint encoding for transfer, and Elias-Fano encoding for search."""

import numpy as np

from trackflow.llm.corpus import lengths_to_offsets


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers from 0 to 2**63 - 1 as unsigned LEB128 varints. Return the bytes and each integer's offset."""
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        data[positions] = values & 127
        pending = np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`encode_varints`."""
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.int64)
    sizes = np.diff(last_positions, prepend=-1)
    pending = np.flatnonzero(sizes > 1)
    for offset in range(1, sizes.max(initial=0)):
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - offset] & 127
        )
        pending = pending[sizes[pending] > offset + 1]
    return values


def encode_elias_fano(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing integer sequence in about ``2 + log2(largest / count)`` bits per value.

    Each value's low bits are stored verbatim. Its high bits are encoded by setting bit ``high + index`` of a bitmap.
    """
    count = len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1)
    low_bytes = (
        (values & (1 << width) - 1).astype("<u8").view(np.uint8).reshape(count, 8)
    )
    low = np.packbits(
        np.unpackbits(low_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    )
    high = np.zeros(count + (values[-1] >> width) + 1, bool)
    high[(values >> width) + np.arange(count)] = True
    # The padding lets the low bits of the last value be read as a full 64-bit word.
    return b"".join([np.array([count, width], "<i8"), low, bytes(8), np.packbits(high)])


class EliasFano:
    """Vectorised random access and successor search over the output of :func:`encode_elias_fano`.

    The low bits, which make up most of the data, are read in place. Only the high bits are indexed in memory.
    """

    def __init__(self, encoded: np.ndarray):
        count, self._width = encoded[:16].view("<i8").tolist()
        low_size = -(-count * self._width // 8)
        self._low_words = np.ndarray(low_size + 1, "<i8", encoded, 16, (1,))
        high = np.unpackbits(encoded[24 + low_size :]).view(bool)
        self._high = np.flatnonzero(high) - np.arange(count)
        zero_positions = np.flatnonzero(~high)
        self._bucket_start = np.concatenate(
            [[0], zero_positions - np.arange(len(zero_positions)), [count]]
        )

    def __len__(self) -> int:
        return len(self._high)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high[indices] << self._width | self._low(indices)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element not less than each value, or the sequence length if there is none."""
        buckets = np.minimum(values >> self._width, len(self._bucket_start) - 2)
        lower_bounds = self._bucket_start[buckets]
        sizes = self._bucket_start[buckets + 1] - lower_bounds
        # Sort the binary searches by iteration count so that the unfinished ones always form a suffix.
        iterations = np.frexp(sizes.astype(np.float32))[1].astype(np.uint8)
        order = np.argsort(iterations, kind="stable")
        indices = lower_bounds[order]
        sizes = sizes[order]
        targets = values[order] & (1 << self._width) - 1
        for num_done in np.cumsum(np.bincount(iterations))[:-1]:
            half = sizes[num_done:] >> 1
            indices[num_done:] += (
                self._low(indices[num_done:] + half) < targets[num_done:]
            ) * (sizes[num_done:] - half)
            sizes[num_done:] = half
        lower_bounds[order] = indices
        return lower_bounds
