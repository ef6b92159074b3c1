"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Heman, Nes and Boncz, 2006).

Each block of 128 values has the following little-endian layout:

    uint32    base: the block minimum, subtracted from every value to get its delta
    uint8     width: the number of bits needed for the chosen percentile of the deltas
    uint8     number of exceptions (deltas that need more than `width` bits)
    uint8     number of bytes used for each exception's high bits
    16*width  bytes holding the low `width` bits of every delta
    ...       for each exception, its position in the block (uint8) and its high bits
"""

import numpy as np

from tracemill.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the packed bytes and block offsets. The last block is padded with the last value."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    cutoff_rank = max(int(np.ceil(percentile / 100 * BLOCK_SIZE)), 1)
    deltas = blocks - bases[:, None]
    widths = _bit_length(sorted_blocks[:, cutoff_rank - 1] - bases)
    high_bytes = (_bit_length(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    block_indices, positions = np.divmod(
        np.flatnonzero(deltas > ((1 << widths) - 1).astype("<u4")[:, None]), BLOCK_SIZE
    )
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, high_bytes], dtype=_HEADER_DTYPE
    )
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * widths
        + exception_counts * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)] = np.frombuffer(
        headers, np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        _payload_view(data, width)[starts[has_width]] = _pack_bits(
            deltas[has_width], width
        )
    exception_offsets = _exception_offsets(headers, starts)
    high_bits = deltas[block_indices, positions] >> widths[block_indices]
    data[exception_offsets] = positions
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data, offsets


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in `starts`."""
    headers = data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    widths = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack_bits(
            _payload_view(data, width)[starts[has_width]], width
        )
    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    exception_offsets = _exception_offsets(headers, starts)
    high_bits = np.zeros(len(exception_offsets), "<u4")
    for byte in range(headers["high_bytes"].max(initial=0)):
        has_byte = headers["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype("<u4") << 8 * byte
        )
    blocks[block_indices, data[exception_offsets]] |= high_bits << widths[block_indices]
    return (blocks + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _payload_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row ``i`` is the bit-packed payload of a block with this `width` starting at byte ``i``."""
    body = data[_HEADER_DTYPE.itemsize :]
    return np.lib.stride_tricks.sliding_window_view(
        body, BLOCK_SIZE // 8 * width, writeable=data.flags.writeable
    )


def _exception_offsets(headers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = headers["exceptions"].astype(np.int64)
    list_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)
    )
    return np.repeat(list_starts, counts) + concat_ranges(
        np.zeros_like(counts), counts
    ) * np.repeat(1 + headers["high_bytes"], counts)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight values into `width` bytes, vectorized across groups."""
    lanes = np.ascontiguousarray(values.reshape(-1, 8).T) & np.uint32(2**width - 1)
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _value_byte_overlaps(width):
        packed[byte] |= (
            lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        ).astype(np.uint8)
    return packed.T.reshape(len(values), -1)


def _unpack_bits(payloads: np.ndarray, width: int) -> np.ndarray:
    packed = payloads.reshape(-1, width).T.astype(np.uint32, order="C")
    lanes = np.zeros((8, packed.shape[1]), np.uint32)
    for lane, byte, shift in _value_byte_overlaps(width):
        lanes[lane] |= packed[byte] << shift if shift >= 0 else packed[byte] >> -shift
    return (lanes & np.uint32(2**width - 1)).T.reshape(len(payloads), BLOCK_SIZE)


def _value_byte_overlaps(width: int) -> list[tuple[int, int, int]]:
    """List (value index, byte index, byte's bit offset in the value) for each overlap in a group of eight values."""
    spans = (
        (lane, range(lane * width // 8, ((lane + 1) * width + 7) // 8))
        for lane in range(8)
    )
    return [
        (lane, byte, 8 * byte - lane * width)
        for lane, byte_range in spans
        for byte in byte_range
    ]
