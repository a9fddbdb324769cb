"""Integer array compression for storage and shuffles."""

from functools import cache

import numpy as np
import zstandard


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    num_planes = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_matrix = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    stream = _get_compressor().compressobj(size=num_planes * len(byte_matrix))
    chunks = [bytes([num_planes])]
    for plane_idx in range(num_planes):
        chunks.append(stream.compress(byte_matrix[:, plane_idx].tobytes()))
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def decompress_ints(data: bytes) -> np.ndarray:
    """Decompress the output of `compress_ints` into a flat array."""
    planes = np.frombuffer(_get_decompressor().decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    byte_matrix = np.zeros((planes.shape[1], 8), np.uint8)
    for plane_idx, plane in enumerate(planes):
        byte_matrix[:, plane_idx] = plane
    return byte_matrix.view("<i8").ravel()


def compress_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress signed integers. Works best on slowly changing values."""
    return compress_ints(zigzag_encode(np.diff(values, prepend=0)))


def decompress_deltas(data: bytes) -> np.ndarray:
    """Restore the original values from the output of `compress_deltas`."""
    return np.cumsum(zigzag_decode(decompress_ints(data)))


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map 0, -1, 1, -2, ... to 0, 1, 2, 3, ..."""
    return values << 1 ^ values >> 63


def zigzag_decode(encoded: np.ndarray) -> np.ndarray:
    """Restore signed integers from the output of `zigzag_encode`."""
    return encoded >> 1 ^ -(encoded & 1)


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _get_decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
