"""Compression for arrays of mostly small integers."""

import numpy as np
import zstandard


class IntegerCodec:
    """Codec that stores each byte plane of each array as a separate entropy-coded block. Not thread-safe."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, *arrays: np.ndarray) -> bytes:
        """Compress arrays of 64-bit integers into one byte string."""
        arrays = [np.ascontiguousarray(array, "<i8") for array in arrays]
        shapes = [
            (len(array), (int(array.view("<u8").max(initial=0)).bit_length() + 7) // 8)
            for array in arrays
        ]
        stream = self._compressor.compressobj()
        parts = [bytes([len(arrays)]), np.array(shapes, "<u4").tobytes()]
        for array, (_, width) in zip(arrays, shapes):
            for plane in range(width):
                parts.append(stream.compress(array.view(np.uint8)[plane::8].tobytes()))
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, stream.flush()])

    def unpack(self, packed: bytes) -> list[np.ndarray]:
        """Decompress the output of ``pack`` into the original arrays."""
        shapes = np.frombuffer(packed, "<u4", 2 * packed[0], 1).reshape(-1, 2)
        planes = np.frombuffer(
            self._decompressor.decompressobj().decompress(packed[1 + shapes.nbytes :]),
            np.uint8,
        )
        arrays = []
        for length, width in shapes.tolist():
            array = np.zeros(length, "<i8")
            for plane in range(width):
                array.view(np.uint8)[plane::8], planes = (
                    planes[:length],
                    planes[length:],
                )
            arrays.append(array)
        return arrays
