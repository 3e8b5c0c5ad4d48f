"""Token file format: ids are stored in fixed-size blocks, each transposed into separately compressed byte planes.

The high bytes of token ids vary little and the highest is constant, so byte planes compress better than raw ids.
All numbers are little-endian. The file layout is:

    chunks        four zstandard frames per block of ids, from least to most significant byte
    chunk index   the 64-bit start offset of each frame, followed by the end offset of the last
    documents     an Arrow stream with ``doc_id`` and ``n_tokens`` of each document, in order
    trailer       the offsets of the two indexes, the ids per block (64 bits each), and ``MAGIC``
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from forecourt.llm.texts import lengths_to_offsets

MAGIC = b"IDPLANE1"
ID_TYPE = np.dtype("<u4")

_NUM_PLANES = ID_TYPE.itemsize
_TRAILER_FORMAT = "<QQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def encode_file(
    ids: np.ndarray, documents: pa.Table, ids_per_block: int
) -> Iterator[bytes]:
    """Encode a token file, yielding its bytes incrementally."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frame_sizes = []
    for start in range(0, len(ids), ids_per_block):
        block = np.ascontiguousarray(ids[start : start + ids_per_block], ID_TYPE)
        for plane in block.view(np.uint8).reshape(-1, _NUM_PLANES).T:
            frame = compressor.compress(np.ascontiguousarray(plane))
            frame_sizes.append(len(frame))
            yield frame
    index = lengths_to_offsets(frame_sizes).astype("<u8")
    yield index.tobytes()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_table(documents)
    yield sink.getvalue().to_pybytes()
    yield struct.pack(
        _TRAILER_FORMAT,
        sum(frame_sizes),
        sum(frame_sizes) + index.nbytes,
        ids_per_block,
        MAGIC,
    )


class PlaneFile:
    """Random-access reader for an open token file. A corrupt file raises an error rather than returning wrong ids."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = source.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := source.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("Not a complete token file")
        index_offset, docs_offset, self._block_ids, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._source = source
        self._index = np.frombuffer(
            source.read_at(docs_offset - index_offset, index_offset), "<u8"
        ).tolist()
        self.documents = pa.ipc.open_stream(
            source.read_at(trailer_offset - docs_offset, docs_offset)
        ).read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the chunks that contain them."""
        if start == stop:
            return np.empty(0, ID_TYPE)
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(block_idx)
            for block_idx in range(first_block, (stop - 1) // self._block_ids + 1)
        ]
        return np.concatenate(blocks)[offset : offset + stop - start]

    def _block(self, block_idx: int) -> np.ndarray:
        offsets = self._index[
            block_idx * _NUM_PLANES : (block_idx + 1) * _NUM_PLANES + 1
        ]
        chunk = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            chunk[start - offsets[0] : stop - offsets[0]]
            for start, stop in zip(offsets, offsets[1:])
        )
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()
