"""Vectorized text processing within a task, using flat arrays and offsets to avoid per-character or per-word loops."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024
SPACE = ord(" ")


def map_texts(
    text: Column,
    result_type: str,
    func: Callable[[pa.Array], pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``chunks`` of a text column in an Arrow UDF. ``func`` must return one value per text."""

    @arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, chunk_bytes)])

    return map_chunks(make_valid_utf8(text))


def chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, treating null as empty. Memory scales with ``chunk_bytes`` or the longest text."""
    max_rows = max(1, CHUNK_ROWS * chunk_bytes // CHUNK_BYTES)
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        array = array.fill_null("").cast(pa.string())
        _, offsets = to_utf8(array)
        start = 0
        while start < len(array):
            byte_limit_idx = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1
            )
            stop = min(max(byte_limit_idx, start + 1), start + max_rows)
            yield array[start:stop]
            start = stop


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``to_utf8``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space at both ends and return the concatenated code points and per-text offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in padded])


def normalize_texts(texts: pa.Array, keep_digits: bool) -> pa.Array:
    """Lowercase texts and replace each non-word character with a space, preserving character positions."""
    digits = r"\pN" if keep_digits else ""
    data, offsets = to_utf8(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), rf"[^\x00-\x7F\pL\pM{digits}]", " "
        )
    )
    is_word_char = bytes.isalnum if keep_digits else bytes.isalpha
    table = bytes(
        byte if byte > 127 or is_word_char(bytes([byte])) else SPACE
        for byte in range(256)
    )
    return from_utf8(np.frombuffer(data.tobytes().translate(table), np.uint8), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    data, offsets = to_utf8(tokens.values)
    non_empty = np.diff(offsets) > 0
    return (
        from_utf8(data, np.append(0, offsets[1:][non_empty])),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` words, indexed by the position of its first word."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for position in range(width):
        hashes += word_hashes[position : position + num_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to boundary offsets: a cumulative sum with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``starts[i] : starts[i] + lengths[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged integer array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])
