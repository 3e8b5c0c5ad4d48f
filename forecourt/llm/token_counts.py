"""Count tokens with a byte-level BPE vocabulary, using vectorized merges.

Each task splits its texts into pre-tokens and stores the distinct ones as a ragged array of symbols. Each iteration
merges the lowest-ranked pair of every pre-token at once. The symbols left when no merge applies are its tokens.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.texts import (
    SPACE,
    from_utf8,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    to_utf8,
)

# Suffixes that the byte-level split pattern keeps together with a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example of each character class in the pattern: letter, number, other. Anything else is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class BytePairVocabulary:
    """A BPE vocabulary: the symbol id of each byte, merge pairs and their results in rank order, and special tokens."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "BytePairVocabulary":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE, to avoid miscounts."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        # Printable bytes map to themselves; the others map, in order, to code points starting at U+0100.
        alphabet = set(ByteLevel.alphabet())
        substitute_chars = iter(sorted(char for char in alphabet if ord(char) > 255))
        byte_to_char = [
            chr(byte) if chr(byte) in alphabet else next(substitute_chars)
            for byte in range(256)
        ]
        return cls(
            np.array([vocab[char] for char in byte_to_char], np.int32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            tuple(
                sorted(
                    (token["content"] for token in spec["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. A special token counts as one, and merges never cross it."""
        if not self.specials:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(
            texts, "|".join(rf"\Q{special}\E" for special in self.specials)
        )
        return pa.array(
            segment_sums(
                self._count_ordinary(segments.values) + 1, segments.offsets.to_numpy()
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8(texts)
        split_offsets = _pre_token_offsets(data, offsets)
        pre_tokens = from_utf8(data, split_offsets).dictionary_encode()
        counts = self._surviving_symbols(*to_utf8(pre_tokens.dictionary))
        return segment_sums(
            counts[pre_tokens.indices.to_numpy()],
            np.searchsorted(split_offsets, offsets),
        )

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all sequences at once and return the token count of each.

        ``ranks[i]`` is the merge rank of symbols ``i`` and ``i + 1`` within one sequence.
        """
        symbols = self.byte_symbols[data]
        counts = np.diff(offsets)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active = np.arange(len(counts))
        while len(active):
            lengths = counts[active]
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks < _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_indices = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            counts[active] -= np.diff(np.searchsorted(merge_indices, bounds))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            merge_indices = np.cumsum(keep_mask, dtype=np.int32)[merge_indices] - 1
            for changed in (merge_indices - 1, merge_indices):
                ranks[changed] = self._ranks(
                    symbols[changed], symbols.take(changed + 1, mode="wrap")
                )
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(pair_indices < 0, _NO_MERGE, pair_indices).astype(np.int32)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added. A null or empty text has 0 tokens. The
    tokenizer file is read on the driver and its vocabulary is serialized with the tasks.
    """
    vocabulary = BytePairVocabulary.load(tokenizer_path)
    return docs.withColumn(
        "n_tokens", map_texts(col("text"), "long", vocabulary.count, _CHUNK_BYTES)
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


def _drop_overlapping_merges(merge_indices: np.ndarray) -> np.ndarray:
    """Keep every other merge in a run of one repeated symbol, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
    )
    return merge_indices[(merge_indices - run_starts) & 1 == 0]


def _pre_token_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pattern splits the texts.

    Splits occur where the character class changes, with special handling for whitespace and contractions.
    """
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_whitespace = char_classes == _WHITESPACE_CLASS
    leading_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_split[leading_whitespace + 1] = data[leading_whitespace] != SPACE
    while (is_continuation_byte := data[leading_whitespace] >> 6 == 0b10).any():
        leading_whitespace -= is_continuation_byte
    is_split[leading_whitespace] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_split[matches + 1], is_split[matches + len(suffix) + 1] = False, True
    return np.flatnonzero(is_split)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to.

    Each distinct character is classified by the tokenizer library, since Unicode versions differ on what a letter is.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify_code_points(code_points: np.ndarray) -> np.ndarray:
        class_matches = [
            [
                len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1
                for example in _CHAR_CLASS_EXAMPLES
            ]
            + [True]
            for code_point in code_points
        ]
        return np.array([row.index(True) for row in class_matches], np.uint8)

    char_classes = classify_code_points(np.arange(128))[data & 127]
    non_ascii = np.flatnonzero(data > 127)
    codes, uniques = pd.factorize(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32)
    )
    char_classes[non_ascii] = classify_code_points(uniques)[codes][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes
