"""Texts to token ids with the ``tokenizers`` library, asking it about each word only once where that is exact."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forecourt.llm.texts import lengths_to_offsets, split_words

REMEMBERED_WORDS = 1_000_000

_TEXTS_AT_ONCE = 64
_WORDS_PER_TEXT = 32
_SEPARATOR = "\x01"
_PROBE = "It's 12 o'clock,\t(Tea \n time)  é ."


class TextEncoder:
    """Encodes without added special tokens, truncation or padding.

    A tokenizer that drops white space gives a word the same ids wherever it stands. For such a one, the ids of up to
    ``REMEMBERED_WORDS`` words are kept and reused. Any other gets whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, but the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = self._ask(self._words)
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._by_word = self._drops_white_space()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if not self._by_word:
            return self._ask(texts)
        words, offsets = split_words(texts)
        known = len(self._words)
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._ask_words(numbered.dictionary[known:])]
        )
        self._words, self._word_ids = (
            numbered.dictionary[:REMEMBERED_WORDS],
            word_ids[:REMEMBERED_WORDS],
        )
        found = word_ids.take(numbered.indices[known:])
        return pa.ListArray.from_arrays(found.offsets.take(offsets), found.values)

    def _ask_words(self, words: pa.Array) -> pa.ListArray:
        """``_ask``, with several words in a text, since the library spends most of its time per text.

        A rare character ends each word. If its token turns up anywhere else, the words are asked for one by one.
        """
        ended = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        bounds = np.append(
            np.arange(0, len(words), _WORDS_PER_TEXT), len(words)
        ).astype(np.int32)
        ids = self._ask(
            pc.binary_join(pa.ListArray.from_arrays(bounds, ended), " ")
        ).values.to_numpy()
        separates = np.isin(ids, self._separator_ids)
        if len(self._separator_ids) != 1 or separates.sum() != len(words):
            return self._ask(words)
        ends = np.flatnonzero(separates) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids[~separates]
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            batch = (
                texts[start : start + _TEXTS_AT_ONCE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                each.ids
                for each in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            lengths += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(ids)
        )

    def _drops_white_space(self) -> bool:
        added = self._tokenizer.get_added_tokens_decoder().values()
        blank, whole, *words = self._ask(
            pa.array([" \t\n\v\f\r ", _PROBE, *_PROBE.split()])
        ).to_pylist()
        spans_words = any(token.content.split() != [token.content] for token in added)
        splits = self._tokenizer.pre_tokenizer is not None
        return (
            splits
            and not blank
            and not spans_words
            and whole == list(chain.from_iterable(words))
        )
