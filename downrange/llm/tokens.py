"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from downrange.llm.arrays import RaggedArray, sizes_to_offsets
from downrange.llm.words import decode_utf8, encode_utf8

ID_TYPE = np.dtype("<u4")

_MOST_KNOWN_WORDS = 600_000
_WORDS_PER_CALL = 200
_PROBE_TEXT = " It's  two\tlines,\r\nfor 12.50 € only... " + "a".join(
    string.punctuation
)


def default_tokenizer_file() -> Path:
    """Return the path of the end-of-word BPE tokenizer file under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


class Encoder:
    """A faster equivalent of ``Tokenizer.encode`` without added special tokens.

    If the tokenizer uses an end-of-word suffix, drops whitespace and splits on punctuation, words
    can be encoded independently. In that case each distinct word is encoded once and its token
    ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()
        self._goes_by_words = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word = _word_end_mask(self._tokenizer, suffix)
            self._is_mark = _separable_punctuation_mask(self._tokenizer)
            actual = self._encode_by_words(pa.array([_PROBE_TEXT]))
            expected = self._encode_each([_PROBE_TEXT])
            self._goes_by_words = np.array_equal(actual.values, expected.values)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        if self._goes_by_words:
            return self._encode_by_words(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _forget_words(self) -> None:
        self._words, self._ids_of_words = pa.array([], pa.string()), self._encode_each(
            []
        )

    def _encode_by_words(self, texts: pa.Array) -> RaggedArray:
        if len(self._words) > _MOST_KNOWN_WORDS:
            self._forget_words()
        word_lists = pc.ascii_split_whitespace(self._set_marks_apart(texts))
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids_of_words = _concat_ragged(
            [self._ids_of_words, self._encode_words(self._words[n_cached:])]
        )
        ids = self._ids_of_words.take(dict_encoded.indices.to_numpy()[n_cached:])
        return RaggedArray(ids.values, ids.offsets[word_lists.offsets.to_numpy()])

    def _set_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between an ASCII letter and punctuation to reduce word cardinality."""
        data = encode_utf8(texts)
        positions = np.flatnonzero(self._is_mark[data.values])
        positions = positions[
            (data.values[positions - 1] | 0x20) - np.uint8(ord("a")) < 26
        ]
        offsets = data.offsets + np.searchsorted(positions, data.offsets)
        return decode_utf8(
            RaggedArray(np.insert(data.values, positions, ord(" ")), offsets)
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        word_strings = words.to_numpy(zero_copy_only=False)
        batches = np.array_split(
            word_strings[is_alpha], len(words) // _WORDS_PER_CALL + 1
        )
        ids = [
            *map(self._encode_together, batches),
            self._encode_each(word_strings[~is_alpha]),
        ]
        return _concat_ragged(ids).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _encode_together(self, words: Sequence[str]) -> RaggedArray:
        """Encode the words as one string and split the result on end-of-word tokens.

        Every word yields at least one such token, so the split is valid if the counts match.
        Otherwise, fall back to encoding each word separately.
        """
        ids = self._encode_each([" ".join(words)]).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._encode_each(words)
        return RaggedArray(ids, np.append(0, ends))

    def _encode_each(self, texts: Sequence[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return RaggedArray(
            ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))
        )


def _word_end_mask(tokenizer: Tokenizer, suffix: str) -> np.ndarray:
    """Return a mask of end-of-word tokens, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    word_end_ids = [
        token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
    ]
    return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)


def _separable_punctuation_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of punctuation not used in any special token, indexed by byte value."""
    special_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = set(string.punctuation).difference(*special_tokens)
    return np.isin(np.arange(256), list(map(ord, punctuation)))


def _concat_ragged(parts: list[RaggedArray]) -> RaggedArray:
    sizes = np.concatenate([part.sizes for part in parts])
    return RaggedArray(
        np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
    )
