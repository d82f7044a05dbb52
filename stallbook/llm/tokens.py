"""Batch tokenization that caches token ids so each distinct word is tokenized only once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stallbook.llm.arrays import to_binary_array, is_whitespace, utf8_bytes

# Capacity of each worker's token id cache in words, at about 40 bytes each.
REMEMBERED_WORDS = 2_000_000

_WORDS_PER_CALL = 1024
_ID_LISTS = pa.list_(pa.uint32())


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer never merges across a transition from non-whitespace to whitespace, so
    texts are split there and the words are looked up in a cache. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _supports_wordwise_encoding(tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and per-text offsets into it."""
        data, offsets = utf8_bytes(texts)
        is_boundary = (
            _word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        all_ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])

        ids = all_ids.take(cache_indices)
        if len(all_ids) > REMEMBERED_WORDS:
            self._words, self._ids = words, ids
        elif self._by_word:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = self._tokenizer.encode_batch_fast(
            word_strings, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> Encoder:
    """Return this worker's encoder, cached across tasks."""
    # Spark already runs one task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(tokenizer_file))


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark where ASCII whitespace follows a known non-whitespace character (visible ASCII or U+00C0 to U+07FF)."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:] = (data > 0x20) & (data < 0x7F)
    is_end[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_end[:-1] &= is_whitespace(data)
    return is_end
