"""Encode documents as token ids with the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from abasto.llm.arrays import (
    IS_BLANK,
    to_list,
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    starts_in_chunk,
    chunk_slices,
)
from abasto.llm.slice_cache import ID, SliceCache

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MAY_END_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_letters, ".,;:!?#$%&*")
)
_PROBE_TEXT = "It's one of the 12 345 tests,  in the end.\n\n  Größe: \t(très) , ' s ... 世界 and so on "
_WORDS_PER_CALL = 256


class CachingTokenizer:
    """Tokenizer wrapper that produces the same ids but encodes each distinct word once and caches the result.

    Texts are split between a visible character and whitespace, and between a letter and punctuation, where common
    byte-level and word tokenizers end a token anyway. If splitting changes the ids of a probe text, the wrapper falls
    back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = SliceCache(self._encode_slices)
        self.max_id = max(self._tokenizer.get_vocab().values())
        self._by_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_words = self.encode(pa.array([_PROBE_TEXT]), 0)[0].tolist() == [
            *expected_ids,
            0,
        ]
        self._cache = SliceCache(self._encode_slices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        data, bounds = flatten_bytes(texts)
        token_ids, token_bounds = self._cache.ids(
            data, bounds, self._cuts(data, bounds)
        )
        return np.insert(token_ids, token_bounds[1:], end_id), token_bounds + np.arange(
            len(token_bounds)
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        for chunk in chunk_slices(len(data)):
            is_split_point = np.zeros(len(data[chunk]), bool)
            if self._by_words:
                space_idx, punct_idx = (
                    np.flatnonzero(lookup.take(data[chunk]))
                    for lookup in (IS_BLANK, _IS_PUNCTUATION)
                )
                is_split_point[space_idx] = _follows_non_whitespace(
                    data, chunk.start + space_idx
                )
                is_split_point[punct_idx] = _IS_LETTER[
                    data[chunk.start + punct_idx - 1]
                ]
            is_split_point[starts_in_chunk(bounds, chunk)] = True
            yield chunk.start + np.flatnonzero(is_split_point)

    def _encode_slices(self, slices: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(slices)
        is_word = (
            IS_BLANK[data[bounds[:-1]]]
            & _follows_non_whitespace(data, bounds[1:])
            & self._by_words
        )
        words = slices.filter(is_word)
        non_words = to_list(slices.filter(~is_word).cast(pa.large_string()))
        non_word_encodings = self._tokenizer.encode_batch_fast(
            non_words, add_special_tokens=False
        )
        parts = [
            pa.array(
                [
                    np.array(encoding.ids, ID).tobytes()
                    for encoding in non_word_encodings
                ],
                pa.large_binary(),
            )
        ]
        parts += [
            self._encode_words(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as one concatenated text, which splits back into the same words and costs half as much."""
        encoding = self._tokenizer.encode(
            flatten_bytes(words)[0].tobytes().decode(), add_special_tokens=False
        )
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        char_bounds = lengths_to_bounds(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        return to_binary_array(
            np.array(encoding.ids, ID), np.searchsorted(token_starts, char_bounds)
        )


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    prev_bytes = data[positions - 1]
    return (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80)
        | ~_MAY_END_MULTIBYTE_SPACE[data.take(positions - 2, mode="clip")]
    )


def broadcast_tokenizer(
    spark: SparkSession, path: str | Path
) -> Callable[[], CachingTokenizer]:
    """Broadcast a tokenizer's JSON file and return a getter for the per-process instance, whose cache stays warm."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _loaded(definition.value)


@lru_cache(maxsize=1)
def _loaded(definition: str) -> CachingTokenizer:
    return CachingTokenizer(definition)
