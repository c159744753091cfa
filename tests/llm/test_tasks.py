"""Tests for the helpers shared by all corpus operators."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from abasto.llm.words import Words
from tests.llm.corpora import patch_working_bytes, working_bytes_strategy


@given(
    st.lists(st.text("aBé \n\x1c", max_size=12).map(str.encode), max_size=4),
    working_bytes_strategy,
)
def test_words_span_chunk_boundaries_but_not_text_boundaries(texts, working_bytes):
    with patch_working_bytes(working_bytes):
        words = Words.of(pa.array(texts, pa.binary()), lower_case=True)
    actual = [
        words.letters[start:end].tobytes() for start, end in pairwise(words.edges)
    ]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
        text.lower().split() for text in texts
    ]
    assert all(
        b"".join(texts).lower().startswith(word, start)
        for word, start in zip(actual, words.starts)
    )
