"""Tests that a span's hash depends on every byte in the span and not on the surrounding bytes."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from abasto.llm.arrays import lengths_to_bounds
from abasto.llm.rolling import span_hashes


def hashed(spans: list[bytes]) -> list[int]:
    bounds = lengths_to_bounds([len(span) for span in spans])
    return span_hashes(
        np.frombuffer(b"".join(spans), np.uint8), bounds[:-1], bounds[1:]
    ).tolist()


@given(st.lists(st.text("ab\0", max_size=30).map(str.encode), max_size=20))
def test_hashes_are_equal_iff_spans_are_equal(spans):
    assert hashed(spans) == [hashed([span])[0] for span in spans]
    assert len(set(hashed(spans))) == len(set(spans))


def test_long_span_hash_depends_on_every_byte_and_its_position():
    spans = [b"a" * pos + b"b" + b"a" * (999 - pos) for pos in range(1000)]
    assert len(set(hashed(spans))) == len(spans)
