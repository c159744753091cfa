r"""Vectorized pre-tokenization for byte-level BPE.

Texts are split into slices (pre-tokens) at the same boundaries as this regex, without running it::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, refined by the next two code points to resolve the regex's lookaheads.
This reduces the regex to an eight-state automaton. Each class is a state transition function, and composition is
associative, so a prefix scan computes the state at every position in a logarithmic number of array operations. Long
texts are scanned in chunks, carrying the final state of each chunk into the next.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from abasto.llm.arrays import to_binary_array, starts_in_chunk, chunk_slices

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Suffixes that can follow the apostrophe in a contraction.
_SHORT_CONTRACTION_SUFFIXES = ("s", "t", "m", "d")
_LONG_CONTRACTION_SUFFIXES = ("re", "ve", "ll")
# Covers the rest of the current character, the next two characters and the first byte of the one after them.
_LOOKAHEAD_BYTES = 12


class _CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LEADING_SPACE = 4  # an ASCII space followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_APOSTROPHE = 6
    LONG_APOSTROPHE = 7


class _State(IntEnum):
    BETWEEN = 0
    IN_OTHERS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_BLANKS = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_RUN_STATES = {
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
}
_CONTRACTION_STATES = {
    _CharClass.SHORT_APOSTROPHE: _State.ONE_TO_GO,
    _CharClass.LONG_APOSTROPHE: _State.TWO_TO_GO,
}


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether this code point starts a slice."""
    if state in (_State.ONE_TO_GO, _State.TWO_TO_GO):
        return _State.BETWEEN if state == _State.ONE_TO_GO else _State.ONE_TO_GO, False
    if char_class == _CharClass.BLANK:
        return _State.IN_BLANKS, state != _State.IN_BLANKS
    if char_class in (_CharClass.LEADING_SPACE, _CharClass.LAST_BLANK):
        return (
            _State.AFTER_SPACE
            if char_class == _CharClass.LEADING_SPACE
            else _State.BETWEEN
        ), True
    run_state = _RUN_STATES.get(char_class, _State.IN_OTHERS)
    if state in (run_state, _State.AFTER_SPACE):
        return run_state, False
    return _CONTRACTION_STATES.get(char_class, run_state), True


class _Automaton(NamedTuple):
    """Lookup tables for all reachable compositions of transition functions. Function id ``c`` is that of class ``c``."""

    composed: (
        np.ndarray
    )  # [first, second] -> id of the function that applies first, then second
    restart: int  # id of the function that resets the state, as at the start of a text
    final_state: np.ndarray  # [state, function] -> resulting state
    starts_slice: np.ndarray  # indexed by state * len(_CharClass) + class


def find_slice_starts(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the byte offsets at which slices start in concatenated UTF-8 texts, one chunk at a time."""
    automaton = _build_automaton()
    state = _State.BETWEEN
    for chunk in chunk_slices(len(data)):
        positions, classes, is_text_start = _classify_chunk(data, bounds, chunk)
        if len(positions):
            functions = classes.astype(np.intp)
            functions[is_text_start] = automaton.composed[
                automaton.restart, classes[is_text_start]
            ]
            prev_states = np.roll(
                automaton.final_state[state].take(
                    _prefix_scan(functions, automaton.composed)
                ),
                1,
            )
            prev_states[0], state = state, prev_states[0]
            prev_states[is_text_start] = _State.BETWEEN
            yield positions[
                automaton.starts_slice.take(prev_states * len(_CharClass) + classes)
            ]


def _classify_chunk(
    data: np.ndarray, bounds: np.ndarray, chunk: slice
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, class and start-of-text flag of each character that starts in ``chunk``."""
    window = slice(chunk.start, chunk.stop + _LOOKAHEAD_BYTES)
    char_offsets = _character_starts(data[window])
    if window.stop >= len(data):
        char_offsets = np.append(char_offsets, len(data) - chunk.start)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[
        np.searchsorted(char_offsets[:-1], starts_in_chunk(bounds, window))
    ] = is_text_start[-1] = True
    code_points = np.frombuffer(
        data[window][char_offsets[0] : char_offsets[-1]]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    in_chunk = slice(np.searchsorted(char_offsets, chunk.stop - chunk.start))
    return (
        chunk.start + char_offsets[in_chunk],
        _classify_code_points(code_points, is_text_start)[in_chunk],
        is_text_start[in_chunk],
    )


def _prefix_scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Compute all prefix compositions: compose adjacent pairs, scan them recursively, then fill in the even indices."""
    if len(functions) < 2:
        return functions
    pair_prefixes = _prefix_scan(
        composed.take(functions[:-1:2] * len(composed) + functions[1::2]), composed
    )
    even_functions = functions[2::2]
    prefixes = functions.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = composed.take(
        pair_prefixes[: len(even_functions)] * len(composed) + even_functions
    )
    return prefixes


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the class of each code point. ``is_text_start`` marks the start of each text and the end of the last."""
    classes = _build_class_table().take(code_points)
    is_blank = classes == _CharClass.BLANK
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-1])
    classes[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "),
        _CharClass.LEADING_SPACE,
        _CharClass.LAST_BLANK,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffixes, apostrophe_class in (
        (_SHORT_CONTRACTION_SUFFIXES, _CharClass.SHORT_APOSTROPHE),
        (_LONG_CONTRACTION_SUFFIXES, _CharClass.LONG_APOSTROPHE),
    ):
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = apostrophe_class
    return classes


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


@cache
def _build_class_table() -> np.ndarray:
    """Map every code point to letter, number, blank or other. Uses Arrow's Unicode tables, as Python's are older."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_character_starts(data), len(data))
    ).cast(pa.large_string())
    table = np.full(0x110000, _CharClass.OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _CharClass.NUMBER
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _CharClass.LETTER
    table[_WHITE_SPACE] = _CharClass.BLANK
    return table


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    generators = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    generators.append((_State.BETWEEN,) * len(_State))
    functions = list(generators)
    for function in functions:  # The list grows until it is closed under composition.
        functions += sorted(
            {compose(function, generator) for generator in generators} - set(functions)
        )
    function_ids = {function: i for i, function in enumerate(functions)}
    return _Automaton(
        np.array(
            [
                [function_ids[compose(first, second)] for second in functions]
                for first in functions
            ]
        ),
        len(_CharClass),
        np.array(functions, np.uint8).T.copy(),
        np.array(
            [
                _transition(state, char_class)[1]
                for state in _State
                for char_class in _CharClass
            ]
        ),
    )
