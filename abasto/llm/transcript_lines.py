"""Feature extraction for transcript lines: an optional leading speaker marker and a few other features.

A marker is a line prefix such as ``Name:``, ``### Name:``, ``**Name:**``, ``[Name]`` or ``<Name>``, optionally after a
timestamp. The model decides whether it names a speaker or is part of the content, as in "Warning: ...".
"""

import re
from collections import Counter
from itertools import chain, repeat
from typing import NamedTuple

# The roles and their common aliases in transcripts.
ROLE_ALIASES = {
    "system": ("system", "instructions", "context", "sistema"),
    "user": ("user", "human", "customer", "question", "q", "usuario", "cliente"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "response",
        "a",
        "asistente",
    ),
    "tool": ("tool", "function", "observation", "herramienta"),
}
ROLES = tuple(ROLE_ALIASES)
SYSTEM, USER, ASSISTANT, TOOL = range(len(ROLES))

# Line start types other than a role alias: a name that appears only in the first marker; the first, second or an
# additional speaker; a name that is unlikely to be a speaker; no marker; or a line inside a code fence.
OPENER, FIRST, SECOND, FURTHER, STRAY, UNMARKED, FENCED = range(
    len(ROLES), len(ROLES) + 7
)
N_LINE_START_TYPES = FENCED + 1

_N_LENGTH_BUCKETS = 12
_LINE_ENDING_CODES = {"?": 1, ".": 2, ":": 3}
# The cardinality of each feature returned by :func:`line_features`.
FEATURE_SIZES = (
    2 * N_LINE_START_TYPES,
    2,
    4,
    _N_LENGTH_BUCKETS,
    len(_LINE_ENDING_CODES) + 1,
)

_ROLE_BY_ALIAS = {
    alias: role
    for role, aliases in enumerate(ROLE_ALIASES.values())
    for alias in aliases
}
_NAME_PATTERN = r"([^\W\d_]\w{0,19}(?: [A-Z\d]\w{0,19})?)"
_TIME_PATTERN = r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
_MARKER_PATTERN = re.compile(
    rf"{_TIME_PATTERN}(?:(?:#{{1,4}} )?\**{_NAME_PATTERN}\**:\**|\[{_NAME_PATTERN}\]:?|<\|?{_NAME_PATTERN}\|?>)(?=\s|\Z)"
)
_NON_PUNCTUATION_PATTERN = re.compile(r"[\w ]+")


class SpeakerMarker(NamedTuple):
    """A parsed marker: its lowercase ``name``, its punctuation (``shape``), and its ``end`` offset in the line."""

    name: str
    shape: str
    end: int


def marker_of(line: str) -> SpeakerMarker | None:
    match = _MARKER_PATTERN.match(line)
    return match and SpeakerMarker(
        match[match.lastindex].lower(),
        _NON_PUNCTUATION_PATTERN.sub("", match[0]),
        match.end(),
    )


def line_features(lines: list[str]) -> list[tuple[int, ...]]:
    """Return five categorical features for each line.

    They are: the start type, combined with whether the previous speaker repeats; whether the marker has an unusual
    shape; whether the line is first or follows an empty line, combined with whether the transcript has any empty lines;
    the length bucket; and the code of the last character.
    """
    markers = list(map(marker_of, lines))
    fenced_indices = _find_fenced_lines(lines, markers)
    unfenced_markers = [
        marker
        for index, marker in enumerate(markers)
        if marker and index not in fenced_indices
    ]
    ((dominant_shape, _),) = Counter(
        marker.shape for marker in unfenced_markers
    ).most_common(1) or [(None, 0)]
    speaker_types = _index_speakers(unfenced_markers, dominant_shape)
    has_empty_lines = "" in lines

    features, last_speaker = [], None
    for index, (line, marker, prev_line) in enumerate(
        zip(lines, markers, chain([""], lines))
    ):
        has_unusual_shape = marker is not None and marker.shape != dominant_shape
        if index in fenced_indices or not marker:
            start_type = FENCED if index in fenced_indices else UNMARKED
        else:
            start_type = _ROLE_BY_ALIAS.get(
                marker.name,
                STRAY if has_unusual_shape else speaker_types.get(marker.name, STRAY),
            )
        is_same_speaker = start_type < STRAY and marker.name == last_speaker
        last_speaker = marker.name if start_type < STRAY else last_speaker
        length_bucket = min(len(line).bit_length(), _N_LENGTH_BUCKETS - 1)
        ending_code = _LINE_ENDING_CODES.get(line[-1:], 0)
        features.append(
            (
                2 * start_type + is_same_speaker,
                has_unusual_shape,
                2 * (not prev_line) + has_empty_lines,
                length_bucket,
                ending_code,
            )
        )
    return features


def _find_fenced_lines(
    lines: list[str], markers: list[SpeakerMarker | None]
) -> set[int]:
    """Return the indices of lines inside code fences, including each closing line. Unclosed fences are ignored."""
    fenced_indices, fence_start = set(), None
    for index, (line, marker) in enumerate(zip(lines, markers)):
        if fence_start is not None and line.strip() == "```":
            fenced_indices.update(range(fence_start + 1, index + 1))
            fence_start = None
        elif line[marker.end if marker else 0 :].lstrip().startswith("```"):
            fence_start = index
    return fenced_indices


def _index_speakers(
    markers: list[SpeakerMarker], dominant_shape: str | None
) -> dict[str, int]:
    """Map likely speakers to line start types in order of first appearance. Names seen once are only a fallback."""
    explicit_roles = {_ROLE_BY_ALIAS.get(marker.name) for marker in markers}
    available_types = [
        start_type
        for role, start_type in ((USER, FIRST), (ASSISTANT, SECOND))
        if role not in explicit_roles
    ]
    name_counts = Counter(
        marker.name
        for marker in markers
        if marker.shape == dominant_shape and marker.name not in _ROLE_BY_ALIAS
    )
    speaker_types = {}
    if (
        len(available_types) == 2 < len(name_counts)
        and name_counts[markers[0].name] == 1
    ):
        speaker_types[markers[0].name] = OPENER
        del name_counts[markers[0].name]
    speakers = [
        name for name, count in name_counts.items() if count > 1 and available_types
    ]
    if len(speakers) < len(available_types) == 2 <= len(name_counts):
        speakers = list(name_counts)
    return speaker_types | dict(zip(speakers, chain(available_types, repeat(FURTHER))))
