"""Chat formatting for raw transcripts: infer speaker turns with a hidden Markov model, then render them as ChatML.

Transcripts mark speakers in many formats, use names that do not reveal the role, or sometimes omit markers. Each line
has a hidden state: its speaker's role and its phase within the turn. The observations are the features from
:mod:`abasto.llm.transcript_lines`, assumed conditionally independent given the state. For training, tasks count them
and Spark aggregates the counts. For inference, tasks run the Viterbi algorithm on many transcripts at once.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    nvl,
    replace,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from abasto.llm.arrays import to_list, lengths_to_bounds
from abasto.llm.corpus import sanitized_text
from abasto.llm.tasks import Columns, map_text_batches
from abasto.llm.transcript_lines import (
    ASSISTANT,
    FEATURE_SIZES,
    FENCED,
    FURTHER,
    N_LINE_START_TYPES,
    OPENER,
    ROLES,
    STRAY,
    SYSTEM,
    TOOL,
    UNMARKED,
    USER,
    line_features,
    marker_of,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A line's phase within its turn: a marked start after a different role, a marked start after the same role, an
# unmarked start, or a continuation. A state is ``role * _N_PHASES + phase``.
_N_PHASES = 4
_TAKES_OVER, _SPEAKS_AGAIN, _OPENS_UNMARKED, _GOES_ON = range(_N_PHASES)
_N_STATES = _N_PHASES * len(ROLES)
# The weight of the prior, as a pseudocount of lines.
_PRIOR_LINES = 20
_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class SpeakerModel:
    """HMM parameters: initial state, transition and per-feature emission log probabilities."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def likeliest_states(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each transcript's Viterbi path. Step ``t`` processes line ``t`` of every transcript that has one."""
        scores = sum(
            table.T[values] for table, values in zip(self.emissions, features.T)
        )
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = bounds[:-1][longest_first]
        n_active = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))

        backpointers = np.zeros(scores.shape, np.int8)
        scores[starts] += self.first
        for step in range(1, len(n_active)):
            lines = starts[: n_active[step]] + step
            candidate_scores = scores[lines - 1, :, None] + self.transitions
            backpointers[lines] = candidate_scores.argmax(axis=1)
            scores[lines] += candidate_scores.max(axis=1)

        states = scores.argmax(axis=1)
        for step in range(len(n_active) - 1, 0, -1):
            lines = starts[: n_active[step]] + step
            states[lines - 1] = backpointers[lines, states[lines]]
        return states


def fit_speaker_model(labelled_df: DataFrame) -> SpeakerModel:
    """Fit a model on transcripts with ``text`` and ``labels`` columns. Each label gives a line's ``role``, whether it
    ``opens`` a turn, and whether that turn ``is_marked``.

    Lines without a label or with an unknown role are skipped. With no training data, the prior trusts role aliases,
    treats the first of two names as the user, and keeps any other word before a colon as part of the content.
    """
    role_sql = f"nullif(array_position(array({', '.join(map(repr, ROLES))}), label.role), 0) - 1"
    phase_sql = f"IF(label.opens, IF(label.is_marked, {_TAKES_OVER}, {_OPENS_UNMARKED}), {_GOES_ON})"
    states = expr(
        f"transform(labels, label -> int(nvl({_N_PHASES} * ({role_sql}) + {phase_sql}, -1))) AS states"
    )
    training_df = labelled_df.select(
        sanitized_text().cast("binary").alias("bytes"), states
    )
    counts_df = map_text_batches(
        training_df, _count_batch, "table long, state long, value long, count long"
    )
    tables = _prior_counts()
    for table, state, value, count in (
        counts_df.groupBy("table", "state", "value").sum("count").collect()
    ):
        tables[table][state, value] += count * (tables[table][state, value] > 0)
    transitions = _log_probabilities(tables.pop().T)
    return SpeakerModel(
        transitions[-1], transitions[:-1], tuple(map(_log_probabilities, tables))
    )


def parse_transcripts(transcripts_df: DataFrame, model: SpeakerModel) -> DataFrame:
    """Replace each row's ``text`` with its ``turns``, each with a ``role`` and a whitespace-trimmed ``text``.

    Only markers that the model classifies as speaker markers are removed; all other words are kept. Each transcript is
    decoded as one sequence, regardless of length. Rows are parsed independently and are not deduplicated. Other columns
    are passed through unless named ``turns``. Text before the first marker becomes a regular turn. A null, empty or
    blank transcript has no turns.
    """
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in transcripts_df.drop("text", "turns").columns
    ]
    input_df = transcripts_df.select(
        struct(*passthrough_cols or [lit(0)]), sanitized_text().cast("binary")
    ).toDF("others", "bytes")

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        transcripts, features, bounds = _featurize_batch(batch)
        state_paths = np.split(model.likeliest_states(features, bounds), bounds[1:-1])
        return batch["others"], list(map(_build_turns, transcripts, state_paths))

    parsed_df = map_text_batches(
        input_df,
        parse_batch,
        StructType([input_df.schema["others"], *StructType.fromDDL(_TURNS_SCHEMA)]),
    )
    return parsed_df.select(*["others.*"] * bool(passthrough_cols), "turns")


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML. Delimiters inside a text are escaped so that it cannot inject a turn."""

    def render_turn(turn: Column) -> Column:
        text = replace(nvl(turn["text"], lit("")), lit("<|im_"), lit("<| im_"))
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def _featurize_batch(
    batch: pa.RecordBatch,
) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """Return each transcript's lines, the feature matrix of all lines, and each transcript's row offsets into it."""
    transcripts = [
        text.decode().replace("\r\n", "\n").split("\n")
        for text in to_list(batch["bytes"])
    ]
    features = np.array(
        list(chain.from_iterable(map(line_features, transcripts))), np.int8
    )
    return transcripts, features, lengths_to_bounds(list(map(len, transcripts)))


def _build_turns(lines: list[str], states: np.ndarray) -> list[tuple[str, str]]:
    turns = []
    for start, end in pairwise(
        [*np.flatnonzero(states % _N_PHASES != _GOES_ON), len(lines)]
    ):
        role, phase = divmod(states[start], _N_PHASES)
        marker_end = marker_of(lines[start]).end if phase != _OPENS_UNMARKED else 0
        if (content := "\n".join(lines[start:end])[marker_end:].strip()) or marker_end:
            turns.append((ROLES[role], content))
    return turns


def _count_batch(batch: pa.RecordBatch) -> Columns:
    """Count emissions by state and feature value, with one table per feature and a final table of transitions."""
    _, features, bounds = _featurize_batch(batch)
    states = np.full(len(features), -1)
    for (start, end), labels in zip(pairwise(bounds), batch["states"].to_pylist()):
        labels = (labels or [])[: end - start]
        states[start : start + len(labels)] = labels
    states[
        (states % _N_PHASES == _TAKES_OVER) & (features[:, 0] >= 2 * UNMARKED)
    ] += _OPENS_UNMARKED

    def get_previous_states() -> np.ndarray:
        previous_states = np.roll(states, 1)
        previous_states[bounds[:-1]] = _N_STATES
        return previous_states

    states[
        (states % _N_PHASES == _TAKES_OVER)
        & (get_previous_states() // _N_PHASES == states // _N_PHASES)
    ] += _SPEAKS_AGAIN
    values = np.column_stack([features, get_previous_states()])
    line_idx, table_idx = np.nonzero((states[:, None] >= 0) & (values >= 0))
    counts = np.zeros((values.shape[1], _N_STATES, values.max() + 1), np.int64)
    np.add.at(counts, (table_idx, states[line_idx], values[line_idx, table_idx]), 1)
    return *np.nonzero(counts), counts[counts > 0]


def _prior_counts() -> list[np.ndarray]:
    """Return pseudocounts by state: one table per feature, then one for the previous state. Zero means impossible."""
    tables = [
        np.full((_N_STATES, size), 0.1) for size in (*FEATURE_SIZES, _N_STATES + 1)
    ]
    line_starts = tables[0].reshape(len(ROLES), _N_PHASES, N_LINE_START_TYPES, 2)
    transitions = tables[-1].reshape(len(ROLES), _N_PHASES, _N_STATES + 1)
    # Treat the start of a transcript as an extra role.
    previous_role = np.arange(_N_STATES + 1) // _N_PHASES
    start_role = len(ROLES)
    typical_predecessors = {
        SYSTEM: [],
        USER: [start_role, SYSTEM, ASSISTANT],
        ASSISTANT: [USER, TOOL],
        TOOL: [],
    }

    line_starts[:, :_OPENS_UNMARKED, UNMARKED:] = line_starts[
        :, _OPENS_UNMARKED, FENCED
    ] = 0
    line_starts[:, _OPENS_UNMARKED:, UNMARKED, 0] = _PRIOR_LINES
    line_starts[:, _OPENS_UNMARKED:, [FURTHER, STRAY], 0] = line_starts[
        :, _GOES_ON, FENCED, 0
    ] = (_PRIOR_LINES / 10)
    for role, predecessors in typical_predecessors.items():
        is_same_role = previous_role == role
        is_typical = np.isin(previous_role, predecessors)
        for start_type in (role, OPENER + role):
            line_starts[role, _TAKES_OVER, start_type, 0] = line_starts[
                role, _SPEAKS_AGAIN, start_type, 1
            ] = _PRIOR_LINES
            line_starts[role, _SPEAKS_AGAIN, start_type, 0] = _PRIOR_LINES / 4
        transitions[role, _TAKES_OVER] = ~is_same_role * np.where(
            is_typical, _PRIOR_LINES, _PRIOR_LINES / 10
        )
        transitions[role, _OPENS_UNMARKED] += transitions[role, _TAKES_OVER] / 10
        transitions[role, _SPEAKS_AGAIN], transitions[role, _GOES_ON] = (
            is_same_role * _PRIOR_LINES / 4,
            is_same_role * _PRIOR_LINES,
        )
    return tables


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return np.log(
        probabilities,
        out=np.full(probabilities.shape, -np.inf),
        where=probabilities > 0,
    )
