"""Quality filtering with two fixed rules followed by gradient-boosted trees over document-level statistics.

The trees are trained on labelled documents with monotonic constraints: more symbols, uppercase letters or repetition
can never raise a score, and more words can never lower it. This keeps scores reasonable on out-of-distribution texts.
Scoring takes a single pass with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from abasto.llm.arrays import (
    IS_BLANK,
    to_binary_array,
    bounds_in_chunk,
    factorize,
    flatten_bytes,
    isin_sorted,
    parent_indices,
    chunk_slices,
)
from abasto.llm.boosting import BoostingParams, Forest, fit_forest
from abasto.llm.corpus import deduplicate_by_doc_id, to_utf8_bytes, sanitized_text
from abasto.llm.tasks import Columns, map_text_batches, ship_library, split_batches
from abasto.llm.words import Words

SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in a trigram that occurs more than once in the text
    "n_lines",  # non-blank lines
    "n_distinct_words",
    "n_short_words",  # words of up to three bytes, which covers most function words
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Model features as (numerator statistic, denominator statistic, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_punctuation", "word_chars", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to a class: 0 whitespace or UTF-8 continuation, 1 punctuation, 2 digit, 3 uppercase, 4 symbol, 5 other."""
    table = np.where(IS_BLANK | (np.arange(256) & 0xC0 == 0x80), 0, 5).astype(np.uint8)
    for byte_class, characters in enumerate(
        (punctuation, digits, ascii_uppercase, SYMBOLS), 1
    ):
        table[list(characters.encode())] = byte_class
    return table


_BYTE_CLASSES = _build_byte_class_table()


@dataclass(frozen=True)
class QualityRules:
    """Document quality filter that combines fixed rules with a model score.

    A text is rejected if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of its words
    are in repeated trigrams. Otherwise it is kept if its predicted probability of being good is at least ``min_score``.
    """

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``score`` and ``kept`` for every document.

        A null or empty text has no words and fails. See :mod:`abasto.llm` for how other irregular rows are handled.
        """
        ship_library(docs.sparkSession)
        return (
            deduplicate_by_doc_id(docs)
            .select("doc_id", self._verdict().alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the documents that :meth:`assess` marks as ``kept``, leaving their columns unchanged."""
        ship_library(docs.sparkSession)
        return deduplicate_by_doc_id(docs).filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        @arrow_udf(
            f"{_STATISTICS_SCHEMA}, base_failed boolean, score double, kept boolean"
        )
        def verdict(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"bytes": texts})])
            return pa.concat_arrays([self._judge(batch["bytes"]) for batch in batches])

        return verdict(sanitized_text().cast("binary"))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        stats = compute_text_statistics(texts)
        n_words = stats["n_words"]
        base_failed = (n_words < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        score = self.forest.probability(build_feature_matrix(stats))
        verdict = {
            "base_failed": base_failed,
            "score": score,
            "kept": ~base_failed & (score >= self.min_score),
        }
        return pa.record_batch(stats | verdict).to_struct_array()


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> QualityRules:
    """Fit the trees to ``labels``, whose ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    At most ``max_labels`` documents are sampled by a hash of their id, and only their statistics are collected to the
    driver. Other label values are ignored, and a document with conflicting labels counts as bad. Without labels, only
    the fixed rules reject documents.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    sample_df = (
        labels_by_doc.agg(F.min("quality").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )

    def compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["label"],
            *compute_text_statistics(batch["bytes"]).values(),
        )

    schema = f"doc_id long, label int, {_STATISTICS_SCHEMA}"
    training_data = (
        map_text_batches(
            to_utf8_bytes(docs).join(broadcast(sample_df), "doc_id"),
            compute_batch_statistics,
            schema,
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = build_feature_matrix(
        {name: training_data[name].to_numpy() for name in STATISTICS}
    )
    return QualityRules(
        fit_forest(
            features,
            training_data["label"].to_numpy(),
            [constraint for _, _, constraint in FEATURES],
            boosting,
        )
    )


def build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / (np.maximum(stats[denominator], 1) if denominator else 1)
            for name, denominator, _ in FEATURES
        ]
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the statistics of a batch of UTF-8 texts, keyed in ``STATISTICS`` order."""
    class_counts = _count_byte_classes(texts)
    words = Words.of(texts)
    line_ids, line_bounds = _encode_lines(texts, words)
    word_ids = _renumber_per_text(words.numbers(), words.bounds)

    def count_per_text(word_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(word_mask), words.bounds))

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": class_counts[:, 1:].sum(axis=1),
        "n_symbols": class_counts[:, 4],
        "n_dup_lines": np.diff(line_bounds) - _count_distinct(line_ids, line_bounds),
        "n_repeat_words": count_per_text(_in_repeated_trigram(word_ids)),
        "n_lines": np.diff(line_bounds),
        "n_distinct_words": _count_distinct(word_ids, words.bounds),
        "n_short_words": count_per_text(np.diff(words.edges) <= 3),
        "n_capitals": class_counts[:, 3],
        "n_digits": class_counts[:, 2],
        "n_punctuation": class_counts[:, 1],
    }


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    (data, bounds), counts = flatten_bytes(texts), np.zeros(6 * len(texts), np.int64)
    for chunk in chunk_slices(len(data)):
        text_indices = parent_indices(np.diff(bounds_in_chunk(bounds, chunk)))
        counts += np.bincount(
            6 * text_indices + _BYTE_CLASSES.take(data[chunk]), minlength=len(counts)
        )
    return counts.reshape(-1, 6)


def _encode_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return ids for the non-blank lines, as assigned by :func:`_renumber_per_text`, and each text's line bounds."""
    data, bounds = flatten_bytes(texts)
    # Append a newline to each text so that no line spans two texts.
    data = np.insert(data, bounds[1:], ord("\n"))
    bounds = bounds + np.arange(len(bounds))
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    original_offsets = line_offsets - np.searchsorted(bounds[1:], line_offsets, "right")
    has_word = (
        np.diff(np.searchsorted(words.starts, original_offsets.astype(np.int32))) > 0
    )
    line_bounds = np.searchsorted(line_offsets[:-1][has_word], bounds)
    return (
        _renumber_per_text(
            factorize(factorize(to_binary_array(data, line_offsets))[has_word]),
            line_bounds,
        ),
        line_bounds,
    )


def _renumber_per_text(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Renumber ``ids`` so that no two texts share one. Input and output ids are both in order of first appearance."""
    return (
        ids
        if len(bounds) == 2
        else factorize(parent_indices(np.diff(bounds)) << 32 | ids)
    )


def _count_distinct(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(np.insert(ids, 0, -1))[bounds]).astype(
        np.int64
    )


def _in_repeated_trigram(word_ids: np.ndarray) -> np.ndarray:
    """Flag the words in repeated trigrams. Texts share no word ids, so a trigram that spans texts never repeats."""
    base = int(word_ids.max(initial=0)) + 1
    trigrams = word_ids[:-2] * np.int64(base) + word_ids[1:-1]
    trigrams = (factorize(trigrams) if base**3 >> 63 else trigrams) * base + word_ids[
        2:
    ]
    repeated = np.sort(trigrams)
    repeated = repeated[1:][repeated[1:] == repeated[:-1]]
    is_repeated = np.zeros(len(word_ids), bool)
    for chunk in chunk_slices(len(trigrams)):
        is_repeated[
            chunk.start
            + np.flatnonzero(isin_sorted(trigrams[chunk], repeated))[:, None]
            + np.arange(3)
        ] = True
    return is_repeated
