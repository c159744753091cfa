"""Tests for quality filtering: statistics against Python and SQL, boosted trees on constraints and held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from abasto.llm import queries
from abasto.llm.boosting import BoostingParams, fit_forest
from abasto.llm.corpus import read_table
from abasto.llm.quality import fit_quality_rules, compute_text_statistics
from abasto.llm.queries_sql import QUALITY_STATISTICS_SQL
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    query_documents,
    patch_working_bytes,
    working_bytes_strategy,
)
from tests.support import assert_same_rows


def counted(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + n
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_short_words": sum(len(word.encode()) <= 3 for word in words),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def labelled(spark, values_sql: str = "(1, 1) AS labels(doc_id, quality) LIMIT 0"):
    return spark.sql(f"SELECT * FROM VALUES {values_sql}")


@given(
    st.lists(st.text("aaB   \n\n\r\xa0é🙂#<.", max_size=40), min_size=1, max_size=5),
    working_bytes_strategy,
)
def test_batch_statistics_match_per_text_reference(texts, working_bytes):
    with patch_working_bytes(working_bytes):
        stats = compute_text_statistics(pa.array(texts))
    for i, expected in enumerate(map(counted, texts)):
        assert {name: stats[name][i] for name in expected} == expected


def test_counts_repeated_trigrams_when_word_ids_exceed_21_bits():
    stats = compute_text_statistics(
        pa.array([" ".join(map(str, [*range(2_200_000), 5, 6, 7, 9]))])
    )
    assert (stats["n_distinct_words"][0], stats["n_repeat_words"][0]) == (2_200_000, 6)


def test_monotonic_constraints_hold_regardless_of_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0
    ).astype(int)

    def compute_slopes(forest, feature: int) -> np.ndarray:
        grid = np.repeat(rng.random((100, 1, 3)), 50, axis=1)
        grid[:, :, feature] = np.linspace(-1, 2, 50)
        return np.diff(forest.probability(grid.reshape(-1, 3)).reshape(100, 50))

    constrained, unconstrained = (
        fit_forest(features, labels, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_slopes(constrained, 0).min() >= -1e-12
        and compute_slopes(constrained, 0).max() > 0
    )
    assert (
        compute_slopes(constrained, 1).max() <= 1e-12
        and compute_slopes(constrained, 1).min() < 0
    )
    assert (
        compute_slopes(unconstrained, 0).min() < 0
        and ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.95
    )


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(2).random((200, 2))
    forest = fit_forest(
        features,
        (features[:, 0] > features[:, 1]).astype(int),
        [0, 0],
        BoostingParams(trees=5),
    )
    for row, probability in zip(features, forest.probability(features)):
        margin = forest.bias
        for node in forest.roots:
            while forest.left[node] != node:
                node = forest.left[node] + (
                    row[forest.feature[node]] > forest.threshold[node]
                )
            margin += forest.value[node]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_quality_rules_handle_edge_case_corpora_and_labels(spark, corpus):
    docs, texts = corpus
    labels_sql = "(4, 1), (4, 1), (5, 1), (6, 1), (8, 0), (8, 1), (9, NULL), (NULL, 0), (77, 0) AS labels(doc_id, quality)"
    rules = fit_quality_rules(docs, labelled(spark, labels_sql))
    actual = collect_by_doc_id(rules.assess(docs))
    assert actual.keys() == texts.keys()
    assert all(
        counted(text).items() <= actual[doc_id].items()
        for doc_id, text in texts.items()
    )

    filtered_df = rules.keep(docs)
    assert filtered_df.columns == docs.columns
    assert collect_by_doc_id(filtered_df).keys() == {
        doc_id for doc_id in actual if actual[doc_id]["kept"]
    }
    assert collect_by_doc_id(filtered_df).keys() == {4, 5, 6, 2**63 - 1} & set(texts)


def test_base_rules_apply_exact_thresholds_without_labels(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["la"] * n_repeated + [f"w{i}" for i in range(n_unique)])

    docs = documents(
        spark,
        [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)],
    )
    actual = collect_by_doc_id(fit_quality_rules(docs, labelled(spark)).assess(docs))
    assert [actual[doc_id]["kept"] for doc_id in range(4)] == [False, True, True, False]


def test_predictions_match_held_out_labels(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    rules = fit_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    rows = (
        rules.assess(docs)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row["quality"] == 0 for row in rows) >= 5
    assert np.mean([row["kept"] == row["quality"] for row in rows]) >= 0.98


def test_statistics_match_sql_on_sample(spark, sample):
    verdicts_df = queries.quality_verdicts(spark, sample)
    assert_same_rows(
        verdicts_df.drop("kept", "score"),
        query_documents(sample, QUALITY_STATISTICS_SQL),
    )
