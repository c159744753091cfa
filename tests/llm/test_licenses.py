"""Tests for license scanning, using synthetic texts and a SQL reference for license name matching."""

import random

import pytest

from abasto.llm import queries
from abasto.llm.license_templates import (
    CITATION_TEMPLATES,
    HEADER_TEMPLATES,
    MENTION_WEIGHT,
    TEMPLATES,
    FULL_TEXT_TEMPLATES,
    Template,
    read_templates,
)
from abasto.llm.licenses import find_licenses, scan_licenses
from abasto.llm.queries_sql import LICENSE_NAMES_SQL
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    query_documents,
    generate_prose,
)
from tests.support import assert_same_rows


def test_scan_licenses_handles_edge_case_corpora(corpus):
    docs, texts = corpus
    actual = collect_by_doc_id(scan_licenses(docs))
    assert {
        doc_id: (row["n_names"], row["labels"], row["score"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (2, ["mit"], MENTION_WEIGHT) if doc_id == 9 else (0, [], 0.0)
        for doc_id in texts
    }
    assert all(
        actual[doc_id]["n_words"] == 0
        for doc_id, text in texts.items()
        if not text.strip()
    )


def test_license_names_require_exact_word_match(spark):
    no_names = (0, None, None, [])
    cases = {
        "MIT_license, mit\nLICENSE; the Apache-License": (
            7,
            3,
            0,
            5,
            ["apache", "mit"],
            ["apache", "mit"],
        ),
        "GNU General Public License, version 3": (
            6,
            1,
            1,
            1,
            ["gpl"],
            ["gpl", "gpl-3.0"],
        ),
        "Apache License Version 2 1": (5, 1, 0, 0, ["apache"], ["apache"]),
        "submit license, mit licenses, mit the license": (7, *no_names, []),
        "mit\xa0license, MİT license, general public": (5, *no_names, []),
        "Licensed under CC BY-NC 4.0. All rights reserved.": (
            10,
            *no_names,
            ["all-rights-reserved", "cc-by-nc-4.0"],
        ),
    }
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, list(cases))).drop("score")
    )
    assert [tuple(actual[doc_id].values()) for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_edits_shift_votes_to_adjacent_diagonals(spark):
    words = [f"w{i}" for i in range(20)]
    cases = [
        (["x", *words], [(1, 21, 1.0)]),
        ([*words[:10], "x", "y", *words[10:]], [(0, 22, 1.0)]),
        ([*words[:6], *words[8:14], "x", *words[15:]], [(0, 18, 0.85)]),
        ([*words, *words], [(0, 20, 1.0), (20, 40, 1.0)]),
        (words[:14], [(0, 14, 0.7)]),
        (words[:13], []),
        ([*words[:10], *"abcde", *words[10:]], []),
        # Adjacent diagonals get enough votes, but the votes all cover the same few template words.
        (words[:4] * 8, []),
    ]
    docs = documents(spark, [" ".join(text) for text, _ in cases])
    matches_df = find_licenses(docs, [Template("long", " ".join(words))]).select(
        "doc_id", "start", "end", "coverage"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (n, *span) for n, (_, spans) in enumerate(cases) for span in spans
    ]


def test_full_texts_headers_and_spdx_tags_get_correct_label_and_outscore_mentions(
    spark,
):
    templates = [
        *FULL_TEXT_TEMPLATES,
        *HEADER_TEMPLATES,
        Template("bsd-3-clause", "// SPDX-License-Identifier: BSD-3-Clause"),
    ]
    docs = documents(
        spark,
        [
            f"{generate_prose(n, 30)}\n{template.text}\n{generate_prose(n, 9)}"
            for n, template in enumerate(templates)
        ],
    )
    matches = collect_by_doc_id(find_licenses(docs).filter("NOT is_name"))
    assert [matches[n]["label"] for n in range(len(templates))] == [
        template.label for template in templates
    ]
    assert all(
        row["coverage"] == 1 and row["score"] > 2 * MENTION_WEIGHT
        for row in matches.values()
    )


def test_ignores_licenses_cited_within_another_license(spark):
    texts = [
        f"{generate_prose(n, 9)} {clause.text}. {generate_prose(n, 9)}"
        for n, clause in enumerate(CITATION_TEMPLATES)
    ]
    texts.append(
        f"{CITATION_TEMPLATES[-1].text}. The server is under the GNU Affero General Public License."
    )
    matches = (
        find_licenses(documents(spark, texts))
        .filter("NOT is_name")
        .select("doc_id", "label")
        .collect()
    )
    citing_labels = [(n, clause.label) for n, clause in enumerate(CITATION_TEMPLATES)]
    assert sorted(matches) == [
        *citing_labels,
        (len(citing_labels), "agpl"),
        (len(citing_labels), "mpl-2.0"),
    ]


def test_only_non_verbatim_templates_allow_edits(spark):
    templates = [
        Template("loose", "a b c d e f"),
        Template("strict", "g h i j k l m n o p q r", is_verbatim=True),
    ]
    matches_df = find_licenses(
        documents(spark, ["a b c x d e f, g h i j k l x m n o p q r"]), templates
    )
    assert [row["label"] for row in matches_df.collect()] == ["loose"]


def test_coverage_of_edited_long_license_approximates_lcs(spark, tmp_path):
    def compute_lcs_length(words: list[str]) -> int:
        """Return the length of the longest common subsequence (LCS) of `words` and the license."""
        row = [0] * (len(license_words) + 1)
        for word in words:
            prev_row, row = row, [0]
            for i, license_word in enumerate(license_words):
                row.append(
                    prev_row[i] + 1
                    if word == license_word
                    else max(prev_row[i + 1], row[-1])
                )
        return row[-1]

    # Like a real license, this synthetic one repeats phrases and cites another license.
    clauses = (
        f"{generate_prose(n, 14)} under the terms of this license" for n in range(20)
    )
    license_words = f"{' '.join(clauses)} or the GNU Affero General Public License {generate_prose(99, 9)}".split()
    (tmp_path / "Made-Up-1.0.txt").write_text(" ".join(license_words))
    rng, copies = random.Random(1), []
    for n_edits in range(0, 24, 2):
        copy = license_words[: rng.choice([len(license_words), 350, 200])]
        for pos in sorted(rng.sample(range(5, len(copy) - 5), n_edits), reverse=True):
            copy[pos : pos + rng.randrange(3)] = ["edit"] * rng.randrange(3)
        copies.append(copy)

    docs = documents(spark, list(map(" ".join, copies)))
    matches = collect_by_doc_id(
        find_licenses(docs, [*TEMPLATES, *read_templates(tmp_path)]).filter(
            "NOT is_name"
        )
    )
    lcs_ratios = {
        n: compute_lcs_length(copy) / len(license_words)
        for n, copy in enumerate(copies)
    }
    assert {row["label"] for row in matches.values()} == {"made-up-1.0"}
    assert (
        matches.keys()
        == {n for n, ratio in lcs_ratios.items() if ratio > 0.7}
        != lcs_ratios.keys()
    )
    assert all(
        row["coverage"] == pytest.approx(lcs_ratios[n], abs=0.05)
        for n, row in matches.items()
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, ["text"]), [Template("none", "...")])


def test_license_names_match_sql_on_sample(spark, sample):
    findings = queries.license_findings(spark, sample).toArrow()
    assert_same_rows(
        findings.drop_columns(["labels", "score"]),
        query_documents(sample, LICENSE_NAMES_SQL),
    )
    for row in findings.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) == bool(row["labels"])
