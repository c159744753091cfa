"""Tests for byte-level and word-level substring deduplication, checked against brute-force window counts."""

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.llm import queries
from abasto.llm.arrays import flatten_bytes
from abasto.llm.bwt import build_indexes, round_files
from abasto.llm.queries_sql import REPEATED_WORDS_REMOVED_SQL
from abasto.llm.substring_dedup import remove_repeated_words
from abasto.llm.suffix_dedup import _extract_sites, remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    query_documents,
    generate_prose,
    patch_working_bytes,
    working_bytes_strategy,
)
from tests.support import assert_same_rows


def expected_repeated_spans(sequences: dict, window: int) -> dict[int, list[dict]]:
    def sliding_windows(sequence):
        return [
            sequence[start : start + window]
            for start in range(len(sequence) - window + 1)
        ]

    counts = Counter(
        hash(content)
        for sequence in sequences.values()
        for content in sliding_windows(sequence)
    )
    spans = {}
    for doc_id, sequence in sequences.items():
        spans[doc_id] = doc_spans = []
        for start, content in enumerate(sliding_windows(sequence)):
            if counts[hash(content)] > 1:
                if not doc_spans or doc_spans[-1]["end"] < start:
                    doc_spans.append({"start": start})
                doc_spans[-1]["end"] = start + window
    return spans


def remove_spans(sequence, spans: list[dict]) -> list:
    bounds = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(sequence),
    ]
    return [sequence[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]


def assert_bytes_removed(docs, texts: dict[int, str], window: int, **options) -> None:
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert collect_by_doc_id(remove_repeated_bytes(docs, window, **options)) == {
        doc_id: {
            "n_bytes": len(contents[doc_id]),
            "removed": spans,
            "kept": b"".join(remove_spans(contents[doc_id], spans)),
        }
        for doc_id, spans in expected_repeated_spans(contents, window).items()
    }


def assert_words_removed(docs, texts: dict[int, str], window: int, **options) -> None:
    words = {doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()}
    actual = collect_by_doc_id(remove_repeated_words(docs, window, **options))
    assert {
        doc_id: row | {"text": tuple(row["text"].encode().split())}
        for doc_id, row in actual.items()
    } == {
        doc_id: {
            "n_words": len(words[doc_id]),
            "removed": spans,
            "text": sum(remove_spans(words[doc_id], spans), ()),
        }
        for doc_id, spans in expected_repeated_spans(words, window).items()
    }


def generate_repetitive_texts(
    seed: int, alphabet: list[str], max_length: int, passage_length: int
) -> dict[int, str]:
    """Generate random texts with many coincidental repeats. A third embed the same passage in varying contexts."""
    rng = random.Random(seed)

    def random_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    passage = random_text(passage_length)
    texts = [random_text(rng.randint(0, max_length)) for _ in range(120)]
    return dict(
        enumerate(
            texts
            + [
                random_text(rng.randint(0, 9)) + passage + random_text(9)
                for _ in range(60)
            ]
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0é", max_size=12).map(str.encode), min_size=1, max_size=6),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([1, 4, 300]),
)
def test_bwt_indexes_match_sorted_suffixes_and_share_one_file_per_round(
    tmp_path_factory, collections, max_lcp
):
    temp_dir = tmp_path_factory.getbasetemp()
    with round_files(f"file:{temp_dir}") as files:
        indexes = list(
            build_indexes(
                (flatten_bytes(pa.array(strings)) for strings in collections),
                max_lcp,
                files,
            )
        )
        assert not list(temp_dir.glob("bwt-*/*"))
    for strings, index in zip(collections, indexes, strict=True):
        rows = sorted(
            (text[pos:], string_id, pos)
            for string_id, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        assert list(zip(index.string, index.offset)) == [row[1:] for row in rows]
        assert index.transform.tolist() == [
            strings[string_id][pos - 1] if pos else 0xFF for _, string_id, pos in rows
        ]
        lcp = [
            min(max_lcp, len(os.path.commonprefix([prev_row[0], row[0]])))
            for prev_row, row in zip(rows, rows[1:])
        ]
        assert index.common_prefix.tolist() == [0, *lcp]
    assert files.count == 1 + max(
        len(text) for strings in collections for text in strings
    )
    assert not list(temp_dir.glob("bwt-*"))


def collect_site_rows(texts: list[str], window: int) -> list[tuple]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "bytes": pa.array(texts, pa.string())}
    )
    return [
        row
        for columns in _extract_sites(window, [batch])
        for row in zip(*(column.tolist() for column in columns[2:]))
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aaab", max_size=30), min_size=1, max_size=3),
    st.sampled_from([1, 6]),
    working_bytes_strategy,
)
def test_each_window_belongs_to_exactly_one_site(texts, window, working_bytes):
    with patch_working_bytes(working_bytes):
        sites = collect_site_rows(texts, window)
    window_starts = [
        (doc_id, start + n)
        for doc_id, start, length, reach in sites
        for n in range(length + reach - window + 1)
    ]
    assert window_starts == [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_long_single_byte_run_yields_few_sites_and_is_fully_removed(spark):
    text = f"<{'=' * 1_500_000}>"
    assert len(collect_site_rows([text], 200)) < 6
    assert (
        collect_by_doc_id(remove_repeated_bytes(documents(spark, [text])))[0]["kept"]
        == b"<>"
    )


def test_byte_dedup_handles_edge_case_corpora(corpus):
    assert_bytes_removed(*corpus, 200)


def test_word_dedup_handles_edge_case_corpora(corpus):
    assert_words_removed(*corpus, 35)


def test_byte_dedup_boundary_conditions(spark):
    passage, other_passage = (
        generate_prose(seed, 100).encode("ascii", "ignore").decode() for seed in (3, 4)
    )
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{other_passage[:199]}>",
        f"[{other_passage[:199]}]",
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        # The last text is the concatenation of the previous two; matches must not span documents.
        passage[210:330],
        passage[330:450],
        passage[210:450],
    ]
    actual = collect_by_doc_id(remove_repeated_bytes(documents(spark, texts)))
    assert [len(text) - len(actual[n]["kept"]) for n, text in enumerate(texts)] == [
        200,
        200,
        0,
        0,
        0,
        201,
        202,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(12, ["a", "b", "é"]), (120, ["abcdefghij", "abcdefghiJ", "é" * 9])],
)
def test_byte_dedup_handles_high_frequency_anchor(spark, window, alphabet):
    texts = generate_repetitive_texts(1, alphabet, 60, 14)
    assert_bytes_removed(documents(spark, texts), texts, window, collection_pieces=4)


@pytest.mark.parametrize("window", [6, 7])
def test_word_dedup_handles_high_frequency_block(spark, window):
    texts = generate_repetitive_texts(window, ["a ", "A\n", "bé \t", "c ", "d "], 40, 9)
    assert_words_removed(documents(spark, texts), texts, window, hits_per_step=2)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    docs = documents(spark, ["1é" + "0123456789" + "ñ1", "2ĩ" + "0123456789" + "ö2"])
    actual = collect_by_doc_id(remove_repeated_bytes(docs, 10, whole_characters=True))
    assert [actual[doc_id]["kept"] for doc_id in (0, 1)] == [b"11", b"22"]


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    actual = collect_by_doc_id(
        remove_repeated_words(
            documents(spark, ["x\n\na b c  y\tz", "a\nb\nc", " a  b "]), 3
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        "x\n\ny\tz",
        "",
        " a  b ",
    ]


def test_byte_dedup_matches_brute_force_on_sample(spark, sample, sample_texts):
    contents = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = {}
    for doc_id, spans in expected_repeated_spans(contents, 200).items():
        n_bytes = len(contents[doc_id])
        remaining = b"".join(remove_spans(contents[doc_id], spans))
        counts = {
            "n_bytes": n_bytes,
            "n_removed": n_bytes - len(remaining),
            "n_spans": len(spans),
        }
        expected[doc_id] = counts | {"kept_sha256": sha256(remaining).hexdigest()}
    assert collect_by_doc_id(queries.repeated_bytes_removed(spark, sample)) == expected


def test_word_dedup_matches_sql_on_sample(spark, sample):
    assert_same_rows(
        queries.repeated_words_removed(spark, sample),
        query_documents(sample, REPEATED_WORDS_REMOVED_SQL),
    )
