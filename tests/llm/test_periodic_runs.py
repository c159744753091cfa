"""Tests for periodic run detection, checked against a brute-force search over every period and position."""

import random
from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.llm import queries
from abasto.llm.block_index import build_suffix_array
from abasto.llm.periodic_runs import collapse_runs, find_runs
from abasto.llm.wavelet import NOT_FOUND, WaveletTree
from tests.llm.corpora import collect_by_doc_id, documents, generate_prose


def find_runs_naive(
    words: list, min_periods: int = 4, min_words: int = 6, max_period: int = 10**9
) -> list[tuple]:
    """Return (start, length, period) for each run. Each span is reported once, with its shortest period."""
    period_by_span = {}
    for period in range(1, min(len(words) // min_periods, max_period) + 1):
        start = 0
        for is_equal, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_equal and count + period >= max(min_words, min_periods * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate randomly cut nested repeats of three symbols, so blocks occur in long arithmetic progressions."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    root = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, depth - 1)
    ]
    repeated = root * rng.choice([1, 2, 4, 5, 6, 40 if len(root) < 4 else 4])
    return repeated[rng.randrange(len(root)) :] + root[: rng.randrange(len(root))]


def compute_runs(symbols: list[int], min_periods: int, min_length: int) -> list[tuple]:
    runs = find_runs(np.array([-1, *symbols, -2]), min_periods, min_length)
    return [(start - 1, end - start, period) for start, end, period in runs.T.tolist()]


def assert_runs_collapsed(actual: dict[int, dict], texts: dict[int, str]) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = text.encode().split()
        runs = find_runs_naive(words, max_period=len(words) if len(words) < 5000 else 4)
        removed = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        assert [tuple(run.values()) for run in actual[doc_id]["runs"]] == runs
        assert actual[doc_id]["text"].encode().split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert actual[doc_id]["n_words"] == len(words)


@given(st.lists(st.integers(0, 70), min_size=1, max_size=80), st.randoms())
@settings(deadline=None)
def test_wavelet_tree_range_successors(values, rng):
    range_queries = [
        (
            *sorted(rng.choices(range(len(values) + 1), k=2)),
            lower := rng.randrange(140),
            lower + width,
        )
        for width in (0, 1, 2, 9, 200) * 4
    ]
    start, end, lower, upper = np.array(range_queries).T
    expected = [
        min((v for v in values[a:b] if low <= v < high), default=NOT_FOUND)
        for a, b, low, high in range_queries
    ]
    assert (
        WaveletTree(np.array(values))
        .successors(np.stack([start, end]), lower, upper)
        .tolist()
        == expected
    )


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_block_suffix_array_range_matches_its_occurrences(symbols):
    symbols = [*symbols, -1]
    suffix_array, levels = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for blocks in levels:
        for start, (range_start, range_end) in zip(blocks.starts, blocks.spans.T):
            block = symbols[start : start + blocks.length]
            occurrences = [
                pos
                for pos in range(len(symbols))
                if symbols[pos : pos + blocks.length] == block
            ]
            assert sorted(suffix_array[range_start:range_end]) == occurrences


def test_finds_runs_in_all_short_binary_sequences():
    sequences = [
        [*symbols, 2 + i] for i, symbols in enumerate(product((0, 1), repeat=13))
    ]
    concatenated = [symbol for sequence in sequences for symbol in sequence]
    assert compute_runs(concatenated, 3, 1) == find_runs_naive(
        concatenated, 3, 1, max_period=5
    )


@pytest.mark.parametrize("min_periods", [3, 4])
def test_finds_nested_runs_with_periodic_blocks(min_periods):
    rng = random.Random(min_periods)
    for _ in range(150):
        symbols = generate_nested_repeats(rng, 3)[:700]
        assert compute_runs(symbols, min_periods, 6) == find_runs_naive(
            symbols, min_periods, 6
        )


def test_finds_period_made_of_long_run_and_separator():
    for length, prefix_length in product(range(2, 70), (0, 5)):
        symbols = [0] * prefix_length + ([0] * length + [1]) * 4
        assert compute_runs(symbols, 4, 6) == find_runs_naive(symbols)


def test_collapse_runs_handles_edge_case_corpora(corpus):
    docs, texts = corpus
    assert_runs_collapsed(collect_by_doc_id(collapse_runs(docs)), texts)


def test_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(7)
    texts = [
        "a a a",
        "a a a",
        "",
        "a b a b",
        "a b a b",
        "x x x x x",
        "x",
        "A a A a a a",
    ]
    texts += [" ".join(map(str, generate_nested_repeats(rng, 2))) for _ in range(60)]
    assert_runs_collapsed(
        collect_by_doc_id(collapse_runs(documents(spark, texts))),
        dict(enumerate(texts)),
    )


def test_collapse_runs_preserves_whitespace_in_remaining_text(spark):
    actual = collect_by_doc_id(
        collapse_runs(
            documents(
                spark, ["  Dijo:\nsí  señor sí señor\nsí señor sí señor sí\n\nFin "]
            )
        )
    )
    assert actual[0]["text"] == "  Dijo:\nsí  señor\n\nFin "


def test_collapse_runs_handles_very_long_runs_and_periods(spark):
    root = " ".join(f"w{i}" for i in range(140_000))
    actual = collect_by_doc_id(
        collapse_runs(
            documents(
                spark, ["ja " * 300_000, f"start {root} {root} {root} {root} w0 w1 end"]
            )
        )
    )
    assert actual[0]["runs"] == [{"start": 0, "length": 300_000, "period": 1}]
    assert actual[1]["runs"] == [{"start": 1, "length": 560_002, "period": 140_000}]
    assert (actual[0]["text"], actual[1]["text"]) == ("ja ", f"start {root} end")


def test_report_selects_first_run_with_highest_exponent(spark):
    actual = collect_by_doc_id(
        queries.periodic_run_report(
            documents(
                spark,
                ["a b c " * 4 + "a - " + "x y " * 6 + "z " * 6, generate_prose(3, 9)],
            )
        )
    )
    assert actual[0] == {
        "n_runs": 3,
        "start": 14,
        "length": 12,
        "period": 2,
        "exponent_milli": 6000,
        "runs_sha256": sha256(b"0,13,3\n14,12,2\n26,6,1\n").hexdigest(),
        "collapsed_sha256": sha256(b"a b c - x y z").hexdigest(),
    }
    assert list(actual[1].values())[:6] == [
        0,
        None,
        None,
        None,
        None,
        sha256(b"").hexdigest(),
    ]
