"""Tests for sequence packing: tokenizer parity, subset sums against brute force, and layout invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from abasto.llm import queries, slice_cache
from abasto.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    minimum_slack_patterns,
    pack,
)
from abasto.llm.tasks import resolve_tokenizer_file
from abasto.llm.tokenizing import CachingTokenizer
from tests.llm.corpora import (
    pack_token_ids,
    generate_prose,
    tokenize,
    patch_working_bytes,
    working_bytes_strategy,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def expected_pieces(
    texts: dict[int, str], capacity: int
) -> dict[tuple[int, int], tuple[int, list[int]]]:
    pieces = {}
    for doc_id, text in texts.items():
        ids = [*tokenize(BYTES, text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            pieces[doc_id, piece] = (
                max(0, end - capacity),
                ids[max(0, end - capacity) : end],
            )
    return pieces


def validate_sequence_sizes(rows: list[dict], capacity: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous and fit within `capacity`, and return the sequence sizes."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == sizes[row["sequence_id"]]
        sizes[row["sequence_id"]] += row["length"]
    assert list(sizes) == list(range(len(sizes))) and all(
        size <= capacity for size in sizes.values()
    )
    return list(sizes.values())


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def caching(request):
    return request.param, CachingTokenizer(
        resolve_tokenizer_file(request.param).read_text()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a'sΣ   \n\t\x85\xa0 　\x1cé1.🙂́", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_word_caching_preserves_token_ids(caching, texts):
    name, tokenizer = caching
    ids, bounds = tokenizer.encode(pa.array(texts, pa.string()), 7)
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        [*tokenize(name, t), 7] for t in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("a's  \n\xa0　é1.🙂", max_size=20), max_size=3),
    working_bytes_strategy,
)
def test_chunked_encoding_preserves_token_ids(caching, texts, working_bytes):
    name, tokenizer = caching
    with patch_working_bytes(working_bytes):
        ids, bounds = tokenizer.encode(pa.array(texts, pa.string()), 7)
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        [*tokenize(name, t), 7] for t in texts
    ]


def test_full_cache_preserves_token_ids(caching, monkeypatch):
    monkeypatch.setattr(slice_cache, "_MAX_ENTRY_BYTES", 2000)
    name, tokenizer = caching
    for text in (generate_prose(seed, 40) for seed in range(5)):
        assert tokenizer.encode(pa.array([text]), 7)[0].tolist() == [
            *tokenize(name, text),
            7,
        ]


def test_encodes_whole_text_when_tokens_span_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert CachingTokenizer(tokenizer.to_str()).encode(pa.array(["e e"]), 7)[
        0
    ].tolist() == [2, 0, 7]


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_beats_first_fit_decreasing():
    # First-fit decreasing pairs 5 with 4 and needs a third sequence.
    patterns = minimum_slack_patterns(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert [(sorted(pattern.elements()), repeats) for pattern, repeats in patterns] == [
        ([2, 3, 5], 1),
        ([2, 4, 4], 1),
    ]


def test_plan_for_trillion_pieces_is_compact_and_uses_each_piece_once():
    rng = random.Random(1)
    histogram = {length: rng.randint(1, 2 * 10**9) for length in range(1, 1025)}
    patterns = list(minimum_slack_patterns(histogram, 1024))
    used = Counter()
    for pattern, repeats in patterns:
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == histogram and len(patterns) < 3 * 1024


def test_packs_edge_case_corpora_without_losing_tokens(corpus):
    docs, texts = corpus
    packed_df = pack(
        tokenize_and_split(docs, resolve_tokenizer_file(BYTES), 64, end_id=2), 64
    )
    rows = packed_df.toArrow().to_pylist()
    expected = expected_pieces(texts, 64)
    assert len(rows) == len(expected)
    for row in rows:
        start, ids = expected[row["doc_id"], row["piece"]]
        assert (row["start"], row["length"], row["ids"]) == (
            start,
            len(ids),
            pack_token_ids(ids),
        )

    sequences = {
        row["sequence_id"]: row
        for row in assemble_sequences(packed_df).toArrow().to_pylist()
    }
    assert [
        sequences[i]["n_tokens"] for i in range(len(sequences))
    ] == validate_sequence_sizes(rows, 64)
    assert all(
        sequences[row["sequence_id"]]["ids"].startswith(row["ids"], 4 * row["offset"])
        for row in rows
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, 4, 3) AS length",
        "-1 AS offset",
        "'mine' AS rank",
    )
    single_partition, multi_partition = (
        sorted(pack(pieces_df.repartition(n), 10).collect()) for n in (1, 5)
    )
    assert single_partition == multi_partition and single_partition[0]["rank"] == "mine"
    assert (
        validate_sequence_sizes([row.asDict() for row in single_partition], 10)
        == [10] * 1000
    )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            spark.sql(
                "VALUES (1, 0, 11), (2, 0, NULL), (3, 0, 10) AS pieces(doc_id, piece, length)"
            ),
            10,
        )


def test_packing_is_near_optimal_on_sample(spark, sample, sample_texts):
    rows = queries.packed_sequences(spark, sample).toArrow().to_pylist()
    assert {
        (row["doc_id"], row["piece"]): (row["start"], row["length"], row["ids_crc32"])
        for row in rows
    } == {
        key: (start, len(ids), crc32(pack_token_ids(ids)))
        for key, (start, ids) in expected_pieces(sample_texts, 1024).items()
    }
    sizes = validate_sequence_sizes(rows, 1024)
    lower_bound = max(sum(sizes) / 1024, sum(row["length"] > 512 for row in rows))
    assert len(sizes) <= 1.01 * lower_bound
