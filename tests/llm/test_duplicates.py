"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, lit, sha2
from xxhash import xxh64_intdigest

from abasto.llm import queries
from abasto.llm.components import find_connected_components
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.exact_dedup import POLYNOMIALS, find_exact_duplicates, fingerprints
from abasto.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from abasto.llm.simhash import _simhash, block_masks, find_near_duplicates
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    query_documents,
    generate_prose,
    patch_working_bytes,
    working_bytes_strategy,
)
from tests.support import assert_same_rows


def expected_exact_groups(texts: dict[int, str]) -> dict[int, dict]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return {
        doc_id: {
            "keep_id": max(ids),
            "group_size": len(ids),
            "kept": doc_id == max(ids),
        }
        for ids in groups.values()
        for doc_id in ids
    }


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(shingles)))
            for bit in range(64)
        ),
        2,
    )


def expected_near_duplicate_groups(
    texts: dict[int, str], max_distance: int
) -> dict[int, tuple[int, int]]:
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = {}
    for component_id in sorted(simhashes):
        queue = [component_id] * (component_id not in groups)
        for doc_id in queue:
            groups[doc_id] = simhashes[doc_id], component_id
            neighbors = {
                other_id
                for other_id in simhashes
                if (simhashes[other_id] ^ simhashes[doc_id]).bit_count() <= max_distance
            }
            queue += neighbors - set(queue)
    return groups


def assert_near_duplicate_groups(
    docs, texts: dict[int, str], max_distance: int = 2, **options
) -> None:
    rows_by_id = collect_by_doc_id(
        find_near_duplicates(docs, max_distance=max_distance, **options)
    )
    actual = {
        doc_id: (row["fingerprint"] % 2**64, row["component_id"])
        for doc_id, row in rows_by_id.items()
    }
    assert actual == expected_near_duplicate_groups(texts, max_distance)


def test_exact_duplicates_on_edge_cases(corpus):
    docs, texts = corpus
    assert collect_by_doc_id(find_exact_duplicates(docs)) == expected_exact_groups(
        texts
    )


def test_extra_columns_use_full_text_when_hashing_in_chunks(spark):
    texts = dict(
        enumerate(
            [
                "",
                "short",
                generate_prose(1, 30),
                generate_prose(1, 30),
                generate_prose(2, 30),
            ]
        )
    )
    actual = collect_by_doc_id(
        find_exact_duplicates(
            documents(spark, list(texts.values())), 16, digest=sha2("bytes", 256)
        )
    )
    assert actual == {
        doc_id: group | {"digest": sha256(texts[doc_id].encode()).hexdigest()}
        for doc_id, group in expected_exact_groups(texts).items()
    }


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "1234567", generate_prose(1, 30)]
    actual = collect_by_doc_id(
        fingerprints(to_utf8_bytes(documents(spark, texts)), chunk_bytes)
    )
    for doc_id, content in enumerate(map(str.encode, texts)):
        high, low = (
            sum(byte * base**i for i, byte in enumerate(content)) % prime
            for base, prime in POLYNOMIALS
        )
        assert actual[doc_id] == {
            "n_bytes": len(content),
            "fingerprint": high << 31 | low,
        }


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    # With a base of 1, all anagrams collide.
    texts = dict(
        enumerate(
            [
                "aaaaab",
                "aaaaba",
                "baaaaa",
                "aaaaab",
                "baaaaa",
                "aaaaba",
                "baaaaa",
                "other",
            ]
        )
    )
    actual = find_exact_duplicates(
        documents(spark, texts), chunk_bytes=4, polynomials=[(1, 251), (1, 241)]
    )
    assert collect_by_doc_id(actual) == expected_exact_groups(texts)


def test_exact_duplicates_on_sample_data(spark, sample):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, sample),
        query_documents(sample, EXACT_DUPLICATE_GROUPS_SQL),
    )


def test_near_duplicates_on_edge_cases(corpus):
    assert_near_duplicate_groups(*corpus)


@given(st.text("aAé  \n", max_size=30), working_bytes_strategy)
def test_shingles_span_chunk_boundaries(text, working_bytes):
    with patch_working_bytes(working_bytes):
        assert int.from_bytes(
            _simhash(text.encode(), 3), "little"
        ) == reference_simhash(text)


def test_every_bit_pair_is_excluded_by_some_mask():
    masks = [mask % 2**64 for mask in block_masks(2, 8)]
    assert all(
        any(not mask & (1 << i | 1 << j) for mask in masks)
        for i in range(64)
        for j in range(64)
    )


@pytest.mark.parametrize(("max_distance", "blocks"), [(2, 8), (3, 4)])
def test_large_near_duplicate_cluster_has_no_missed_edges(spark, max_distance, blocks):
    rng = random.Random(1)
    words = generate_prose(1, 150).split()
    variants = (
        words[:i] + [str(rng.random())] + words[i + 1 :]
        for i in rng.choices(range(150), k=600)
    )
    texts = dict(
        enumerate([*map(" ".join, variants), *[" ".join(words).upper()] * 300])
    )
    assert (
        1
        < len(
            {
                component_id
                for _, component_id in expected_near_duplicate_groups(
                    texts, max_distance
                ).values()
            }
        )
        < 500
    )
    assert_near_duplicate_groups(
        documents(spark, texts), texts, max_distance, blocks=blocks
    )


def test_connected_components_on_long_chains(spark):
    nodes = random.Random(2).sample(range(-50, 1000), 120)
    chains = nodes[:100], nodes[100:]
    pairs = [
        array(lit(a), lit(b))
        for chain in chains
        for a, b in zip(chain, [*chain[1:], chain[-1]])
    ]
    edges = (
        spark.range(1)
        .select(explode(array(*pairs)).alias("ends"))
        .selectExpr("ends[0] AS a", "ends[1] AS b")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(map(tuple, find_connected_components(edges).collect())) == sorted(
        expected
    )


def test_near_duplicates_on_sample_data(spark, sample, sample_texts):
    assert collect_by_doc_id(queries.near_duplicate_groups(spark, sample)) == {
        doc_id: {"fingerprint": f"{fingerprint:016x}", "component_id": component_id}
        for doc_id, (fingerprint, component_id) in expected_near_duplicate_groups(
            sample_texts, 2
        ).items()
    }
