"""Tests for near-duplicate detection by Jaccard similarity, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if, expr

from abasto.llm import queries
from abasto.llm.groups import bloom_prefilter, with_group_aggregates
from abasto.llm.minmax_hash import MinMaxHash, cluster_similar_documents
from abasto.llm.shingles import ShingleSets
from tests.llm.corpora import collect_by_doc_id, documents, generate_prose
from tests.support import assert_same_rows


def shingles(text: str, width: int = 5) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_similarity_groups(
    texts: dict[int, str], threshold: str
) -> dict[int, dict]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {}
    min_similarity = Fraction(threshold)

    def are_similar(left: set, right: set) -> bool:
        is_candidate = min(len(left), len(right)) > 0.99 * float(threshold) * max(
            len(left), len(right)
        )
        return (
            is_candidate
            and Fraction(overlap := len(left & right), len(left) + len(right) - overlap)
            >= min_similarity
        )

    for component_id in sorted(sets):
        stack = [component_id]
        while stack:
            if (doc_id := stack.pop()) not in groups:
                groups[doc_id] = {
                    "n_shingles": len(sets[doc_id]),
                    "component_id": component_id,
                }
                stack += [
                    other_id
                    for other_id in sets.keys() - groups.keys()
                    if are_similar(sets[doc_id], sets[other_id])
                ]
    return groups


def apply_random_edits(
    text: str, rng: random.Random, n_edits: int, n_spellings: int = 10**9
) -> str:
    words = text.split()
    for pos in rng.sample(range(0, len(words), 6), n_edits):
        words[pos] = f"edit{rng.randrange(n_spellings)}"
    return " ".join(words)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("make", [ShingleSets.hashed, ShingleSets.exact])
@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_and_overlaps(make, width):
    rng = random.Random(width)
    vocabulary = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "\x00",
        "a\x00",
        "one-rather-long-word",
        "one-rather-long-wore",
    ]
    texts = [
        "",
        " ",
        *(" ".join(rng.choices(vocabulary[: 3 + k % 7], k=k % 30)) for k in range(90)),
    ]
    sets = make(pa.array([text.encode() for text in texts]), width)
    expected = [shingles(text, width) for text in texts]
    assert sets.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert sets.overlaps(sets).tolist() == [
        [len(left & right) for right in expected] for left in expected
    ]


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = [
        numbered_words(10 * pair + shift, 10 * pair + shift + 3)
        for pair in range(4000)
        for shift in (0, 1)
    ]
    signatures = MinMaxHash(bands=8).signatures(
        ShingleSets.hashed(pa.array(texts), width=1)
    )
    matches = signatures[0::2] == signatures[1::2]
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.5, 0.5], abs=0.01)
    assert matches.mean(axis=(1, 2)).var() < 0.8 * (0.5 * 0.5 / 64)


def test_band_collisions_match_binomial_mean_and_variance():
    texts = [
        numbered_words(500 * pair, 500 * pair + size)
        for pair in range(2000)
        for size in (174, 204)
    ]
    hasher = MinMaxHash.catching(0.85)
    buckets = hasher.buckets(ShingleSets.hashed(pa.array(texts), width=5))
    collisions = (buckets[0::2] == buckets[1::2]).sum(axis=1)
    collision_prob = 0.85**8
    assert collisions.min() > 0 and collisions.mean() == pytest.approx(
        hasher.bands * collision_prob, rel=0.03
    )
    assert collisions.var() == pytest.approx(
        hasher.bands * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_signature_is_independent_of_batch():
    texts = [generate_prose(1, 50_000), "", generate_prose(2, 90_000), "two words"]
    hasher = MinMaxHash(bands=2)
    unbatched = [
        hasher.buckets(ShingleSets.hashed(pa.array([text]), 5)) for text in texts
    ]
    assert np.array_equal(
        hasher.buckets(ShingleSets.hashed(pa.array(texts), 5)), np.vstack(unbatched)
    )


def test_clustering_handles_edge_case_corpora(corpus):
    docs, texts = corpus
    assert collect_by_doc_id(
        cluster_similar_documents(docs)
    ) == expected_similarity_groups(texts, "0.8")


def test_clustering_handles_threshold_boundary_transitivity_and_extreme_lengths(spark):
    long_text = generate_prose(5, 150_000)
    texts = [
        numbered_words(0, 104),
        numbered_words(0, 89),
        numbered_words(200, 304),
        numbered_words(200, 288),
        numbered_words(414, 518),
        numbered_words(400, 504),
        numbered_words(407, 511),
        "Hi  THERE",
        "hi\tthere\n",
        "hi there you",
        "Él",
        "él",
        "ja " * 5,
        "ja " * 50,
        "ja " * 4,
        " ",
        " ",
        long_text,
        f"{long_text} more",
    ]
    actual = collect_by_doc_id(cluster_similar_documents(documents(spark, texts), 0.85))
    expected = [0, 0, 2, 3, 4, 4, 4, 7, 7, 9, 10, 11, 12, 12, 14, 15, 16, 17, 17]
    assert [actual[doc_id]["component_id"] for doc_id in range(len(texts))] == expected


def test_preserves_edges_when_most_members_do_not_match_hub(spark):
    """The original texts are omitted and edits recur, so many edges join two documents that do not match the hub."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_prose(1, 90), rng, rng.randint(3, 5), n_spellings=1)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_prose(2, 200), rng, rng.randint(0, 6))
        for _ in range(150)
    ]
    texts += [
        f"{generate_prose(3, 100)} {generate_prose(10 + i // 2, 30)} {i}"
        for i in range(80)
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    expected = expected_similarity_groups(texts, "0.85")
    assert 60 < len({group["component_id"] for group in expected.values()}) < 300
    assert (
        collect_by_doc_id(
            cluster_similar_documents(documents(spark, texts), 0.85, block_bytes=20_000)
        )
        == expected
    )


def test_clustering_matches_brute_force_on_sample(spark, sample, sample_texts):
    expected = expected_similarity_groups(sample_texts, "0.85")
    expected = {
        doc_id: group | {"kept": doc_id == group["component_id"]}
        for doc_id, group in expected.items()
    }
    assert collect_by_doc_id(queries.similar_document_groups(spark, sample)) == expected


def test_group_aggregates_match_window_function(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 2) AS key")
    expected = df.selectExpr("*", "count(*) OVER (PARTITION BY key) AS size").filter(
        "size > 1"
    )
    assert_same_rows(
        with_group_aggregates(df, ["key"], "id", "count(*) AS size", having="size > 1"),
        expected,
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(expr("id % 10 = 0")), count_if(expr("id % 10 > 0"))
    ).first()
    assert true_positives == 20_000 and false_positives < 20
