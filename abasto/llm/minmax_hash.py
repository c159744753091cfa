"""Near-duplicate detection by Jaccard similarity of word shingles, using min-max hashing to generate candidates.

Under a random permutation, the probability that two sets have the same minimum equals their similarity, and the same
holds for the maximum. Keeping both halves the hash evaluations per signature and gives an unbiased estimate with
slightly lower variance. See Ji, Li, Yan, Tian and Zhang, "Min-Max Hash for Jaccard Similarity" (2013). Documents whose
signatures agree on a band share an LSH bucket.

A bucket may hold a large fraction of the corpus, so its pairs are never enumerated:

1. Exact duplicates are collapsed into one node.
2. Each bucket selects as its *hub* the member with the most bucket collisions, which is the most central one in a
   cluster of near duplicates. Buckets with the same hub form a *candidate group*, and every member is compared with
   the hub.
3. In groups that still span multiple components, members with too many unique shingles are pruned.
4. The remaining members are compared block by block, skipping pairs within the group's largest component.

The result is the connected components of all similar pairs that share a bucket, with every edge verified on the full
shingle sets. Only the last step can be superlinear in the input size: it is quadratic in the number of members that
fall just short of the similarity threshold.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from abasto.llm.arrays import to_list
from abasto.llm.components import find_connected_components
from abasto.llm.corpus import hint_shuffle_hash, to_utf8_bytes
from abasto.llm.groups import bloom_prefilter, with_group_aggregates
from abasto.llm.rolling import CHUNK_SIZE
from abasto.llm.shingles import ShingleSets
from abasto.llm.tasks import Columns, map_text_batches, map_grouped_batches, settle
from abasto.operators.joins import skew_join

_SEED = 42
# Approximate maximum number of documents per block, regardless of how short they are.
_BLOCK_TEXTS = 512
_TEXTS_PER_CHUNK = 64


@dataclass(frozen=True)
class MinMaxHash:
    """LSH scheme with ``bands`` bands, each holding the min and max under ``permutations_per_band`` permutations."""

    bands: int
    permutations_per_band: int = 4

    @classmethod
    def catching(
        cls, similarity: float, miss_rate: float = 1e-6, permutations_per_band: int = 4
    ) -> "MinMaxHash":
        """Choose the band count for a false negative rate of about ``miss_rate`` at ``similarity``, lower above it."""
        collision_prob = similarity ** (2 * permutations_per_band)
        return cls(
            ceil(log(miss_rate) / log1p(-collision_prob)) if collision_prob < 1 else 1,
            permutations_per_band,
        )

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return hashes indexed by set, permutation and min/max. A permutation is ``(a * x + b) % 2**32``, odd a."""
        n_permutations = self.bands * self.permutations_per_band
        multipliers, offsets = np.random.RandomState(_SEED).randint(
            1 << 32, size=(2, n_permutations), dtype=np.uint32
        )
        min_hashes = np.full(
            (n_permutations, len(shingle_sets.sizes)),
            np.iinfo(np.uint32).max,
            np.uint32,
        )
        max_hashes = np.zeros_like(min_hashes)
        for chunk_start in range(0, len(shingle_sets.members), CHUNK_SIZE):
            hashes = (
                shingle_sets.members[chunk_start : chunk_start + CHUNK_SIZE] >> 32
            ).astype(np.uint32)
            bounds = np.clip(shingle_sets.bounds - chunk_start, 0, len(hashes))
            set_indices = np.flatnonzero(np.diff(bounds))
            starts, (mins, maxs) = bounds[set_indices], np.empty(
                (2, n_permutations, len(set_indices)), np.uint32
            )
            for i, (multiplier, offset) in enumerate(zip(multipliers | 1, offsets)):
                permuted = hashes * multiplier
                permuted += offset
                mins[i], maxs[i] = np.minimum.reduceat(
                    permuted, starts
                ), np.maximum.reduceat(permuted, starts)
            min_hashes[:, set_indices] = np.minimum(min_hashes[:, set_indices], mins)
            max_hashes[:, set_indices] = np.maximum(max_hashes[:, set_indices], maxs)
        return np.stack([min_hashes.T, max_hashes.T], axis=2)

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return a 64-bit bucket key per set and band, computed as a random linear combination of the band's values."""
        shape = (self.bands, 2 * self.permutations_per_band)
        weights = np.random.RandomState(_SEED + 1).randint(
            1 << 64, size=shape, dtype=np.uint64
        )
        return (
            (self.signatures(shingle_sets).reshape(-1, *shape) * weights)
            .sum(axis=2)
            .view(np.int64)
        )


def cluster_similar_documents(
    docs: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    hashing: MinMaxHash | None = None,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component. Two documents are connected if
    the Jaccard similarity of their shingle sets (see :mod:`abasto.llm.shingles`) is at least ``min_similarity``,
    inclusive. A text that is null or has no words has no shingles and forms its own component. See :mod:`abasto.llm`
    for how other malformed rows are handled.

    Each task compares two blocks of about ``block_bytes`` at a time; the block size does not affect the result.
    """
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    verifier = _CandidateVerifier(
        Fraction(min_similarity).limit_denominator(10**6), shingle_words, block_bytes
    )
    texts = to_utf8_bytes(docs)
    sketch_fn = partial(
        _sketch_batch,
        hashing=hashing or MinMaxHash.catching(min_similarity),
        width=shingle_words,
    )
    sketches = map_text_batches(
        texts,
        sketch_fn,
        "doc_id long, digest binary, n_shingles long, buckets array<long>",
    )
    sketches = settle(sketches, "minmax-sketches")
    nodes = with_group_aggregates(
        sketches.drop("buckets"), ["digest"], "doc_id", "min(doc_id) AS node"
    )
    nodes = settle(
        nodes.selectExpr(
            "doc_id", "n_shingles", "IF(n_shingles = 0, doc_id, node) AS node"
        ),
        "nodes",
    )

    unique_docs = hint_shuffle_hash(nodes.filter("doc_id = node AND n_shingles > 0"))
    groups = settle(
        _build_candidate_groups(sketches.join(unique_docs, "doc_id", "left_semi")),
        "neighbourhoods",
    )
    candidates = unique_docs.join(hint_shuffle_hash(groups), "node", "left_semi").drop(
        "doc_id"
    )
    prefiltered = bloom_prefilter(
        texts.withColumnRenamed("doc_id", "node"), groups, "node"
    )
    roots = verifier.components(
        groups,
        settle(prefiltered.join(hint_shuffle_hash(candidates), "node"), "suspects"),
    )
    return skew_join(nodes, roots, ["node"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(root, node) AS component_id"
    )


def _sketch_batch(batch: pa.RecordBatch, hashing: MinMaxHash, width: int) -> Columns:
    shingle_sets = ShingleSets.hashed(batch["bytes"], width)
    buckets = pa.FixedSizeListArray.from_arrays(
        hashing.buckets(shingle_sets).ravel(), hashing.bands
    )
    return (
        batch["doc_id"],
        [sha256(text).digest() for text in to_list(batch["bytes"])],
        shingle_sets.sizes,
        buckets,
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``hub``, ``node`` pairs such that nodes sharing a bucket share a hub. Each hub is in its own group."""
    members = sketches.selectExpr("doc_id AS node", "explode(buckets) AS bucket")
    members = with_group_aggregates(
        members, ["bucket"], "node", "count(*) - 1 AS mates", having="mates > 0"
    )
    members = settle(
        members.withColumn("mates", F.sum("mates").over(Window.partitionBy("node"))),
        "bucket-mates",
    )
    with_hubs = with_group_aggregates(
        members, ["bucket"], "node", "min(struct(-mates, node)).node AS hub"
    )
    return with_hubs.select("hub", "node").distinct()


@dataclass(frozen=True)
class _CandidateVerifier:
    """Determines which members of a candidate group are connected, using exact Jaccard similarity."""

    threshold: Fraction
    shingle_words: int
    block_bytes: int

    def components(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each ``node`` connected to a smaller one, with its ``root``. ``texts`` holds the nodes' ``bytes``."""
        sizes = texts.selectExpr("node", "n_shingles", "length(bytes) AS n_bytes")
        members = settle(groups.join(hint_shuffle_hash(sizes), "node"), "members")
        with_hub_probes = members.selectExpr(
            "*", "node AS component", "node = hub AS is_probe"
        )
        roots = find_connected_components(self._links(with_hub_probes, texts))

        members = members.filter("node != hub").join(
            hint_shuffle_hash(roots), "node", "left"
        )
        members = settle(
            _filter_unresolved_groups(
                members.withColumn("component", coalesce("root", "node"))
            ),
            "undecided",
        )
        if members.isEmpty():
            return roots
        members = _filter_unresolved_groups(
            settle(self._within_reach(members, texts), "within-reach")
        )
        members = with_group_aggregates(
            members, ["hub", "component"], "node", "count(*) AS size"
        )
        members = with_group_aggregates(
            members,
            ["hub"],
            "node",
            "max(struct(size, component)).component AS largest",
        )
        members = settle(
            members.withColumn("is_probe", expr("component != largest")), "contenders"
        )
        return find_connected_components(self._links(members, texts).union(roots))

    def _within_reach(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with other members to reach the similarity threshold.

        At threshold ``t``, similar sets ``x`` and ``y`` share at least ``t * |x|`` shingles, and at least
        ``t / (1 + t) * (|x| + |y|)``.
        """
        width, (numerator, denominator) = (
            self.shingle_words,
            self.threshold.as_integer_ratio(),
        )

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            shingle_sets = ShingleSets.hashed(batch["bytes"], width)
            return np.repeat(
                batch["node"].to_numpy(), shingle_sets.sizes
            ), shingle_sets.members.view(np.int64)

        shingles = map_text_batches(
            texts.join(hint_shuffle_hash(members), "node", "left_semi"),
            explode_shingles,
            "node long, shingle long",
        )
        doc_freqs = shingles.groupBy("shingle").agg(
            F.min("node").alias("node"), count("*").alias("n_holders")
        )
        unshared_counts = (
            doc_freqs.filter("n_holders = 1")
            .groupBy("node")
            .agg(count("*").alias("n_unshared"))
        )
        return (
            with_group_aggregates(members, ["hub"], "node", "min(n_shingles) AS fewest")
            .join(hint_shuffle_hash(unshared_counts), "node", "left")
            .withColumn("n_shared", expr("n_shingles - coalesce(n_unshared, 0)"))
            .filter(f"{denominator} * n_shared >= {numerator} * n_shingles")
            .filter(
                f"{numerator + denominator} * n_shared >= {numerator} * (n_shingles + fewest)"
            )
            .select(members.columns)
        )

    def _links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` between components by comparing each probe with all members of its group.

        Probes are hash-partitioned into the first blocks and other members into the rest. A *tile* pairs a probe block
        with itself or a later block, so no task holds more than two blocks of a candidate group.
        """
        block_fraction = (
            f"least(greatest(n_bytes / {self.block_bytes}, 1 / {_BLOCK_TEXTS}), 1)"
        )
        block_fraction = f"CAST({block_fraction} AS decimal(8, 7))"
        with_block_counts = with_group_aggregates(
            members,
            ["hub"],
            "node",
            "count_if(is_probe) AS n_probes",
            f"int(ceil(sum(IF(is_probe, {block_fraction}, 0)))) AS probe_blocks",
            f"int(ceil(sum(IF(is_probe, 0, {block_fraction})))) AS other_blocks",
        )
        block_assignments = with_block_counts.selectExpr(
            "hub",
            "node",
            "component",
            "IF(is_probe, 0, probe_blocks) + pmod(hash(node), IF(is_probe, probe_blocks, other_blocks)) AS own",
            "int(is_probe AND n_probes = 1) AS first_met",
            "probe_blocks + IF(is_probe, other_blocks, 0) - 1 AS last_met",
        )
        replicated = texts.join(
            hint_shuffle_hash(block_assignments), "node"
        ).selectExpr("*", "explode(sequence(first_met, last_met)) met")
        tiles = replicated.selectExpr(
            "xxhash64(hub, least(own, met), greatest(own, met)) AS tile",
            "own <= met AS is_left",
            "own >= met AS is_right",
            "component",
            "bytes",
        )
        return map_grouped_batches(
            tiles, "tile", _TEXTS_PER_CHUNK, self._compare_tiles, "a long, b long"
        )

    def _compare_tiles(self, batch: pa.RecordBatch) -> Columns:
        """Return a spanning forest of the components joined by similar pairs, with at most one edge per component."""
        tile, is_left, is_right, component = (
            np.asarray(column) for column in batch.columns[:4]
        )
        shingle_sets, (numerator, denominator) = (
            ShingleSets.exact(batch["bytes"], self.shingle_words),
            self.threshold.as_integer_ratio(),
        )
        component_ids, component = np.unique(component, return_inverse=True)
        roots = np.arange(len(component_ids))
        for tile_rows in np.split(
            np.arange(len(tile)), np.flatnonzero(tile[1:] != tile[:-1]) + 1
        ):
            left = tile_rows[is_left[tile_rows]]
            right = tile_rows[is_right[tile_rows]]
            intersection = shingle_sets.take(left).overlaps(shingle_sets.take(right))
            union = (
                shingle_sets.sizes[left, None]
                + shingle_sets.sizes[right]
                - intersection
            )
            left_matches, right_matches = np.nonzero(
                denominator * intersection >= numerator * union
            )
            roots = _union_pairs(
                roots, component[left[left_matches]], component[right[right_matches]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return component_ids[non_roots], component_ids[roots[non_roots]]


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of candidate groups that still span multiple components."""
    is_split = "min(component) != max(component) AS is_split"
    return with_group_aggregates(
        members, ["hub"], "node", is_split, having="is_split"
    ).drop("is_split")


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each element's root, the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
