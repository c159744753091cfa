"""Word-level exact substring deduplication using fixed-block anchors.

1. **Index.** Split each text into non-overlapping blocks of half a window, so every window contains a complete block.
2. **Probe.** Look up every block-length word n-gram, at any position, in the block index. If a window occurs twice,
   the block in each occurrence is hit by a probe from the other.
3. **Extend.** Extend all hits of a block word by word to the left and right, splitting them into groups where their
   words differ. A match that spans a full window is a repeat, and overlapping repeats are merged into maximal spans.

The index grows with the corpus, so it is never broadcast. Texts are hash-partitioned into groups, whose probes are
shuffled in packed form without positions (see :mod:`abasto.llm.probe_routing`). The response lists only the keys that
hit, and each group recomputes their positions locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64

from abasto.llm.arrays import (
    to_list,
    to_binary_array,
    lengths_to_bounds,
    factorize,
    flatten_bytes,
    isin_sorted,
    concat_ranges,
    remove_spans,
    chunk_text,
)
from abasto.llm.corpus import to_utf8_bytes
from abasto.llm.probe_routing import (
    CELL_SCHEMA,
    Route,
    group_round_robin,
    extract_hit_keys,
)
from abasto.llm.repeats import (
    SITE_SCHEMA,
    RepeatMatcher,
    Windows,
    compute_span_digests,
    to_span_lists,
    spans_of,
    with_repeats,
)
from abasto.llm.rolling import rolling_hashes
from abasto.llm.tasks import settle, ship_library, split_batches
from abasto.llm.words import Words

# Most probes miss. A lookup table on the low bits of the hit keys rejects them without a binary search.
_PREFILTER_MASK = (1 << 20) - 1


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    group_bytes: int = 4 << 20,
    hits_per_step: int = 2048,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at another position, in any document.

    Returns ``doc_id``, ``n_words``, the ``removed`` word spans ``[start, end)``, and the remaining ``text`` with its
    original whitespace. Words are compared exactly, ignoring the whitespace between them. All occurrences are removed.

    A null or empty text has no words and is returned as empty. See :mod:`abasto.llm` for other input edge cases; in
    particular, a duplicated row does not count as a repeat of itself.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    ship_library(docs.sparkSession)
    texts = to_utf8_bytes(docs)
    total_bytes = texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    n_groups = total_bytes // group_bytes + 1
    anchors = _BlockAnchors(min_words, Route.of(n_groups))

    def group_texts() -> GroupedData:
        return group_round_robin(
            texts.withColumn("group", pmod(xxhash64("doc_id"), n_groups)), "group"
        )

    hits = anchors.route.answers(
        group_texts().applyInArrow(lambda group: anchors.probes(group), CELL_SCHEMA)
    )
    cogrouped = group_texts().cogroup(group_round_robin(hits, "group"))
    sites = settle(
        cogrouped.applyInArrow(
            lambda group, group_hits: anchors.sites(group, group_hits), SITE_SCHEMA
        ),
        "block-hits",
    )

    matcher = RepeatMatcher(
        anchors.extend, anchors.windows, hits_per_step, anchors.spaced
    )
    texts_with_repeats = with_repeats(texts, sites.withColumn("reach", lit(0)), matcher)

    @arrow_udf(
        "n_words long, removed array<struct<start: long, end: long>>, text string"
    )
    def remove_repeats(contents: pa.Array, repeats: pa.Array) -> pa.Array:
        n_words, spans, deduped_texts = zip(*anchors.cut(contents, repeats))
        columns = {
            "n_words": n_words,
            "removed": to_span_lists(spans),
            "text": pa.array(deduped_texts, pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    return texts_with_repeats.select(
        "doc_id", remove_repeats("bytes", "repeats").alias("result")
    ).select("doc_id", "result.*")


@dataclass(frozen=True)
class _BlockAnchors:
    """Executor-side steps. Hit offsets refer to normalised (*spaced*) texts, where each word is followed by one space.

    A normalised text is padded with ``reach`` empty words at each end, so every hit's context has the same word count.
    """

    window: int
    route: Route

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words that a window can extend past either side of a block."""
        return self.window - self.block

    def spaced(self, texts: pa.Array) -> pa.Array:
        def normalise_whitespace(text: bytes) -> bytes:
            return b"".join(
                [
                    padding,
                    *(b" ".join([*chunk.split(), b""]) for chunk in chunk_text(text)),
                    padding,
                ]
            )

        padding = b" " * self.reach
        return pa.array(list(map(normalise_whitespace, to_list(texts))), pa.binary())

    def probes(self, texts: pa.Table) -> pa.Table:
        """Return the block keys and n-gram probe keys for one group of texts, split by bucket."""
        probe_keys, block_keys = [], []
        for ngrams in self._runs(texts):
            n_blocks = -(-np.diff(ngrams.bounds) // self.block)
            probe_keys.append(ngrams.keys)
            block_keys.append(
                ngrams.keys[
                    np.repeat(ngrams.bounds[:-1], n_blocks)
                    + self.block * concat_ranges(0, n_blocks)
                ]
            )
        return self.route.cells(
            texts["group"][0], np.concatenate(block_keys), np.concatenate(probe_keys)
        )

    def sites(self, texts: pa.Table, hits: pa.Table) -> pa.Table:
        """Return a site covering the context of each n-gram in the group whose key is in ``hits``."""
        hit_keys = extract_hit_keys(hits)
        site_batches = []
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[hit_keys & _PREFILTER_MASK] = True
        for ngrams in self._runs(texts):
            hit_idx = np.flatnonzero(prefilter[ngrams.keys & _PREFILTER_MASK])
            hit_idx = hit_idx[isin_sorted(ngrams.keys[hit_idx], hit_keys)]
            row_idx = np.searchsorted(ngrams.bounds, hit_idx, "right") - 1
            rows_with_hits, text_idx = np.unique(row_idx, return_inverse=True)
            data, bounds = flatten_bytes(
                self.spaced(ngrams.rows["bytes"].take(rows_with_hits))
            )
            word_bounds = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
            first_word = (
                np.searchsorted(word_bounds, bounds)[text_idx]
                + hit_idx
                - ngrams.bounds[row_idx]
            )
            starts = word_bounds[first_word]
            ends = word_bounds[first_word + self.reach + self.window]
            columns = {
                "anchor": ngrams.hashes[hit_idx].view(np.int64),
                "digest": compute_span_digests(data, starts, ends),
                "doc_id": ngrams.rows["doc_id"].take(row_idx),
                "start": (starts - bounds[text_idx]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
            site_batches.append(pa.record_batch(columns))
        return pa.Table.from_batches(site_batches)

    def extend(self, contexts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest span around each hit that is covered by repeated windows."""
        (data, bounds), copies = (
            flatten_bytes(contexts["bytes"]),
            contexts["copies"].to_numpy(),
        )
        word_bounds = self._context_edges(data, bounds)
        n_hits = len(word_bounds)
        reach = word_bounds.shape[1] - 1 - self.window
        word_ids = (
            factorize(to_binary_array(data, np.append(word_bounds[:, :-1], len(data))))
            .reshape(n_hits, -1)
            .T
        )

        def refine_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
            return factorize(group_ids * word_ids.size + keys)

        # Hits share a group id while they match. Start by comparing the block's words, to rule out hash collisions.
        group_ids = factorize(contexts["anchor"])
        for word_column in word_ids[reach : self.window]:
            group_ids = refine_groups(group_ids, word_column)
        left_groups = [group_ids]
        right_groups = [group_ids]
        for step in range(reach):
            left_groups.append(
                refine_groups(left_groups[-1], word_ids[reach - 1 - step])
            )
            right_groups.append(
                refine_groups(right_groups[-1], word_ids[self.window + step])
            )

        is_word = np.diff(word_bounds) > 1
        starts, ends = np.zeros((2, n_hits), np.int64)
        for first_word in range(reach + 1):
            group_ids = refine_groups(
                left_groups[reach - first_word], right_groups[first_word]
            )
            is_full_window = (
                is_word[:, first_word] & is_word[:, first_word + self.window - 1]
            )
            is_repeated = is_full_window & (
                np.bincount(group_ids, copies)[group_ids] > 1
            )
            starts = np.where(
                is_repeated & (ends == 0),
                word_bounds[:, first_word] - bounds[:-1],
                starts,
            )
            ends = np.where(
                is_repeated,
                word_bounds[:, first_word + self.window] - bounds[:-1],
                ends,
            )
        return starts, ends

    def windows(self, contexts: pa.RecordBatch) -> Windows:
        word_bounds = self._context_edges(*flatten_bytes(contexts["bytes"]))
        is_word = np.diff(word_bounds) > 1
        hit_idx, first_word = np.nonzero(
            is_word[:, : self.reach + 1] & is_word[:, self.window - 1 :]
        )
        return Windows(
            hit_idx,
            word_bounds[hit_idx, first_word],
            word_bounds[hit_idx, first_word + self.window],
            alignment=first_word,
        )

    def cut(
        self, texts: pa.Array, repeats: pa.Array
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray], bytes]]:
        """Yield each text's word count, repeated word spans, and the text minus those spans and their trailing whitespace."""
        words = Words.of(texts)
        offsets = flatten_bytes(texts)[1]
        for text, text_repeats, offset, (low, high) in zip(
            to_list(texts), repeats, offsets, pairwise(words.bounds)
        ):
            starts, ends = spans_of(text_repeats)
            if text_repeats.is_valid:
                normalised_starts = np.cumsum(
                    np.append(self.reach, np.diff(words.edges[low : high + 1]) + 1)
                )
                starts = np.searchsorted(normalised_starts, starts)
                ends = np.searchsorted(normalised_starts, ends)
                word_bounds = np.append(words.starts[low:high] - offset, len(text))
                text = remove_spans(text, word_bounds[starts], word_bounds[ends])
            yield high - low, (starts, ends), text

    def _runs(self, texts: pa.Table) -> Iterator["_Runs"]:
        def hash_ngrams(batch: pa.RecordBatch) -> _Runs:
            words = Words.of(batch["bytes"])
            counts = np.maximum(0, np.diff(words.bounds) - self.block + 1)
            hashes = rolling_hashes(words.hashes(), self.block)[
                concat_ranges(words.bounds[:-1], counts)
            ]
            return _Runs(
                batch, lengths_to_bounds(counts), hashes, self.route.keys(hashes)
            )

        return map(hash_ngrams, split_batches(texts.to_batches()))

    @staticmethod
    def _context_edges(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row per context: the start offset of each word, followed by the end offset of the last."""
        word_ends = np.flatnonzero(data == ord(" ")).reshape(len(bounds) - 1, -1) + 1
        return np.column_stack([bounds[:-1], word_ends])


@dataclass(frozen=True)
class _Runs:
    """A batch of texts with the hashes and keys of all their block-length word n-grams."""

    rows: pa.RecordBatch
    bounds: np.ndarray  # offsets of each text's n-grams
    hashes: np.ndarray
    keys: np.ndarray
