"""Match a corpus's probe keys against its block keys using packed arrays, without broadcasting either side.

Texts are batched into fixed-size groups, and keys are partitioned into buckets by their leading bytes. A *cell* holds
one group's keys for one bucket. If every group wrote to every bucket, the number of cells would be quadratic in the
corpus size, so each group partitions its keys by one byte only. A *relay* stage merges a bucket's cells from a fixed
number of groups and repartitions them by the next byte, until each bucket has few enough cells to match in one task.
Hits are routed back through the same relays. Every task processes about one group's worth of keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from abasto.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    isin_sorted,
    parent_indices,
)

CELL_SCHEMA = "group long, bucket long, blocks binary, probes binary"
# Number of groups merged per relay, equal to the number of buckets that one key byte produces.
FAN_IN = 256

_ANSWER_SCHEMA = "group long, bucket long, keys binary"
# Key bytes remaining at the matching stage. With one byte for the first bucket and one per relay, a key fits in a long.
_LAST_BYTES = 4
_MAX_RELAYS = 3


@dataclass(frozen=True)
class Route:
    """Routing plan for cells with ``relays`` relay stages remaining."""

    relays: int

    @classmethod
    def of(cls, n_groups: int) -> "Route":
        return cls(sum(n_groups > FAN_IN**level for level in range(1, _MAX_RELAYS + 1)))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to their leading bytes. Larger corpora keep more, so false positives stay rare."""
        return hashes.view(np.int64) >> 8 * (_MAX_RELAYS - self.relays)

    def cells(
        self, group: pa.Scalar, blocks: np.ndarray, probes: np.ndarray
    ) -> pa.Table:
        """Partition one group's keys by bucket. Each probe is sent at most twice, so hot keys do not cause skew."""
        blocks = _limit_duplicates(1, blocks)
        probes = _limit_duplicates(2, probes)
        buckets = _limit_duplicates(1, probes >> 8 * self._width)
        packed = {
            "blocks": self._packed(blocks, buckets),
            "probes": self._packed(probes, buckets),
        }
        return pa.table(
            {"group": pa.repeat(group, len(buckets)), "bucket": buckets, **packed}
        )

    def answers(self, cells: DataFrame) -> DataFrame:
        """For each ``group``, return its probes that match a block key and occur at least twice in the corpus.

        Use :func:`extract_hit_keys` to decode the result.
        """
        if not self.relays:
            return group_round_robin(cells, "bucket").applyInArrow(
                lambda bucket_cells: self._judge(bucket_cells), _ANSWER_SCHEMA
            )
        next_route = Route(self.relays - 1)

        def merge_cells(relay_cells: pa.Table) -> pa.Table:
            return next_route.cells(
                relay_cells["relay"][0],
                self._unpacked(relay_cells, "blocks")[0],
                self._unpacked(relay_cells, "probes")[0],
            )

        def group_by_relay() -> DataFrame:
            return cells.withColumn("relay", expr(f"`group` DIV {FAN_IN}")).groupBy(
                "relay", "bucket"
            )

        hits_df = next_route.answers(
            group_by_relay().applyInArrow(merge_cells, CELL_SCHEMA)
        )
        hits_df = hits_df.selectExpr(
            "`group` AS relay", "bucket >> 8 AS bucket", "keys"
        )
        cogrouped = group_by_relay().cogroup(hits_df.groupBy("relay", "bucket"))
        return cogrouped.applyInArrow(
            lambda relay_cells, keys: self._answer(relay_cells, extract_hit_keys(keys)),
            _ANSWER_SCHEMA,
        )

    @property
    def _width(self) -> int:
        """Number of key bytes after the bucket prefix."""
        return _LAST_BYTES + self.relays

    def _judge(self, cells: pa.Table) -> pa.Table:
        probes, blocks = (
            np.sort(self._unpacked(cells, kind)[0]) for kind in ("probes", "blocks")
        )
        duplicates = probes[1:][probes[1:] == probes[:-1]]
        return self._answer(
            cells, _limit_duplicates(1, duplicates[isin_sorted(duplicates, blocks)])
        )

    def _answer(self, cells: pa.Table, hits: np.ndarray) -> pa.Table:
        probes, cell_indices = self._unpacked(cells, "probes")
        is_hit = isin_sorted(probes, hits)
        is_hit[1:] &= (probes[1:] != probes[:-1]) | (
            cell_indices[1:] != cell_indices[:-1]
        )
        hit_cells, counts = np.unique(cell_indices[is_hit], return_counts=True)
        keys = to_binary_array(probes[is_hit], lengths_to_bounds(counts)).cast(
            pa.binary()
        )
        return (
            cells.select(["group", "bucket"])
            .take(hit_cells)
            .append_column("keys", keys)
        )

    def _packed(self, sorted_keys: np.ndarray, buckets: np.ndarray) -> pa.Array:
        bounds = np.append(
            np.searchsorted(sorted_keys, buckets << 8 * self._width), len(sorted_keys)
        )
        return to_binary_array(
            self._low_bytes(sorted_keys).ravel(), bounds * self._width
        ).cast(pa.binary())

    def _unpacked(self, cells: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the ``kind`` column, returning the full keys and the index of each key's cell."""
        data, bounds = flatten_bytes(cells[kind].combine_chunks())
        cell_indices = parent_indices(np.diff(bounds) // self._width)
        keys = cells["bucket"].to_numpy()[cell_indices] << 8 * self._width
        self._low_bytes(keys)[:] = data.reshape(-1, self._width)
        return keys, cell_indices

    def _low_bytes(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint8).reshape(-1, 8)[:, : self._width]


def group_round_robin(rows: DataFrame, number: str) -> GroupedData:
    """Group by the column ``number`` of consecutive integers, assigning groups to partitions round-robin.

    Each partition holds only a few of these large groups, so hash partitioning would cause heavy skew.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("turn", col(number).cast("int"))
        .repartitionById(n_partitions, "turn")
        .groupBy("turn")
    )


def extract_hit_keys(answers: pa.Table) -> np.ndarray:
    """Unpack the ``keys`` column of ``answers`` into a sorted array."""
    return np.sort(flatten_bytes(answers["keys"].combine_chunks())[0].view(np.int64))


def _limit_duplicates(max_copies: int, values: np.ndarray) -> np.ndarray:
    """Sort the values and keep at most ``max_copies`` of each."""
    values = np.sort(values)
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_copies:] = values[max_copies:] != values[:-max_copies]
    return values[keep_mask]
