"""Idempotency log of applied calls, shared by all batch and streaming jobs that write to the same store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from abasto.sources.store import Append, Version
from abasto.sources.tables import Tables

APPLIED_CALLS = "applied_calls"
# Chat orders are keyed by event ID, which is a separate sequence from call IDs.
APPLIED_EVENTS = "applied_events"


@dataclass(frozen=True)
class AppliedLog:
    """Log table of ``call_id``, ``job`` and ``is_late`` (true if the job applied a higher ID in an earlier run)."""

    tables: Tables
    name: str = APPLIED_CALLS

    def unapplied(self, calls: DataFrame) -> DataFrame:
        """Return the calls that no job has applied yet."""
        log_df = self.tables.published(self.name)
        if log_df is None:
            return calls
        return calls.join(
            filter_from_min_call_id(log_df, calls), "call_id", "left_anti"
        )

    def entry(
        self, calls: DataFrame, job: str, base_version: Version
    ) -> dict[str, Append]:
        """Build the append that logs ``calls`` in the version after ``base_version``."""
        log_df = self.tables.published(self.name)
        is_late = lit(False)
        if log_df is not None:
            max_call_id = (
                filter_from_min_call_id(log_df, calls)
                .filter(col("job") == job)
                .agg(F.max("call_id"))
                .scalar()
            )
            is_late = (col("call_id") < max_call_id).eqNullSafe(True)
        new_df = calls.select(
            "call_id", lit(job).alias("job"), is_late.alias("is_late")
        )
        # A store derived from another store is seeded with the upstream store's log.
        return {
            self.name: Append(
                new_df
                if log_df is None or self.name in base_version
                else new_df.unionByName(log_df)
            )
        }


def filter_from_min_call_id(log_df: DataFrame, calls: DataFrame) -> DataFrame:
    """Keep log rows at or above the minimum ``call_id`` in ``calls``. Predicate pushdown skips older files."""
    return log_df.filter(col("call_id") >= calls.agg(F.min("call_id")).first()[0])
