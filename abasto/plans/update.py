"""Shared logic for batch jobs that update tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from abasto.operators.carts.state import restrict_cart_changes
from abasto.sources.applied import APPLIED_CALLS, AppliedLog
from abasto.sources.scratch import new_scratch_path, scratch_scope
from abasto.sources.store import Append, TableChange, VersionedStore, Version
from abasto.sources.tables import Source, Tables


class JobRun:
    """A single job run against the latest version under ``output``. Unchanged tables are read from ``source``.

    Each call and its outcome are logged in the same version as the call's changes. Logged calls are never returned
    again, to this job or any other, so restarts and reruns over an extended calls table are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        job: str,
        output: str | None,
        calls: str | DataFrame | None,
    ):
        self.output = str(output or new_scratch_path(spark, job))
        self._store = VersionedStore(spark, self.output)
        self._version = self._store.latest()
        self.tables = Tables(spark, source, calls, changed=self._version)
        self._notes = self.tables.notes_for(self._version)
        self._job, self._outcomes = job, f"{job}_outcomes"
        self.earlier_outcomes = self.tables.published(self._outcomes)
        self._new_calls: DataFrame | None = None
        self._log = AppliedLog(self.tables)

    def new_calls(
        self, tools: str | Sequence[str], *arguments: str | Column
    ) -> DataFrame:
        """Return the deduplicated calls to ``tools`` that have not been applied yet."""
        return self.unapplied(self.tables.calls(tools, *arguments))

    def unapplied(self, calls: DataFrame, log_name: str = APPLIED_CALLS) -> DataFrame:
        """Return the rows whose ``call_id`` is not in the ``log_name`` table. Publishing their outcomes logs them."""
        self._log = AppliedLog(self.tables, log_name)
        self._new_calls = self._log.unapplied(calls)
        return self._new_calls

    def publish(
        self,
        changes: Mapping[str, TableChange],
        outcomes: DataFrame | None = None,
        touched_carts: DataFrame | None = None,
        **notes: object,
    ) -> Version:
        """Publish ``changes`` and the ``outcomes`` of the new calls as the next version.

        A rerun with no new calls publishes nothing. For cart tables that already exist in the output, only the rows
        of ``touched_carts`` are written.
        """
        if outcomes is not None:
            if self._outcomes in self._version:
                if self._new_calls.isEmpty():
                    return self._version
            elif self.earlier_outcomes is not None:
                outcomes = outcomes.unionByName(self.earlier_outcomes)
            log_changes = self._log.entry(self._new_calls, self._job, self._version)
            changes = {**changes, **log_changes, self._outcomes: Append(outcomes)}
        if touched_carts is not None:
            changes = restrict_cart_changes(changes, touched_carts, self._version)
        self._version = self._store.publish(
            self._version, changes, **self._notes, **notes
        )
        return self._version

    def outcomes(self) -> DataFrame:
        """Return the outcomes of all calls this job applied, in this or earlier runs. Call after :meth:`publish`."""
        return self._version.read(self._outcomes)


@contextmanager
def updating(
    spark: SparkSession,
    source: Source,
    job: str,
    output: str | None,
    calls: str | DataFrame | None = None,
) -> Iterator[JobRun]:
    """Yield a :class:`JobRun` and delete its intermediate tables when the block exits."""
    with scratch_scope():
        yield JobRun(spark, source, job, output, calls)
