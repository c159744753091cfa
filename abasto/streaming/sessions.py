"""Per-session state for the chat streams, kept in Spark's state store.

A micro-batch reads and writes state only for the sessions it has messages for, regardless of the total session count.
All state is bounded. Each task drops messages superseded by newer ones in the same session before the shuffle, which
limits skew from high-volume senders.
"""

import sys
from collections.abc import Iterator, Sequence
from heapq import nlargest
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from abasto.sources.schemas import SESSION_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of "more" message ids kept in state since the last search. Older ones are only counted.
MAX_RECENT_PAGES = 64

_MESSAGE_COLUMNS = ["event_id", "message_type", "body"]
_MESSAGE_SCHEMA = "event_id long, message_type string, body string"
_SESSION_KEY_SCHEMA = "sender string, tenant string"
_OPEN_SEARCH_SCHEMA = (
    "newest_id long, search_id long, query string, recent array<long>, n_older long"
)


def track_recent_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Stream the latest ``limit`` messages of each changed session, numbered by ``position`` from oldest to newest."""

    def update_recent_messages(
        session_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = latest = list(map(tuple, state.get[0])) if state.exists else []
        for pdf in pdfs:
            latest = nlargest(
                limit,
                [*latest, *_iter_tuples(pdf, _MESSAGE_COLUMNS)],
                key=itemgetter(0),
            )
        if latest != previous:
            state.update((latest,))
            rows = [
                (*session_key, position, *message)
                for position, message in enumerate(reversed(latest), 1)
            ]
            yield _to_pandas_frame(rows, "position", *_MESSAGE_COLUMNS)

    pruned_messages = _drop_superseded_messages(
        messages.select(*SESSION_KEY, *_MESSAGE_COLUMNS), "event_id", limit
    )
    return pruned_messages.groupBy(*SESSION_KEY).applyInPandasWithState(
        update_recent_messages,
        f"{_SESSION_KEY_SCHEMA}, position int, {_MESSAGE_SCHEMA}",
        f"newest array<struct<{_MESSAGE_SCHEMA}>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


class OpenSearch(NamedTuple):
    """A session's latest search and the "more" messages after it: the ``recent`` ids and a count of the older ones.

    If a late search precedes every id in ``recent``, ``n_older`` can become unknown (None) until the next search.
    """

    newest_id: int | None = None
    search_id: int | None = None
    query: str | None = None
    recent: Sequence[int] = ()
    n_older: int | None = 0

    @property
    def page(self) -> int | None:
        """The last page shown, or None if there is no search or the page is unknown."""
        return (
            None
            if self.query is None or self.n_older is None
            else 1 + len(self.recent) + self.n_older
        )

    def after(self, event_id: int, query: str | None, limit: int) -> "OpenSearch":
        """Return the state after a possibly out-of-order message: a search for ``query``, or a "more" if it is None."""
        updated = self._replace(
            newest_id=(
                event_id if self.newest_id is None else max(event_id, self.newest_id)
            )
        )
        if self.search_id is not None and event_id < self.search_id:
            return updated
        if query is None:
            recent = sorted([*self.recent, event_id])
            n_older = (
                None if self.n_older is None else self.n_older + (len(recent) > limit)
            )
            return updated._replace(recent=recent[-limit:], n_older=n_older)
        recent = [recent_id for recent_id in self.recent if recent_id > event_id]
        is_count_known = self.n_older == 0 or len(recent) < len(self.recent)
        return OpenSearch(
            updated.newest_id, event_id, query, recent, 0 if is_count_known else None
        )


def open_searches(requests: DataFrame) -> DataFrame:
    """Stream the search state as of *before* the batch, for each session with a search or "more" request in it.

    Each row has the ``search_query`` and ``page`` last shown, and the ``event_id`` of the latest search or "more".
    Sessions with no earlier search or "more" produce no row.
    """
    limit = MAX_RECENT_PAGES

    def update_open_search(
        session_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = search = OpenSearch(*state.get) if state.exists else OpenSearch()
        for pdf in pdfs:
            for event_id, query in sorted(
                _iter_tuples(pdf, ["event_id", "search_query"]), key=itemgetter(0)
            ):
                search = search.after(event_id, query, limit)
        state.update(search)
        if previous.newest_id is not None:
            yield _to_pandas_frame(
                [(*session_key, previous.newest_id, previous.query, previous.page)],
                "event_id",
                "search_query",
                "page",
            )

    paging_requests = requests.where("intent IN ('search', 'more')").select(
        *SESSION_KEY, "event_id", "search_query"
    )
    return (
        _drop_superseded_messages(paging_requests, "search_query", 1)
        .groupBy(*SESSION_KEY)
        .applyInPandasWithState(
            update_open_search,
            f"{_SESSION_KEY_SCHEMA}, event_id long, search_query string, page int",
            _OPEN_SEARCH_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _drop_superseded_messages(
    messages: DataFrame, count_column: str, limit: int
) -> DataFrame:
    """Drop a message if ``limit`` newer ones in the same session and Arrow batch have a non-null ``count_column``."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by(
                [(name, "descending") for name in (*SESSION_KEY, "event_id")]
            )
            is_session_start = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in SESSION_KEY
                )
            )
            is_counted = np.asarray(batch[count_column].is_valid())
            n_preceding = np.cumsum(is_counted) - is_counted
            session_offsets = np.maximum.accumulate(
                np.where(np.append(True, is_session_start), n_preceding, 0)
            )
            yield batch.filter(n_preceding - session_offsets < limit)

    return messages.mapInArrow(prune_batches, messages.schema)


def _iter_tuples(pdf: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    return zip(*(pdf[name].tolist() for name in columns))


def _to_pandas_frame(rows: list[tuple], *columns: str) -> pd.DataFrame:
    """Build a frame from rows prefixed with the session key. The object dtype stops pandas casting ids to float."""
    return pd.DataFrame(np.array(rows, object), columns=[*SESSION_KEY, *columns])
