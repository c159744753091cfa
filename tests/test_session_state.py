"""Tests for chat sessions held in the streaming state store. All chat turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from abasto.sources.store import Version
from abasto.streaming import sessions
from abasto.streaming.sessions import OpenSearch
from tests.support import to_records

# Consecutive IDs of this magnitude are indistinguishable when cast to float.
LARGE_ID = 2**62


@pytest.fixture
def reads(monkeypatch) -> list[str]:
    """Record the names of the published tables that are read."""
    table_names, original_read = [], Version.read
    monkeypatch.setattr(
        Version,
        "read",
        lambda version, name: table_names.append(name) or original_read(version, name),
    )
    return table_names


@given(
    st.dictionaries(st.integers(0, 30), st.sampled_from(["té", None, None, None])),
    st.integers(1, 5),
)
def test_open_search_page_is_correct_or_unknown_for_any_arrival_order(turns, limit):
    def replay_events(event_ids) -> OpenSearch:
        state = OpenSearch()
        for event_id in event_ids:
            state = state.after(event_id, turns[event_id], limit)
            assert len(state.recent) <= limit
        return state

    last_search_id = max(
        (event_id for event_id, query in turns.items() if query), default=None
    )
    expected_page = (
        None
        if last_search_id is None
        else sum(event_id >= last_search_id for event_id in turns)
    )
    assert replay_events(sorted(turns)).page == expected_page
    assert replay_events(turns).page == expected_page or (
        replay_events(turns).page is None and expected_page > limit
    )
    assert (replay_events(turns).search_id, replay_events(turns).newest_id) == (
        last_search_id,
        max(turns, default=None),
    )


def test_drops_superseded_messages_of_skewed_sender_before_shuffle(spark):
    messages_df = spark.range(3000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 'busy', concat('busy', chr(0), id)) AS sender",
        "'t' AS tenant",
        "id AS event_id",
    )
    retained_df = sessions._drop_superseded_messages(messages_df, "event_id", 2)
    assert sorted(
        row["event_id"] for row in to_records(retained_df.filter("sender = 'busy'"))
    ) == [1494, 1497, 2994, 2997]
    assert retained_df.count() == 2004
