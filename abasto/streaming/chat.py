"""Processing steps for the chat event stream. Each has a stateful streaming part and a per-micro-batch part."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, expr, isnotnull, lit

from abasto.operators.catalog.index import RefreshableIndex
from abasto.operators.chat.intake import route_messages
from abasto.operators.chat.intents import (
    resolve_next_page_requests,
    identify_senders,
    match_intent_phrases,
    with_text,
)
from abasto.operators.chat.replies import build_search_replies
from abasto.operators.customers.identity import prefilter_by_identifiers
from abasto.operators.joins import (
    build_membership_predicate,
    prefilter_by_values,
    skew_join,
)
from abasto.operators.promotions.labels import Labeller
from abasto.sources.schemas import SESSION_KEY
from abasto.sources.scratch import materialize
from abasto.sources.store import Upsert, Version
from abasto.sources.tables import Tables
from abasto.streaming.sessions import track_recent_messages, open_searches

MEMORY_TABLE = "session_memory"
REQUESTS_TABLE = "chat_requests"
OUTBOX_TABLE = "outbox"

_IS_PAGING_INTENT = "intent IN ('search', 'more')"


@dataclass(frozen=True)
class SessionMemoryUpdater:
    """Keeps the latest ``limit`` messages of each session. Late messages are ordered by event id.

    The messages are held in the state store. Only changed sessions are upserted into the published table.
    """

    tables: Tables
    limit: int

    def with_state(self, events: DataFrame) -> DataFrame:
        return track_recent_messages(
            route_messages(events, self.tables["companies"]), self.limit
        )

    def __call__(
        self, changed: DataFrame, latest_version: Version
    ) -> dict[str, Upsert]:
        return {MEMORY_TABLE: Upsert(changed, SESSION_KEY, cluster_by="sender")}


@dataclass(frozen=True)
class RequestClassifier:
    """Classifies new messages and corrects stored "more" requests whose search or page is changed by a late message.

    New messages continue from their session's open search in the state store, and are numbered in blocks like any
    other table. The request log is read only for sessions with a late search or "more" request. Customers are
    prefiltered so that only possible matches for the batch's senders are shuffled.
    """

    tables: Tables

    def with_state(self, events: DataFrame) -> DataFrame:
        """Return the classified messages, plus their sessions' open searches as rows with a null ``intent``."""
        messages = with_text(route_messages(events, self.tables["companies"])).filter(
            "text IS NOT NULL"
        )
        # The generator blocks filter pushdown, so the text is evaluated once rather than once per phrase in a filter.
        messages = messages.withColumn("text", explode_outer(array("text")))
        requests = match_intent_phrases(messages).select(
            "event_id", *SESSION_KEY, "intent", "search_query", "page"
        )
        return requests.unionByName(open_searches(requests), allowMissingColumns=True)

    def __call__(self, batch: DataFrame, latest_version: Version) -> dict[str, Upsert]:
        return {
            REQUESTS_TABLE: _build_requests_upsert(
                self.changed_requests(batch, latest_version)
            )
        }

    def changed_requests(self, batch: DataFrame, latest_version: Version) -> DataFrame:
        customers = prefilter_by_identifiers(
            self.tables["customer_master"], batch.select("sender")
        )
        new_requests = materialize(
            identify_senders(batch.filter("intent IS NOT NULL"), customers),
            "new-requests",
        )
        session_requests = new_requests.withColumn("is_fresh", lit(True))
        if REQUESTS_TABLE in latest_version:
            prior_requests = _get_prior_requests(
                new_requests, batch.filter("intent IS NULL"), latest_version
            )
            session_requests = session_requests.unionByName(
                prior_requests.withColumn("is_fresh", lit(False)),
                allowMissingColumns=True,
            )
        next_page_requests = (
            resolve_next_page_requests(session_requests)
            .filter(
                "is_fresh OR NOT (search_query <=> continues.search_query AND page <=> continues.page)"
            )
            .withColumns(
                {
                    "search_query": col("continues.search_query"),
                    "page": col("continues.page"),
                }
            )
        )
        return new_requests.filter("intent != 'more'").unionByName(
            next_page_requests.select(new_requests.columns)
        )


@dataclass(frozen=True)
class SearchResponder(RequestClassifier):
    """Writes replies to new and corrected searches to an outbox, published in the same version as their requests.

    Each batch reads a single version of the index, the latest, and resolves stores and promotions only for the
    customers who searched.
    """

    index: RefreshableIndex
    labeller: Labeller
    default_list: str

    def __call__(self, batch: DataFrame, latest_version: Version) -> dict[str, Upsert]:
        requests = materialize(
            self.changed_requests(batch, latest_version), "changed-requests"
        )
        changes = {REQUESTS_TABLE: _build_requests_upsert(requests)}
        searches = requests.filter("search_query IS NOT NULL")
        if OUTBOX_TABLE in latest_version and searches.isEmpty():
            return changes
        customer_filter = build_membership_predicate(searches.select("customer_id"))(
            "customer_id"
        )
        tables = self.tables.with_table(
            "customer_master", self.tables["customer_master"].filter(customer_filter)
        )
        labeller = self.labeller.for_customers(customer_filter)
        replies = build_search_replies(
            searches, tables, labeller, self.default_list, self.index.latest()
        )
        return changes | {OUTBOX_TABLE: Upsert(replies, ["event_id"])}


def _build_requests_upsert(requests: DataFrame) -> Upsert:
    """Build the upsert with ``sender`` in the key, so filters on it are also pushed to the scan for replaced rows."""
    return Upsert(requests, ["sender", "event_id"], cluster_by="sender")


def _get_prior_requests(
    new_requests: DataFrame, search_states: DataFrame, latest_version: Version
) -> DataFrame:
    """Return the prior requests that new ones continue or change: the open search or, after a late message, the log."""
    affected_sessions = (
        new_requests.filter(_IS_PAGING_INTENT)
        .groupBy(*SESSION_KEY)
        .agg(F.min("event_id").alias("first_new"))
    )
    matched_searches = materialize(
        search_states.join(affected_sessions, SESSION_KEY), "open-searches"
    )
    needs_log = expr(
        "first_new < event_id OR search_query IS NOT NULL AND page IS NULL"
    )
    in_order_searches = (
        matched_searches.filter(~needs_log & isnotnull("page"))
        .withColumn("intent", lit("search"))
        .drop("first_new")
    )
    late_sessions = matched_searches.filter(needs_log).select(*SESSION_KEY, "first_new")
    if late_sessions.isEmpty():
        return in_order_searches
    logged_requests = _get_requests_since_last_search(
        latest_version.read(REQUESTS_TABLE), late_sessions
    ).select(new_requests.columns)
    return materialize(logged_requests, "open-lists").unionByName(
        in_order_searches, allowMissingColumns=True
    )


def _get_requests_since_last_search(
    stored_requests: DataFrame, late_sessions: DataFrame
) -> DataFrame:
    """Return the stored requests of each late session, starting at the last search before its ``first_new`` message."""
    session_requests = skew_join(
        prefilter_by_values(
            stored_requests.filter(_IS_PAGING_INTENT),
            late_sessions.select("sender"),
            "sender",
        ),
        late_sessions,
        SESSION_KEY,
    )
    last_search_sql = (
        "max(IF(intent = 'search' AND event_id < first_new, event_id, NULL))"
    )
    start_ids = session_requests.groupBy(*SESSION_KEY).agg(
        expr(f"coalesce({last_search_sql}, min(first_new)) AS start")
    )
    return skew_join(session_requests, start_ids, SESSION_KEY).filter(
        "event_id >= start"
    )
