"""Escalate conversations to the human support desk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    reverse,
    size,
    sort_array,
    when,
)

from abasto.functions.text import non_empty
from abasto.functions.times import epoch_micros_sql
from abasto.operators.joins import join_settings, skew_join
from abasto.operators.ordering import (
    balanced_block_id,
    with_row_number,
    with_preceding_aggregates,
    top_n_per_key,
)
from abasto.settings import MAX_SESSION_MESSAGES
from abasto.sources.schemas import SESSION_KEY
from abasto.sources.scratch import materialize

# The support desk stores ticket numbers under this context key.
TICKET_KEY = "customer_code"

_LAST_TICKET_EXPR = rf"""
    array_max(transform(
        filter(chat_context, e -> e.entry_key = '{TICKET_KEY}' AND e.entry_value RLIKE '\\A[0-9]+\\z'),
        e -> try_cast(e.entry_value AS int))) AS last_ticket
"""


def with_ticket_numbers(
    queued: DataFrame, companies: DataFrame, issued_tickets: DataFrame | None = None
) -> DataFrame:
    """Add ``ticket``: the row's queue ``position`` plus its tenant's highest stored or already issued ticket number."""
    last_tickets = companies.selectExpr("tenant", _LAST_TICKET_EXPR)
    if issued_tickets is not None:
        known_tickets = last_tickets.union(issued_tickets.select("tenant", "ticket"))
        last_tickets = known_tickets.groupBy("tenant").agg(
            F.max("last_ticket").alias("last_ticket")
        )
    return join_settings(queued, last_tickets).withColumn(
        "ticket", expr("coalesce(last_ticket, 0) + position")
    )


def assign_tickets(
    escalations: DataFrame,
    companies: DataFrame,
    issued_tickets: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ticket numbers to each tenant's escalations, in call order."""
    escalations = escalations.filter("tenant IS NOT NULL")
    queued = with_row_number(
        escalations,
        ["tenant"],
        balanced_block_id(escalations, ["tenant"], "call_id"),
        ["call_id"],
    )
    return with_ticket_numbers(queued, companies, issued_tickets).select(
        "call_id",
        "tenant",
        "ticket",
        "handoff.phone",
        "handoff.message_id",
        lit("TEXT").alias("message_type"),
        col("input_text").alias("message_text"),
        non_empty("handoff.customer_name").alias("customer_name"),
        non_empty("handoff.contact_reason").alias("contact_reason"),
    )


def build_handoff_documents(tickets: DataFrame) -> DataFrame:
    return tickets.selectExpr(
        "call_id",
        "tenant",
        "phone",
        "message_id",
        "message_type",
        "message_text",
        f"struct(CAST(ticket AS string) AS {TICKET_KEY}, customer_name, contact_reason) AS context",
    )


def build_escalation_histories(
    escalations: DataFrame,
    messages: DataFrame,
    max_messages: int = MAX_SESSION_MESSAGES,
) -> DataFrame:
    """Return the session's message count as of each escalation, and the text of its last ``max_messages`` messages.

    The cutoff is by timestamp but the latest messages are chosen by event id. The two orders differ, which rules out a
    sliding window, and joining escalations to messages would be quadratic for a busy session. Instead, a session's
    escalations are numbered by time and index a Fenwick tree: each message is added to the O(log n) nodes covering the
    first escalation at or after it, each node keeps its latest messages, and each escalation runs a prefix query that
    merges O(log n) nodes.
    """
    requests = escalations.selectExpr(
        "call_id", "tenant", "handoff.phone AS sender", "called_at AS moment"
    )
    sessions = requests.groupBy(*SESSION_KEY).agg(
        count("*").alias("n_asks"), F.max("moment").alias("last_ask")
    )
    prior_messages = (
        skew_join(messages, sessions, SESSION_KEY)
        .filter("received_at <= last_ask")
        .selectExpr(*SESSION_KEY, "received_at AS moment", "event_id", "body", "n_asks")
    )
    timeline = materialize(
        prior_messages.unionByName(
            requests.dropna(subset=SESSION_KEY), allowMissingColumns=True
        ),
        "session-timeline",
    )
    timeline = with_preceding_aggregates(
        timeline,
        SESSION_KEY,
        balanced_block_id(
            timeline, SESSION_KEY, epoch_micros_sql("moment"), "call_id", "event_id"
        ),
        ["moment", asc_nulls_first("call_id")],
        sums={
            "n_earlier": isnull("call_id").cast("int"),
            "asks_before": isnotnull("call_id").cast("int"),
        },
    )
    timeline = materialize(timeline, "counted-timeline")

    update_nodes_sql = "transform(sequence(0, int(log2(n_asks)) + 1), b -> ((asks_before >> b) + 1) << b)"
    node_messages = timeline.filter("call_id IS NULL").withColumn(
        "node", expr(f"explode(array_distinct({update_nodes_sql}))")
    )
    nodes = (
        top_n_per_key(
            node_messages.filter("node <= n_asks"),
            [*SESSION_KEY, "node"],
            [desc("event_id")],
            max_messages,
        )
        .groupBy(*SESSION_KEY, "node")
        .agg(expr("collect_list(struct(event_id, body)) AS newest"))
    )
    query_nodes_sql = "transform(sequence(0, int(log2(asks_before + 1)) + 1), b -> ((asks_before + 1) >> b) << b)"
    lookups = timeline.filter("call_id IS NOT NULL").selectExpr(
        "call_id",
        *SESSION_KEY,
        "n_earlier",
        f"explode(array_distinct({query_nodes_sql})) AS node",
    )
    histories = (
        skew_join(lookups, nodes, [*SESSION_KEY, "node"])
        .groupBy("call_id", "n_earlier")
        .agg(
            F.slice(
                sort_array(flatten(collect_list("newest")), asc=False), 1, max_messages
            ).alias("newest")
        )
        .withColumn("bodies", reverse(array_compact("newest.body")))
    )
    return requests.join(histories, "call_id", "left").select(
        "call_id",
        expr("coalesce(n_earlier, 0) AS n_earlier"),
        when(size("bodies") > 0, array_join("bodies", "\n")).alias("history"),
    )
