"""Route turns that the catalog agent cannot handle to the FAQ or to human support."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, lit

from abasto.functions.text import collect_sorted
from abasto.functions.times import epoch_micros_sql
from abasto.operators.chat.agent import CHAT_KEYS, TURN_KEYS
from abasto.operators.chat.escalations import TICKET_KEY, with_ticket_numbers
from abasto.operators.chat.faq import answer_by_similarity
from abasto.operators.joins import skew_join
from abasto.operators.ordering import balanced_block_id, with_row_number
from abasto.settings import MAX_SESSION_MESSAGES
from abasto.sources.scratch import materialize

UNKNOWN_ANSWER = (
    "No conozco la respuesta a esa consulta. Si lo deseas, te comunico con una persona."
)


def route_handoffs(
    turns: DataFrame,
    conversations: DataFrame,
    companies: DataFrame,
    faq_terms: DataFrame,
    issued_tickets: DataFrame | None = None,
    max_messages: int = MAX_SESSION_MESSAGES,
) -> DataFrame:
    """Return each turn with its ``desk``, plus its FAQ ``answer`` and ``source`` or its ``ticket`` and ``history``.

    Histories come from ``conversations``, which must contain these turns and all earlier ones. Tickets are numbered in
    arrival order, continuing from ``issued_tickets``. An unmatched FAQ question does not open a ticket.
    """
    questions = turns.filter("intent = 'faq'").selectExpr(
        *TURN_KEYS, "tenant", "text AS input_text"
    )
    answers = answer_by_similarity(questions, companies, faq_terms).select(
        *TURN_KEYS, "answer", "source"
    )

    escalations = turns.filter("intent = 'escalate'")
    block_id = balanced_block_id(
        escalations, ["tenant"], epoch_micros_sql("received_at")
    )
    queued = with_row_number(
        escalations, ["tenant"], block_id, ["received_at", "log", "event_id"]
    )
    tickets = with_ticket_numbers(queued, companies, issued_tickets).join(
        _get_message_histories(escalations, conversations, max_messages), TURN_KEYS
    )
    return (
        turns.join(answers, TURN_KEYS, "left")
        .join(tickets.select(*TURN_KEYS, "ticket", "history"), TURN_KEYS, "left")
        .selectExpr(
            "log",
            "event_id",
            "tenant",
            "sender",
            "text",
            "IF(intent IN ('faq', 'escalate'), intent, 'assistant') AS desk",
            "answer",
            "source",
            "ticket",
            "history",
            "message_id",
        )
    )


def faq_replies(routed_turns: DataFrame) -> DataFrame:
    reply = coalesce("answer", lit(UNKNOWN_ANSWER))
    return routed_turns.filter("desk = 'faq'").select(
        "log", "event_id", "tenant", "sender", reply.alias("reply")
    )


def build_ticket_documents(routed_turns: DataFrame) -> DataFrame:
    return routed_turns.filter("desk = 'escalate'").selectExpr(
        "log",
        "event_id",
        "tenant",
        "sender AS phone",
        "message_id",
        "'TEXT' AS message_type",
        "history AS message_text",
        f"struct(string(ticket) AS {TICKET_KEY}) AS context",
    )


def _get_message_histories(
    escalations: DataFrame, conversations: DataFrame, max_messages: int
) -> DataFrame:
    """Return the last ``max_messages`` texts up to each escalation. Joins on row number so no task scans a whole session."""
    messages = materialize(
        skew_join(
            conversations,
            escalations.select(*CHAT_KEYS).distinct(),
            CHAT_KEYS,
            "left_semi",
        ),
        "escalated",
    )
    messages = with_row_number(
        messages.select(*CHAT_KEYS, "event_id", "text"),
        CHAT_KEYS,
        balanced_block_id(messages, CHAT_KEYS, "event_id"),
        ["event_id"],
    )
    history_positions = messages.join(escalations, TURN_KEYS, "left_semi").selectExpr(
        *CHAT_KEYS,
        "event_id",
        f"explode(sequence(greatest(position - {max_messages - 1:d}, 1), position)) AS position",
    )
    history_messages = history_positions.join(
        messages.drop("event_id"), [*CHAT_KEYS, "position"]
    )
    return history_messages.groupBy(*TURN_KEYS).agg(
        array_join(collect_sorted("position", "text"), "\n").alias("history")
    )
