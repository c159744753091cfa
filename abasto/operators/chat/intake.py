"""Parse raw webhook events into customer messages. Supports both batch and streaming DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    get_json_object,
    when,
)

from abasto.functions.json_text import parse_json_object
from abasto.functions.text import clean_text
from abasto.operators.joins import join_settings
from abasto.operators.ordering import top_n_per_key
from abasto.sources.schemas import SESSION_KEY

MESSAGE_SCHEMA = (
    "struct<`from`: string, id: string, type: string, text: struct<body: string>>"
)
# Only the presence of ``statuses`` matters, so it is read as a string regardless of its JSON type.
PAYLOAD_SCHEMA = f"metadata struct<phone_number_id: string>, messages array<{MESSAGE_SCHEMA}>, statuses string"


def parse_inbound_messages(events: DataFrame) -> DataFrame:
    """Add the message fields to each event, dropping delivery receipts, malformed JSON and events without a sender."""
    return (
        events.withColumn("document", parse_json_object(col("payload"), PAYLOAD_SCHEMA))
        .filter("document IS NOT NULL AND document.statuses IS NULL")
        .withColumn(
            "message", coalesce(get("document.messages", 0), _parse_first_message())
        )
        .selectExpr(
            *events.columns,
            "document.metadata.phone_number_id",
            "message.`from` AS sender",
            "message.id AS message_id",
            "message.type AS message_type",
            "message.text.body",
        )
        .filter("sender IS NOT NULL")
    )


def route_messages(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Return inbound messages with the recipient number's ``tenant`` and ``agent``, dropping those to unknown numbers."""
    routes = (
        companies.groupBy("phone_number_id")
        .agg(expr("min(struct(tenant, agent)) AS route"))
        .select("phone_number_id", "route.*")
    )
    return join_settings(
        parse_inbound_messages(events), routes, ["phone_number_id"], "inner"
    ).drop("phone_number_id")


def get_labelled_messages(companies: DataFrame, *logs: DataFrame) -> DataFrame:
    """Return the text messages in the chat logs that have an ``intent_label``, with their cleaned text as ``words``."""
    events = reduce(DataFrame.unionByName, logs).filter("intent_label IS NOT NULL")
    text_messages = route_messages(events, companies).filter("body IS NOT NULL")
    return text_messages.select(
        "tenant", "received_at", clean_text("body").alias("words"), "intent_label"
    )


def get_latest_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` messages of each session, by event id."""
    return top_n_per_key(messages, SESSION_KEY, [desc("event_id")], limit, "_age").drop(
        "_age"
    )


def _parse_first_message() -> Column:
    """Parse the first message by JSON path, since Spark nulls the whole array if any element has the wrong type."""
    has_sender = get_json_object("payload", "$.messages[0].from").isNotNull()
    return when(
        has_sender,
        from_json(get_json_object("payload", "$.messages[0]"), MESSAGE_SCHEMA),
    )
