"""Batch chat jobs: questions, templates, photos, voice notes, replies and hand-offs.

Jobs that classify free text train on labelled data from before ``cutoff`` and publish the trained model alongside
their result. Pass that output path as ``model`` in a later run to reuse the model and skip training.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from abasto.functions.times import to_timestamp_ntz
from abasto.operators.carts.commands import LINE_HISTORY, CommandDesk
from abasto.operators.carts.headers import CHAT_CARTS
from abasto.operators.carts.replay import ADD
from abasto.operators.carts.state import CartState
from abasto.operators.catalog.index import load_index
from abasto.operators.chat import (
    agent,
    cart_replies,
    escalations,
    faq,
    handoffs,
    intake,
    mentions,
    model_output,
    replies,
    templates,
)
from abasto.operators.chat.reminders import READY, REMINDER_TEMPLATE, cart_reminders
from abasto.operators.chat.understanding import IntentModel
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.operators.promotions.labels import DETAILED, Labeller
from abasto.plans.update import updating
from abasto.settings import AS_OF, DEFAULT_LIST, MAX_SESSION_MESSAGES, TRAINING_CUTOFF
from abasto.sources.applied import APPLIED_EVENTS
from abasto.sources.faq_files import parse_faq_files, read_faq_folder
from abasto.sources.schemas import SCHEMAS
from abasto.sources.scratch import materialize
from abasto.sources.store import Append, JsonDocuments, VersionedStore
from abasto.sources.tables import Source, Tables, customer_id_or_null
from abasto.streaming import rewinding

CHAT_LOGS = ("chat_events", "catalog_chats")

_FAQ_TERMS = "faq_terms"
_HANDED_TURNS = "handed_turns"


def read_faq_file(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Load the two-column FAQ files from the companies table, or from ``<tenant>.csv`` files in ``folder``."""
    if folder:
        return read_faq_folder(spark, folder)
    return parse_faq_files(Tables(spark, source)["companies"], "tenant", "faq_csv")


def answer_faq(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Answer questions from the tenant's own FAQ, falling back to its FAQ file. Unmatched questions get no answer."""
    tables = Tables(spark, source, calls)
    answers = faq.answer_by_exact_match(
        tables.calls("ask_faq", "input_text"), tables["companies"]
    )
    return answers.select("call_id", "answer", "source")


def answer_faq_by_meaning(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    questions: str | DataFrame | None = None,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    min_similarity: float = faq.MIN_SIMILARITY,
    min_margin: float = faq.MIN_MARGIN,
) -> DataFrame:
    """Answer free-text questions from the most similar FAQ entry, or abstain if there is no confident match.

    Processes both the calls and the rows of ``faq_questions`` (or ``questions``, if given). If there are no labelled
    questions, matching uses only the FAQ text.
    """
    with updating(spark, source, "answer_faq_by_meaning", output, calls) as update:
        tables = update.tables
        faq_terms = _get_faq_terms(update.tables, model, cutoff)
        question_rows = _given(tables, questions, "faq_questions").select(
            "question_id", "tenant", "input_text"
        )
        requests = (
            tables.calls("ask_faq", "input_text", lit("call"))
            .union(question_rows.withColumn("origin", lit("question")))
            .toDF("request_id", "tenant", "input_text", "origin")
        )
        answers = faq.answer_by_similarity(
            requests, tables["companies"], faq_terms, min_similarity, min_margin
        )
        answers = answers.selectExpr(
            "origin",
            "request_id",
            "tenant",
            "question AS faq_question",
            "answer",
            "source",
        )
        return update.publish({"faq_answers": answers, _FAQ_TERMS: faq_terms}).read(
            "faq_answers"
        )


def get_templates(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Look up active message templates by name, each flattened into header, body, footer, variables and buttons."""
    tables = Tables(spark, source, calls)
    flat_templates = templates.flatten_templates(
        templates.template_documents(tables["companies"])
    )
    return templates.find_templates(
        tables.calls("get_templates", "input_text"), flat_templates
    )


def export_template_documents(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each lookup's matching templates as nested JSON, then read them back and return their element counts."""
    with updating(spark, source, "export_template_documents", output, calls) as update:
        documents = templates.template_documents(update.tables["companies"])
        matches = templates.find_templates(
            update.tables.calls("get_templates", "input_text"), documents
        )
        published = update.publish({"template_documents": JsonDocuments(matches)}).read(
            "template_documents"
        )
    return published.selectExpr(
        "call_id",
        "template_id",
        "size(components) AS n_components",
        "size(flatten(components.buttons)) AS n_buttons",
        "size(flatten(components.examples)) AS n_examples",
    )


def parse_image_results(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the vision model's stored responses into product attributes and a search query."""
    events = Tables(spark, source)["chat_events"].filter("image_response IS NOT NULL")
    return model_output.with_image_result(events).selectExpr(
        "event_id", "photo IS NOT NULL AS ok", "photo.*"
    )


def parse_transcripts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract usable transcripts from the speech model's stored responses, and flag inaudible voice notes."""
    events = Tables(spark, source)["chat_events"].filter("audio_response IS NOT NULL")
    return model_output.with_transcript(events).selectExpr(
        "event_id",
        "transcript IS NOT NULL AS ok",
        "coalesce(transcript, '') AS transcript",
    )


def search_by_photo(
    spark: SparkSession, source: Source, *, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Return the first page of matching products from the customer's catalog for each photo they sent."""
    tables = Tables(spark, source)
    return replies.find_photo_matches(
        _load_messages(tables), tables, default_list
    ).select(
        "event_id",
        "position",
        "customer_id",
        "search_query",
        "total",
        "sku",
        "name",
        "gross_price",
        "is_exact",
    )


def catalog_agent_replies(
    spark: SparkSession,
    source: Source,
    *,
    logs: Sequence[str] = CHAT_LOGS,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
    cards: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Reply to each text or voice turn with search results, categories, promotions, or listed products' stock or price.

    ``logs`` holds the names or paths of chat event tables. If ``cards`` is set, lists are sent as image cards.
    """
    with updating(spark, source, "catalog_agent_replies", output) as update:
        tables = update.tables
        promotions = PromotionBook.on(update.tables, as_of)
        turns, intent_model = _classify_logs(tables, logs, model, cutoff)
        responses = agent.agent_replies(
            turns, tables, promotions, default_list, cards, load_index(spark, index)
        )
        return update.publish(
            {"agent_replies": responses, **intent_model.saved()}
        ).read("agent_replies")


def hand_off_chat_turns(
    spark: SparkSession,
    source: Source,
    *,
    logs: Sequence[str] = CHAT_LOGS,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    memory: int = MAX_SESSION_MESSAGES,
) -> DataFrame:
    """Answer business questions in the chat from the FAQ, and assign a ticket to each request for a human agent.

    Turns, including those from unknown senders, use the same intent classification as the catalog agent. Replies are
    written to ``faq_replies`` and one JSON document per ticket to ``chat_handoffs``. Later runs with the same ``output``
    process only new turns and continue the ticket sequence that this job shares with ``escalate_to_human`` there.
    """
    with updating(spark, source, "hand_off_chat_turns", output) as update:
        tables = update.tables
        faq_terms = _get_faq_terms(update.tables, model, cutoff)
        turns, intent_model = _classify_logs(tables, logs, model, cutoff)
        new_turns = turns
        for processed_turns in tables.logged(_HANDED_TURNS):
            new_turns = new_turns.join(processed_turns, agent.TURN_KEYS, "left_anti")
        routed_turns = handoffs.route_handoffs(
            new_turns,
            turns,
            tables["companies"],
            faq_terms,
            _get_issued_tickets(tables),
            memory,
        )
        routed_turns = materialize(routed_turns, "handed-turns")
        changes = {
            _HANDED_TURNS: Append(routed_turns.drop("message_id")),
            "faq_replies": Append(handoffs.faq_replies(routed_turns)),
            "chat_handoffs": JsonDocuments(
                handoffs.build_ticket_documents(routed_turns),
                keep_nulls=False,
                append=True,
            ),
        }
        version = update.publish(
            changes | intent_model.saved() | {_FAQ_TERMS: faq_terms}
        )
    return reduce(
        DataFrame.union, Tables(spark, source, changed=version).logged(_HANDED_TURNS)
    )


def answer_product_questions(
    spark: SparkSession,
    source: Source,
    *,
    events: str | DataFrame | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Answer stock and price questions about the last list shown, a numbered item in it, or a product given by name.

    Reads chat events from ``events`` if given, otherwise from ``catalog_chats``.
    """
    tables = Tables(spark, source)
    labeller = Labeller(PromotionBook.on(tables, as_of), tables["products"], DETAILED)
    return mentions.resolve_product_questions(
        _load_messages(tables, events, "catalog_chats"), tables, labeller, default_list
    )


def take_chat_orders(
    spark: SparkSession,
    source: Source,
    *,
    events: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Add products ordered in the chat, by list position or by name, to the customers' carts.

    Orders are applied idempotently, in event order, at the price shown to the customer. Returns each order's outcome.
    """
    with updating(spark, source, "take_chat_orders", output) as update:
        tables = update.tables
        orders = materialize(
            mentions.resolve_orders(
                _load_messages(tables, events), tables, default_list
            ),
            "chat-orders",
        )
        orders = update.unapplied(
            orders.withColumnRenamed("event_id", "call_id"), APPLIED_EVENTS
        )
        commands = orders.filter("sku IS NOT NULL").selectExpr(
            "*", f"'{ADD}' AS tool", "string(NULL) AS store", "false AS add_all"
        )
        processor = CommandDesk(
            tables, PromotionBook.on(tables, as_of), as_of, default_list, CHAT_CARTS
        )
        state, results, _ = processor.edit(CartState.of(tables), ADD, commands)
        outcomes = orders.join(
            results.drop("sku", "qty"), "call_id", "left"
        ).selectExpr(
            "call_id AS event_id",
            "tenant",
            "customer_id",
            "qty",
            "coalesce(outcome, 'unresolved') AS outcome",
            "sku",
            "unit_price",
            "line_id",
            "cart_total",
            "cart_id",
        )
        update.publish(state.tables(), outcomes, touched_carts=results)
        return update.outcomes().drop("cart_id")


def add_to_cart_replies(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Reply to each add-to-cart request with the cart state immediately after it, or with the rejection reason.

    Calls already applied by ``add_to_cart`` or the cart stream are answered from their recorded results. Other calls
    are answered from a dry run of ``add_to_cart``, which modifies no carts. The replies are also published as JSON.
    """
    with updating(spark, source, "add_to_cart_replies", output, calls) as update:
        tables = update.tables
        commands = tables.calls(
            ADD,
            "tool",
            customer_id_or_null(),
            "store",
            "sku",
            "qty",
            "unit_price",
            "add_all",
        )
        processor = CommandDesk(
            tables, PromotionBook.on(tables, as_of), as_of, default_list
        )
        dry_run = processor.edit(CartState.of(tables), ADD, update.unapplied(commands))
        logs = (
            dry_run.outcomes,
            tables.published("add_to_cart_outcomes"),
            *tables.logged(rewinding.OUTCOMES),
        )
        outcomes = reduce(
            DataFrame.union,
            (
                log.select(cart_replies.ADD_OUTCOME_COLUMNS)
                for log in logs
                if log is not None
            ),
        )
        history = reduce(DataFrame.union, tables.logged(LINE_HISTORY), dry_run.history)
        answers = cart_replies.add_answers(
            commands, outcomes, history, tables["products"]
        )
        version = update.publish(
            {"add_answers": JsonDocuments(answers, keep_nulls=False)}
        )
    return version.read("add_answers").select("call_id", "outcome", "message")


def prepare_checkouts(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build each chat order's checkout: cart link, repriced amounts, receipt and usual purchases not in the cart."""
    tables = Tables(spark, source, calls)
    requests = tables.calls("checkout_link", customer_id_or_null(), "input_text")
    return cart_replies.build_checkouts(
        requests, tables, PromotionBook.on(tables, as_of), as_of
    )


def send_cart_reminders(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    template: str = REMINDER_TEMPLATE,
) -> DataFrame:
    """Prepare a template message for each customer with an unfinished cart, or record why it cannot be sent.

    Ready messages are queued in ``reminder_outbox``, deduplicated by cart and template across runs. The rest are
    written to ``reminders_held_back``. This job does not deliver any messages.
    """
    with updating(spark, source, "send_cart_reminders", output) as update:
        reminders = materialize(
            cart_reminders(update.tables, as_of, template), "reminders"
        )
        ready = reminders.filter(col("outcome") == READY).drop("outcome")
        for queued in update.tables.logged("reminder_outbox"):
            ready = ready.join(queued, ["cart_id", "template_id"], "left_anti").select(
                ready.columns
            )
        held_back = reminders.filter(col("outcome") != READY).drop(
            "vars", "message", "marker"
        )
        changes = {
            "cart_reminders": reminders,
            "reminder_outbox": Append(ready),
            "reminders_held_back": held_back,
        }
        return update.publish(changes).read("cart_reminders")


def escalate_to_human(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Assign a ticket to each escalated conversation and publish its hand-off document for the support team.

    Later runs with the same ``output`` preserve existing tickets and continue the sequence for new calls.
    """
    with updating(spark, source, "escalate_to_human", output, calls) as update:
        requests = update.new_calls("escalate", "input_text", "handoff")
        tickets = escalations.assign_tickets(
            requests, update.tables["companies"], _get_issued_tickets(update.tables)
        )
        documents = JsonDocuments(
            escalations.build_handoff_documents(tickets), keep_nulls=False, append=True
        )
        update.publish({"handoffs": documents}, tickets)
        return update.outcomes()


def escalation_histories(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    memory: int = MAX_SESSION_MESSAGES,
) -> DataFrame:
    """Reconstruct the assistant's conversation history as of each escalation, limited to ``memory`` messages."""
    tables = Tables(spark, source, calls)
    return escalations.build_escalation_histories(
        tables.calls("escalate", "called_at", "handoff"), _load_messages(tables), memory
    )


def _load_messages(
    tables: Tables,
    events: str | DataFrame | None = None,
    table_name: str = "chat_events",
) -> DataFrame:
    """Load customer messages from ``events`` (a DataFrame or path), defaulting to the source table ``table_name``."""
    return intake.route_messages(
        _given(tables, events, table_name), tables["companies"]
    )


def _given(tables: Tables, rows: str | DataFrame | None, name: str) -> DataFrame:
    """Return the source table ``name``, unless ``rows`` overrides it with a DataFrame or Parquet path."""
    if isinstance(rows, DataFrame):
        return rows
    return (
        tables.spark.read.schema(SCHEMAS[name]).parquet(str(rows))
        if rows
        else tables[name]
    )


def _classify_logs(
    tables: Tables, logs: Sequence[str], model: str | None, cutoff: date
) -> tuple[DataFrame, IntentModel]:
    """Classify the turns in ``logs`` by intent, and return them with the model that was loaded or trained."""
    events = {
        log: tables[log] if log in CHAT_LOGS else _given(tables, log, "chat_events")
        for log in logs
    }
    if model:
        intent_model = IntentModel.loaded(
            VersionedStore(tables.spark, model).latest(), tables
        )
    else:
        labelled = intake.get_labelled_messages(tables["companies"], *events.values())
        intent_model = IntentModel.learned(
            labelled.filter(col("received_at") < to_timestamp_ntz(cutoff)), tables
        )
    return agent.classify_turns(events, tables, intent_model), intent_model


def _get_faq_terms(tables: Tables, model: str | None, cutoff: date) -> DataFrame:
    if model:
        return VersionedStore(tables.spark, model).latest().read(_FAQ_TERMS)
    return faq.train_faq_terms(
        tables["faq_questions"].filter(col("asked_at") < to_timestamp_ntz(cutoff))
    )


def _get_issued_tickets(tables: Tables) -> DataFrame | None:
    logs = [*tables.logged("escalate_to_human_outcomes"), *tables.logged(_HANDED_TURNS)]
    return (
        reduce(DataFrame.union, (log.select("tenant", "ticket") for log in logs))
        if logs
        else None
    )
