"""Tests for the catalog agent and its handoffs. All chat turns, questions and model responses here are synthetic."""

import json
from collections import defaultdict

import pytest

from abasto.operators.chat.agent import BASE_PRICE_NOTICE, FALLBACK_REPLIES
from abasto.operators.chat.handoffs import UNKNOWN_ANSWER
from abasto.operators.chat.mentions import ONE_AT_A_TIME
from abasto.plans import chat, streams_sql
from abasto.settings import TRAINING_CUTOFF
from abasto.sources.store import VersionedStore
from tests.rows import (
    HIERARCHY_NODES,
    call,
    company,
    customer,
    inventory_row,
    message,
    discount_benefit,
    product,
    promotion,
    tier,
)
from tests.support import index_by_key, read_table, to_records, run_sql

TEAS = [f"Tisana {n}" for n in range(1, 8)]
BEFORE_CUTOFF = "2026-06-22 23:59:59"


@pytest.fixture
def tea_house(shop):
    names = [*TEAS, "Té verde", "Café"]
    settings = {
        "faq": [{"question": "¿Cuál es el horario?", "answer": "De 7 a 18."}],
        "chat_context": [{"entry_key": "customer_code", "entry_value": "41"}],
    }
    return lambda **tables: shop(
        companies=[company(**settings)],
        customer_master=[customer()],
        hierarchy_nodes=HIERARCHY_NODES,
        products=[product(name) for name in names],
        inventory=[inventory_row(name, 3) for name in names],
        promotions=[
            promotion(
                "1",
                tiers=[tier(1, 9)],
                benefits=[discount_benefit(5)],
                skus=["Café", TEAS[5]],
            )
        ],
        **tables,
    )


def index_by_turn(result) -> dict[tuple, dict]:
    return {(row["log"], row["event_id"]): row for row in to_records(result)}


def get_holdout_labels(folder: str) -> dict[tuple, str]:
    events = (
        (log, row)
        for log in chat.CHAT_LOGS
        for row in read_table(folder, log)
        if row["intent_label"]
    )
    return {
        (log, row["event_id"]): row["intent_label"]
        for log, row in events
        if row["received_at"] >= TRAINING_CUTOFF
    }


def test_agent_tracks_context_across_turns(spark, tea_house):
    turns = [
        ("más", "more", None, []),
        ("Hola, busco tisanas porfa", "search", 1, TEAS[:5]),
        ("¿Qué hay?", "categories", None, []),
        (None, "more", 2, TEAS[5:]),
        ("más", "more", 3, []),
        ("precio del 1 y cuánto hay", "price", None, TEAS[5:6]),
        ("ofertas y más opciones", "promotions", None, ["Café", TEAS[5]]),
        ("stock", "stock", None, ["Café", TEAS[5]]),
        ("precio de verdes", "price", None, ["Té verde"]),
        ("hola, ¿hay existencia del segundo?", "stock", None, TEAS[5:6]),
        ("precio del 01 con y sin promoción", "price", None, ["Café"]),
        ("precio del 3", "price", None, []),
        ("más", "more", 4, []),
        ("jaja", "other", None, []),
    ]
    events = [
        message(n, text, audio_response='{"text": "Siguiente"}')
        for n, (text, *_) in enumerate(turns)
    ]
    events += [
        message(20, "busco café", sender="stranger"),
        message(21, None, audio_response='{"text": "[SIN_VOZ]"}'),
    ]
    source = tea_house(chat_events=events, catalog_chats=[message(7, "stock")])
    replies = index_by_turn(chat.catalog_agent_replies(spark, source))

    expected = {
        ("chat_events", n): tuple(outcome) for n, (_, *outcome) in enumerate(turns)
    }
    expected |= {
        ("chat_events", 20): ("unidentified", None, []),
        ("catalog_chats", 7): ("stock", None, []),
    }
    assert {
        turn: (row["action"], row["page"], row["skus"]) for turn, row in replies.items()
    } == expected
    reply_lines = [
        replies["chat_events", n]["reply"].splitlines() for n in range(len(turns))
    ]
    assert reply_lines[3][:-1] == [
        "🛒 Opciones 6 a 7 de 7:",
        "1. *Tisana 6* — Unidad — *Q11.20*",
        "   🎁 Descuentos:",
        "      - 5% (1-9 u)",
        "2. *Tisana 7* — Unidad — *Q11.20*",
    ]
    assert "*Abarrotes* (9)" in reply_lines[2][1]
    assert (reply_lines[0], reply_lines[4]) == (
        [FALLBACK_REPLIES["more"]],
        [FALLBACK_REPLIES["list_ended"]],
    )
    assert reply_lines[5] == [
        "*Tisana 6* cuesta Q11.20, con impuesto.",
        "Descuentos:",
        "5% (1-9 u)",
        ONE_AT_A_TIME,
    ]
    assert reply_lines[7] == [
        "De *Café* hay 3 en existencia.",
        "De *Tisana 6* hay 3 en existencia.",
    ]
    assert (reply_lines[6][-1], reply_lines[10][-1]) == (
        ONE_AT_A_TIME,
        BASE_PRICE_NOTICE,
    )


def test_saved_model_classifies_free_text_using_labels_before_cutoff(
    spark, tea_house, tmp_path
):
    expected = {
        "hola buenas oye disculpa mire fíjese busco tisanas": ("search", "tisana"),
        "té verde": ("search", "té verde"),
        "algo que sea VERDE": ("search", "verde"),
        "quiero tisanas": ("search", "tisana"),
        "tendrán cafes": ("search", "café"),
        "que promociones hay": ("promotions", None),
        "tienes ofertas": ("promotions", None),
        "quiero hablar con un asesor": ("escalate", None),
        # Fixed-phrase rules take precedence over the model.
        "busco tizana": ("search", "tizana"),
        "necesito un asesor": ("search", "un asesor"),
        # These appear only in the labelled chats below; the "remates" labels miss the training cutoff.
        "ando tras tizana": ("search", "tizana"),
        "y las gangas?": ("promotions", None),
        "remates": ("other", None),
    }
    labelled = [("alguna ganga hoy", "promotions", BEFORE_CUTOFF)] * 3 + [
        ("remates", "promotions", "2026-06-23")
    ] * 3
    labelled += [
        (f"ando tras {name}", "search", BEFORE_CUTOFF)
        for name in ("café", "tisana", "té")
    ]
    training_events = [
        message(n, text, intent_label=label, received_at=ts)
        for n, (text, label, ts) in enumerate(labelled)
    ]
    chat.hand_off_chat_turns(
        spark, tea_house(catalog_chats=training_events), output=tmp_path
    )

    source = tea_house(
        chat_events=[message(n, text) for n, text in enumerate(expected)]
    )
    replies = chat.catalog_agent_replies(
        spark, source, model=tmp_path, cards=True
    ).toArrow()
    assert index_by_key(replies, "event_id", "action", "search_query") == dict(
        enumerate(expected.values())
    )
    assert (
        "[SEND_PRODUCTS]\nCafé|Café|11.20||\n[/SEND_PRODUCTS]"
        in index_by_key(replies, "event_id", "reply")[4]
    )


def test_agent_matches_phrase_rules_and_meets_holdout_accuracy_on_sample(spark, sample):
    replies = index_by_turn(chat.catalog_agent_replies(spark, sample))
    rule_intents = index_by_key(
        run_sql(sample, streams_sql.STREAM_CLASSIFY_REQUESTS_SQL), "event_id", "intent"
    )
    assert {
        event_id for log, event_id in replies if log == "chat_events"
    } == rule_intents.keys()
    assert all(
        replies["chat_events", n]["action"] == intent
        for n, intent in rule_intents.items()
        if intent != "other"
    )
    assert all(row["reply"] for row in replies.values())

    for log in chat.CHAT_LOGS:
        holdout = [
            (replies[turn], label)
            for turn, label in get_holdout_labels(sample).items()
            if turn in replies
        ]
        is_correct = [
            row["action"] == label
            for row, label in holdout
            if row["log"] == log and row["customer_id"]
        ]
        print(f"{log}: {sum(is_correct)} of {len(is_correct)} held-out turns")
        assert sum(is_correct) >= 0.8 * len(is_correct) > 0


def test_turns_are_handed_off_once_with_unique_tickets(spark, tea_house, tmp_path):
    complaint = "quiero hablar con un vendedor"
    events = [message(n, f"jaja {n}") for n in range(31)] + [
        message(31, complaint),
        message(32, "horarios?", "guest"),
    ]
    training_fields = {"intent_label": "faq", "received_at": BEFORE_CUTOFF}
    catalog_events = [
        message(31, complaint),
        message(1, "dan fiado", "guest", **training_fields),
    ]
    calls = [call(1, "escalate")]
    for late_events in (
        [],
        [message(40, complaint, "guest", received_at=BEFORE_CUTOFF)],
    ):
        source = tea_house(
            chat_events=events + late_events,
            catalog_chats=catalog_events,
            tool_calls=calls,
        )
        handoffs = index_by_turn(
            chat.hand_off_chat_turns(spark, source, output=tmp_path)
        )
        assert index_by_key(
            chat.escalate_to_human(spark, source, output=tmp_path), "call_id", "ticket"
        ) == {1: 44}

    assert {
        turn: (row["ticket"], row["history"])
        for turn, row in handoffs.items()
        if row["desk"] == "escalate"
    } == {
        ("catalog_chats", 31): (42, complaint),
        ("chat_events", 31): (
            43,
            "\n".join([*(f"jaja {n}" for n in range(2, 31)), complaint]),
        ),
        ("chat_events", 40): (45, f"horarios?\n{complaint}"),
    }
    assert {row["source"] for row in handoffs.values()} == {
        None,
        "own",
        "none",
    } and len(handoffs) == 36
    replies_df = VersionedStore(spark, tmp_path).latest().read("faq_replies")
    assert index_by_key(replies_df, "event_id", "reply") == {
        32: "De 7 a 18.",
        1: UNKNOWN_ANSWER,
    }
    files = tmp_path.glob("data/*/chat_handoffs.json/part-*")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(
        (doc["context"]["customer_code"], doc["phone"], doc["message_id"])
        for doc in documents
    ) == [("42", "c", "m31"), ("43", "c", "m31"), ("45", "guest", "m40")]


def test_handoff_routing_meets_holdout_precision_and_recall_on_sample(spark, sample):
    handoffs = index_by_turn(chat.hand_off_chat_turns(spark, sample))
    histories = defaultdict(list)
    for _, row in sorted(handoffs.items()):
        (texts := histories[row["log"], row["tenant"], row["sender"]]).append(
            row["text"]
        )
        assert row["history"] == (
            "\n".join(texts[-30:]) if row["desk"] == "escalate" else None
        )

    holdout = [
        (handoffs[turn]["desk"], label)
        for turn, label in get_holdout_labels(sample).items()
        if turn in handoffs
    ]
    for desk in ("faq", "escalate"):
        n_predicted, n_labelled = (
            sum(pair[i] == desk for pair in holdout) for i in (0, 1)
        )
        print(
            f"{desk}: {holdout.count((desk, desk))} right of {n_predicted} sent and {n_labelled} meant"
        )
        assert holdout.count((desk, desk)) >= 0.7 * max(n_predicted, n_labelled) > 0
