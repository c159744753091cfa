"""Tests for FAQ answering and escalation tickets. All questions and complaints here are synthetic."""

import json

from abasto.plans import chat, models
from tests.rows import call, company
from tests.support import index_by_key, to_records, table_paths

FAQ = {
    "¿Cuál es el horario de atención?": "De 7 a 18.",
    "¿Cómo pago mi pedido?": "En efectivo al recibirlo.",
    "¿Puedo cancelar un pedido?": "Sí, antes de confirmarlo.",
    "¿Aceptan devoluciones?": "Solo por defectos.",
    "¿Cuándo pasa el vendedor?": "Cada martes.",
    "¿Cuánto tarda la entrega?": "Dos días.",
}


def test_faq_files_are_read_from_a_folder(spark, tmp_path):
    (tmp_path / "007.csv").write_bytes(
        '﻿P,R\r\n¿Abren?,Sí, a diario\r\n\nsin coma\nb,"x, ""y"""\n'.encode()
        + b"\xff\n"
    )
    (tmp_path / "empty.csv").write_text("")
    entries = index_by_key(
        chat.read_faq_file(spark, {}, folder=tmp_path),
        "line_no",
        "tenant",
        "question",
        "answer",
    )
    assert entries == {2: ("007", "¿Abren?", "Sí, a diario"), 5: ("007", "b", 'x, "y"')}


def test_paraphrased_questions_are_answered_and_unrelated_ones_declined(spark, shop):
    expected = {
        "horarios?": "De 7 a 18.",
        "como puedo pagar": "En efectivo al recibirlo.",
        "quiero anular mi orden": "Sí, antes de confirmarlo.",
        "puedo devolver algo": "Solo por defectos.",
        "cuando pasan los preventistas": "Cada martes.",
        "cuánto tardan en despachar": "Dos días.",
        "a que hora abre la tienda": "De 7 a 18.",
        "cuando llega mi pedido": "Dos días.",
        "cual es su pagina": None,
        "no comprendo": None,
        "donde esta mi pedido": None,
        "venden llantas": None,
        "quiero trabajar de vendedor en su empresa": None,
        "hola": None,
        "": None,
    }
    source = shop(
        companies=[
            company(
                faq=[
                    {"question": question, "answer": answer}
                    for question, answer in FAQ.items()
                ]
            )
        ],
        tool_calls=[
            call(n, "ask_faq", input_text=text) for n, text in enumerate(expected)
        ],
    )
    answers = chat.answer_faq_by_meaning(spark, source)
    assert index_by_key(answers, "request_id", "answer") == dict(
        enumerate(expected.values())
    )


def test_semantic_matching_preserves_literal_matches(spark, source):
    literal_answers = index_by_key(chat.answer_faq(spark, source), "call_id", "answer")
    semantic_answers = index_by_key(
        chat.answer_faq_by_meaning(spark, source).filter("origin = 'call'"),
        "request_id",
        "answer",
    )
    assert semantic_answers.keys() == literal_answers.keys()
    assert all(
        semantic_answers[call_id] == answer
        for call_id, answer in literal_answers.items()
        if answer
    )


def test_model_learns_paraphrases_and_negatives_from_labelled_questions(
    spark, shop, tmp_path
):
    labels = {
        "reciben billetes grandes": "¿Cómo pago mi pedido?",
        "dan crédito o fiado": "¿Dan crédito?",
        "horario del tren": "none",
        "aceptan cheques": "¿Cómo pago mi pedido?",
    }
    labelled_questions = [
        {
            "question_id": 100 * n + copy_index,
            "tenant": "another",
            "input_text": text,
            "faq_label": label,
        }
        | {"asked_at": "2026-06-23" if "cheques" in text else "2026-06-22"}
        for n, (text, label) in enumerate(labels.items())
        for copy_index in range(3)
    ]
    expected = {
        "hola, ¿y con billetes?": "En efectivo al recibirlo.",
        "hay fiado": None,
        "el horario del tren": None,
    }
    expected["cheques"] = None
    companies = [
        company(
            faq=[
                {"question": question, "answer": answer}
                for question, answer in FAQ.items()
            ]
        )
    ]
    chat.answer_faq_by_meaning(
        spark,
        shop(companies=companies, faq_questions=labelled_questions),
        output=tmp_path,
    )
    calls = [call(n, "ask_faq", input_text=text) for n, text in enumerate(expected)]
    answers = chat.answer_faq_by_meaning(
        spark, shop(companies=companies, tool_calls=calls), model=tmp_path
    )
    assert index_by_key(answers, "request_id", "answer") == dict(
        enumerate(expected.values())
    )


def test_held_out_questions_get_labelled_answer_or_are_declined(spark, sample):
    tables = table_paths(sample) | {"faq_questions": f"{sample}/faq_questions.parquet"}
    holdout_df = spark.read.parquet(tables["faq_questions"]).filter(
        "asked_at >= '2026-06-23' AND faq_label IS NOT NULL"
    )
    label_calls = holdout_df.selectExpr(
        "question_id AS call_id",
        "tenant",
        "'ask_faq' AS tool",
        "faq_label AS input_text",
    )
    expected = index_by_key(
        chat.answer_faq(spark, tables, calls=label_calls), "call_id", "answer"
    )
    actual = index_by_key(
        chat.answer_faq_by_meaning(spark, tables).filter("origin = 'question'"),
        "request_id",
        "answer",
    )
    for is_answerable, min_accuracy in ((True, 0.8), (False, 0.85)):
        is_correct = [
            actual[question_id] == answer
            for question_id, answer in expected.items()
            if bool(answer) == is_answerable
        ]
        print(
            f"answerable {is_answerable}: {sum(is_correct)} of {len(is_correct)} right"
        )
        assert sum(is_correct) >= min_accuracy * len(is_correct) > 0


def test_faq_precision_and_recall_on_unseen_wordings(spark, sample):
    metrics = (
        models.faq_matching_backtest(spark, sample)
        .filter("NOT is_seen_wording")
        .first()
    )
    assert metrics["precision"] > 0.85 and metrics["recall"] > 0.7


def test_intent_accuracy_on_unseen_wordings(spark, sample):
    rows = [
        row
        for row in to_records(models.agent_intent_backtest(spark, sample))
        if not row["is_seen_wording"]
    ]
    assert (
        sum(row["n_right"] for row in rows)
        > 0.8 * sum(row["n_messages"] for row in rows)
        > 0
    )


def test_ticket_numbers_persist_and_increment_across_runs(spark, shop, tmp_path):
    existing_context = [
        {"entry_key": "customer_code", "entry_value": value}
        for value in ("7", "abc", "41")
    ]
    first_call = call(
        5,
        "escalate",
        input_text="queja",
        handoff={"phone": "555", "customer_name": "Ana", "contact_reason": ""},
    )
    for calls in ([first_call], [first_call], [call(2, "escalate"), first_call]):
        source = shop(
            companies=[company(chat_context=existing_context)], tool_calls=calls
        )
        tickets = chat.escalate_to_human(spark, source, output=tmp_path)
    assert index_by_key(tickets, "call_id", "ticket") == {5: 42, 2: 43}

    lines = [
        line
        for file in tmp_path.glob("data/*/handoffs.json/part-*")
        for line in file.read_text().splitlines()
    ]
    contexts = sorted(
        (document["call_id"], document["context"])
        for document in map(json.loads, lines)
    )
    assert contexts == [
        (2, {"customer_code": "43"}),
        (5, {"customer_code": "42", "customer_name": "Ana"}),
    ]
