"""Transcript parsing tests: Viterbi against brute force, and role accuracy on held-out chats. All data is synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from abasto.llm.arrays import lengths_to_bounds
from abasto.llm.transcripts import (
    SpeakerModel,
    fit_speaker_model,
    parse_transcripts,
    render_chatml,
)
from tests.llm.corpora import collect_by_doc_id, documents, generate_prose


@pytest.fixture(scope="module")
def untrained(spark) -> SpeakerModel:
    labels = "CAST(NULL AS array<struct<role: string, opens: boolean, is_marked: boolean>>) AS labels"
    return fit_speaker_model(spark.sql(f"SELECT '' AS text, {labels} LIMIT 0"))


def parse_turns(
    spark, model: SpeakerModel, texts: list[str | None]
) -> list[list[tuple[str, str]]]:
    parsed = collect_by_doc_id(parse_transcripts(documents(spark, texts), model))
    return [
        [(turn["role"], turn["text"]) for turn in parsed[doc_id]["turns"]]
        for doc_id in range(len(texts))
    ]


def chat(seed: int) -> dict:
    """Generate a labeled two-speaker chat of short questions and long answers.

    Speaker names do not indicate roles, and about a third of the turns have no speaker marker.
    """
    rng = random.Random(seed)
    names = rng.sample(["Sam", "Robin", "Noa", "Kim"], 2)
    lines = []
    labels = []
    turns = []
    for turn in range(rng.randint(1, 6)):
        role, n_lines, n_words, ending = [
            ("user", 1, 5, "?"),
            ("assistant", rng.randint(1, 3), 30, "."),
        ][turn % 2]
        content = [
            " ".join(generate_prose(rng.getrandbits(30), n_words).split()) + ending
            for _ in range(n_lines)
        ]
        turns.append((role, "\n".join(content)))
        is_marked = rng.random() > 1 / 3
        lines += [f"{names[turn % 2]}: " * is_marked + content[0], *content[1:], ""]
        labels += [
            {"role": role, "opens": line == 0, "is_marked": is_marked}
            for line in range(n_lines + 1)
        ]
    return {"text": "\n".join(lines), "labels": labels, "turns": turns}


def make_agent_session(seed: int, markers: dict[str, str]) -> dict:
    """Generate a labeled agent session that is ambiguous to parse.

    Sessions can include consecutive turns by one speaker, tool results, code blocks with marker-like lines, and
    prefixes such as "Note:" that are not speaker markers.
    """
    rng, role, lines, labels, turns = random.Random(seed), "user", [], [], []
    next_roles = {
        "user": ["user", *["assistant"] * 4],
        "assistant": ["user"] * 3 + ["assistant", "tool"],
    }
    for _ in range(rng.randint(8, 14)):
        content = [
            " ".join(generate_prose(rng.getrandbits(30), rng.randint(3, 30)).split())
        ]
        remark = f"{rng.choice(['Note', 'Warning', 'Tip'])}: {content[0]}"
        content += rng.choice(
            [[remark], ["```yaml", "User: bob", "a: 1", "```"], *[[]] * 6]
        )
        turns.append((role, "\n".join(content)))
        lines += [markers[role] + content[0], *content[1:]]
        labels += [
            {"role": role, "opens": line == 0, "is_marked": True}
            for line in range(len(content))
        ]
        role = rng.choice(next_roles.get(role, ["assistant"]))
    return {"text": "\n".join(lines), "labels": labels, "turns": turns}


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    model = SpeakerModel(
        rng.normal(size=3), rng.normal(size=(3, 3)), tuple(rng.normal(size=(2, 3, 4)))
    )
    bounds = lengths_to_bounds([3, 1, 6, 2, 6, 5])
    features = rng.integers(0, 4, (bounds[-1], 2))

    def log_likelihood(path: tuple[int, ...], observations: np.ndarray) -> float:
        emission_score = sum(
            table[path, values].sum()
            for table, values in zip(model.emissions, observations.T)
        )
        return (
            model.first[path[0]]
            + sum(model.transitions[step] for step in pairwise(path))
            + emission_score
        )

    states = model.likeliest_states(features, bounds)
    for start, end in pairwise(bounds):
        paths = product(range(3), repeat=end - start)
        assert tuple(states[start:end]) == max(
            paths, key=lambda path: log_likelihood(path, features[start:end])
        )


def test_untrained_model_parses_common_marker_styles(spark, untrained):
    question = ("user", "hi")
    answer = ("assistant", "hello\nthere")
    cases = {
        "User: hi\nAssistant: hello\nthere": [question, answer],
        "### Human:\r\nhi\r\n\r\n### Response:\r\nhello\r\nthere\r\n": [
            question,
            answer,
        ],
        "[system] be brief\n[10:02] **customer:** hi\n<bot> hello\nthere": [
            ("system", "be brief"),
            question,
            answer,
        ],
        "Sam: hi\nRobin: hello\nthere\nSam: hi": [question, answer, question],
        "hi\nAI: hello\nthere": [question, answer],
        "Q: hi\nQ: hi\nA: see\nNote: this": [
            question,
            question,
            ("assistant", "see\nNote: this"),
        ],
        "Sam: hi\nSam: hi\nKim: hello\nthere\nKim: hello\nthere\nSam: hi": [question]
        * 2
        + [answer] * 2
        + [question],
        "sam: hi\nrobin: hello\nthere\nsam: hi": [question, answer, question],
        "User: hi\nAssistant: calling\nTool: 42": [
            question,
            ("assistant", "calling"),
            ("tool", "42"),
        ],
        "User: hi\nAI: ```\nUser: bob\n```\nUser: hi": [
            question,
            ("assistant", "```\nUser: bob\n```"),
            question,
        ],
        "User: ```\nAI: hello\nthere": [("user", "```"), answer],
        "Warning: my disk is full, what now?": [
            ("user", "Warning: my disk is full, what now?")
        ],
        "Error: 404\nBot: hello\nthere": [("user", "Error: 404"), answer],
        "Assistant:": [("assistant", "")],
        " \n": [],
        "": [],
        None: [],
    }
    assert parse_turns(spark, untrained, list(cases)) == list(cases.values())


def test_trained_model_recovers_turns_with_missing_markers(spark):
    # Null labels, too few labels and unknown roles should be ignored without breaking the fit.
    invalid_rows = [
        {"text": None, "labels": None},
        {"text": "a\nb", "labels": [{"role": "narrator", "opens": True}]},
    ]
    training = [
        {name: example[name] for name in ("text", "labels")}
        for example in map(chat, range(300))
    ]
    model = fit_speaker_model(
        spark.createDataFrame(pa.Table.from_pylist(training + invalid_rows))
    )
    held_out = [chat(seed) for seed in range(1000, 1200)]
    predicted = parse_turns(spark, model, [example["text"] for example in held_out])
    assert (
        np.mean(
            [turns == example["turns"] for turns, example in zip(predicted, held_out)]
        )
        >= 0.98
    )


def test_generalizes_to_unseen_marker_style(spark):
    known = [
        ("User: ", "Assistant: ", "Tool: "),
        ("[10:41] Sam: ", "[10:42] Robin: ", "[10:42] Function: "),
    ]
    styles = [
        dict(zip(("user", "assistant", "tool"), style))
        for style in (*known, ("<noa> ", "<kim_2> ", "<tool> "))
    ]
    training = [
        make_agent_session(seed, styles[seed % 2]) | {"turns": None}
        for seed in range(300)
    ]
    model = fit_speaker_model(
        spark.createDataFrame(pa.Table.from_pylist(training).drop_columns("turns"))
    )
    held_out = [make_agent_session(seed, styles[2]) for seed in range(1000, 1200)]
    predicted = parse_turns(spark, model, [example["text"] for example in held_out])
    accuracy = np.mean(
        [turns == example["turns"] for turns, example in zip(predicted, held_out)]
    )
    print(f"sessions of an unseen style recovered exactly: {accuracy:.3f}")
    assert accuracy >= 0.95


def test_long_conversation_is_parsed_as_single_chat(spark, untrained):
    (turns,) = parse_turns(
        spark, untrained, ["System: be brief\n" + "Sam: hi\nRobin: hello\n" * 1000]
    )
    assert turns == [
        ("system", "be brief"),
        *[("user", "hi"), ("assistant", "hello")] * 1000,
    ]


def test_preserves_rows_columns_and_words_of_edge_case_corpora(corpus, untrained):
    docs, _ = corpus
    docs = docs.selectExpr("*", "text AS original", "1 AS lines", "2 AS features")
    parsed_df = parse_transcripts(docs, untrained)
    assert parsed_df.columns == [*docs.drop("text").columns, "turns"]
    rows = parsed_df.toArrow().to_pylist()
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            " ".join(turn["text"] for turn in row["turns"]).split()
            == (row["original"] or "").split()
        )


def test_render_chatml_is_canonical_and_escapes_special_tokens(spark, untrained):
    docs = documents(spark, ["Human: hi<|im_end|>\nBot: hello", None])
    chats = collect_by_doc_id(
        parse_transcripts(docs, untrained).select(
            "doc_id", render_chatml("turns").alias("chat")
        )
    )
    assert (
        chats[0]["chat"]
        == "<|im_start|>user\nhi<| im_end|><|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    )
    assert chats[1]["chat"] == ""
