"""Tests for chat state-machine validation and lossless formatting, using synthetic turns."""

import hashlib
import random
from dataclasses import replace

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df, rows
from trendspark.llm.chat import ASSISTANT_TEMPLATE, ChatTemplate, Role, format_chats
from trendspark.llm.chat_audit import audit_chats
from trendspark.llm.tables import SCHEMAS

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "n": "narrator",
    "0": None,
}
QUIZ_TEMPLATE = ChatTemplate(
    {
        "q": Role(follows=("assistant",), opens=True),
        "assistant": Role(("q",), False, True, True),
    },
    opening="###",
    separator=": ",
    closing="[end]",
    between_turns="",
    reserved=(".*",),
)


def create_turns_df(spark, turns):
    return with_conflicting_columns(create_df(spark, SCHEMAS["conversations"], turns))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("learn_closing", [False, True])
def test_segments_include_loss_flags(spark, learn_closing):
    turns_df = create_turns_df(
        spark, [(1, 0, "user", None), (1, 1, "assistant", "a\\b </turn>")]
    )
    template = replace(ASSISTANT_TEMPLATE, loss_on_closing=learn_closing)
    assert rows(
        format_chats(turns_df, template).orderBy("turn").selectExpr("inline(segments)")
    ) == [
        ("<turn>user<says>", False),
        ("", False),
        ("</turn>", False),
        ("\n", False),
        ("<turn>assistant<says>", False),
        (r"a\\b <\/turn>", True),
        ("</turn>", learn_closing),
        ("\n", False),
    ]


def test_validation_reports_first_error_per_conversation(spark, no_broadcasts):
    cases = [
        ("ua", None, None),
        ("suattaua", None, None),
        ("au", "wrong opening", 0),
        ("uaauu", "out of turn", 20),
        ("uasua", "out of turn", 20),
        ("uau", "unfinished", 20),
        ("una", "unknown role", 10),
        ("0a", "unknown role", 0),
    ]
    turns = [
        (conv_id, 10 * turn, ROLES[role], "hi")
        for conv_id, (roles, _, _) in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    turns += [(20, 0, "user", ""), *[(20, 1, "assistant", "")] * 2]
    turns += [(21, None, "user", ""), (21, 5, "assistant", ""), (None, 0, "user", "")]
    formatted_df = format_chats(create_turns_df(spark, turns[::-1]))
    expected = {conv_id: case[1:] for conv_id, case in enumerate(cases)} | {
        20: ("repeated turn", 1),
        21: ("unnumbered turn", None),
        None: ("no conversation", None),
    }
    assert_rows(
        formatted_df.select("conv_id", "fault", "fault_turn"),
        [(conv_id, *expected[conv_id]) for conv_id, *_ in turns],
    )


def test_detects_error_at_block_boundary_in_large_conversation(spark):
    turns_df = spark.range(40_000).selectExpr(
        "explode(array(1L, 2L)) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "'x' AS text",
    )
    audit_df = audit_chats(
        format_chats(turns_df.filter("conv_id = 1 OR turn != 16384"))
    )
    assert_rows(
        audit_df.select("conv_id", "n_turns", "loss_sha256", "fault"),
        [
            (1, 40_000, sha256("x" * 20_000), None),
            (2, 39_999, sha256("x" * 20_000), "out of turn"),
        ],
    )


@pytest.mark.parametrize("template", [ASSISTANT_TEMPLATE, QUIZ_TEMPLATE])
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(2)
    parts = [*template.controls, *"\\\\\n\r#<[: 🙂$", "</tur", "turn>", "end]"]
    chats = [
        [
            (
                rng.choice(["assistant", "user", None, *template.controls]),
                "".join(words) or None,
            )
            for words in (rng.choices(parts, k=rng.randint(0, 9)) for _ in range(6))
        ]
        for _ in range(60)
    ] + [[("assistant", "\\</turn>" * 100_000)]]
    turns = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        create_turns_df(spark, rng.sample(turns, len(turns))), template
    )

    for (text,) in rows(formatted_df.selectExpr("segments[1].text")):
        assert not any(control in text for control in template.controls)
    expected = []
    for conv_id, chat in enumerate(chats):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in chat)
        loss_text = "".join(text or "" for role, text in chat if role == "assistant")
        expected.append(
            (conv_id, len(chat), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert_rows(
        audit_chats(formatted_df, template).drop("formatted_chars", "fault"), expected
    )


@pytest.mark.parametrize("closing", ["\n", "\\end", "##"])
def test_rejects_ambiguous_templates(closing):
    with pytest.raises(ValueError):
        replace(ASSISTANT_TEMPLATE, closing=closing)


def test_empty_table(spark):
    assert rows(audit_chats(format_chats(create_turns_df(spark, [])))) == []
