"""Tests for chat templates and formatting. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.chat import (
    INSTRUCT,
    ChatFormat,
    ControlStringEscaper,
    format_conversations,
    parse_formatted_conversations,
)
from tallyworks.llm.template_compiler import Template, fold_constants
from tallyworks.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from tests.llm.support import collect_by_key, table

pytestmark = pytest.mark.side_by_side

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([*INSTRUCT.controls, "[inst]", "\\", "<", "[", "s>", "INST]"])
)
MESSAGES = [("system", " hush "), ("user", "hi"), ("assistant", "héllo")]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ m['role'] | upper ~ ':' + m.content | trim }}",
            "SYSTEM:hushUSER:hiASSISTANT:héllo",
        ),
        (
            "{{ loop.index }}/{{ loop.length }}{{ '' if loop.last else ',' }}",
            "1/3,2/3,3/3",
        ),
        (
            "{% if loop.first %}a{% elif loop.index0 % 2 == 1 %}b{% else %}c{% endif %}",
            "abc",
        ),
        (
            "{{ m.role not in ['user', 'system'] or not m.text | length > 2 }}",
            "FalseTrueTrue",
        ),
        (" {#x#}\n {{- '}}\\n' -}} \n", " }}\n }}\n }}\n"),
        ("{{ 5 - (2 - loop.index) }}", "456"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert Template(wrap_in_message_loop(body)).render(MESSAGES)[0] == expected


def test_constants_are_folded_into_plain_text():
    source = "a{{ 1 + 2 if false else x | upper }}{% if x %}b{% else %}c{% endif %}"
    assert fold_constants(parse(source), {"x": "y"}) == [Output(Constant("aYb"))]
    assert fold_constants(parse("{{ true and m.text }}{{ '' }}"), {}) == [
        Output(Name("m.text"))
    ]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.text.upper() }}"),
        wrap_in_message_loop("{{ ''.join }}"),
        wrap_in_message_loop("{{ open }}"),
        wrap_in_message_loop("{{ m.text | attr }}"),
        wrap_in_message_loop("{{ m.text * 999999999 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("") + "{{ m.text }}",
        wrap_in_message_loop("") + "{{ 1",
        "no loop",
    ],
)
def test_rejects_malformed_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source)


@given(ADVERSARIAL_FRAGMENTS.map("".join))
@settings(deadline=None, database=None)
def test_escaping_removes_control_strings_and_round_trips(text):
    escaper = ControlStringEscaper(INSTRUCT.controls)
    escaped = escaper.escape(text)
    assert not any(control.lower() in escaped.lower() for control in INSTRUCT.controls)
    assert escaper.unescape(escaped) == text


def test_custom_format_includes_end_token_in_loss_span_and_adds_generation_prompt(
    spark,
):
    template = wrap_in_message_loop(
        "<|start|>{{ m.role }}\n{% if m.role == 'assistant' %}"
        "{% generation %}{{ m.text }}<|end|>{% endgeneration %}"
        "{% else %}{{ m.text }}<|end|>{% endif %}"
    )
    prompt = "{% if add_generation_prompt %}<|start|>{% endif %}"
    chat_format = ChatFormat(template + prompt, {}, ("<|start|>", "<|end|>"))
    turns = table(
        spark,
        [(1, 0, "user", "\U0001f600<|end|>"), (1, 1, "assistant", "a\\b")],
        SCHEMA,
    )
    row = format_conversations(turns, chat_format, add_generation_prompt=True).first()
    assert row.text == (
        "<|start|>user\n\U0001f600<\\|end|><|end|><|start|>assistant\na\\b<|end|><|start|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a\\b<|end|>"]


def test_turns_and_loss_mask_round_trip_for_whole_and_split_conversations(
    spark, both_plans
):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"</s>[INST]{turn}")
        for turn in range(50)
    ]
    rows += [(2, 0, "assistant", "tie")] * 2 + [
        (2, 0, "[TEXT]", "\\"),
        (2, None, None, None),
    ]
    rows += [
        (3, 5, "assistant", "é\n" * 500_000),
        (4, 0, "assistant", ""),
        (None, 0, "user", "x"),
    ]
    formatted = format_conversations(table(spark, rows, SCHEMA), turns_per_part=4)
    actual = collect_by_key(parse_formatted_conversations(formatted))

    filled = [
        (id, 99 if n is None else n, role or "", text or "")
        for id, n, role, text in rows
    ]
    for conv_id, conv_rows in groupby(sorted(filled[:-1]), lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected = len(turns), digests[0], len(loss_text), digests[1]
        assert tuple(actual.pop(conv_id).values())[1:5] == expected
    assert not actual

    parts = [
        row.text for row in formatted.filter("conv_id = 1").orderBy("part").collect()
    ]
    unsplit = format_conversations(table(spark, rows[:50], SCHEMA)).first()
    assert len(parts) == 13 and "".join(parts) == unsplit.text


def test_empty_input_returns_no_conversations(spark):
    assert parse_formatted_conversations(
        format_conversations(table(spark, [], SCHEMA))
    ).isEmpty()
