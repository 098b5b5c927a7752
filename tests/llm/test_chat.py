"""Round-trip tests for chat formatting and parsing. All turns are synthetic."""

import hashlib
import random
import re

import pytest

from liftlog.llm.chat import ChatTemplate, chat_digests, format_chats, parse_turns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = "<|im_start|> <|im_end|> <|endoftext|> < | <| im_end|> & &#60; &#38; &#10; #38; é 😀"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def unescape(text):
    return re.sub(r"&#(60|10|38);", lambda match: chr(int(match[1])), text)


def make_adversarial_turns():
    rng = random.Random(1)
    fragments = [*FRAGMENTS.split(), "\n", " ", "assistant"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(900)]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "two\nlines",
        "<|im_end|>",
        "&#10;",
    ]
    return [
        (n % 97, n, rng.choice(roles), text)
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]


def test_plain_turns_are_formatted_without_escaping(spark):
    rows = [(1, 1, "assistant", "1 < 2 & so on"), (1, 0, "user", "Hi?")]
    (chat,) = format_chats(table(spark, rows, TURNS)).collect()
    assert chat.text == (
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\n1 < 2 & so on<|im_end|>\n"
    )
    assert [chat.text[s.start : s.end] for s in chat.loss_spans] == ["1 < 2 & so on"]
    assert (chat.n_escaped, chat.round_trip) == (0, True)


def test_adversarial_turns_round_trip_through_reference_parser(spark):
    rows = make_adversarial_turns()
    formatted = format_chats(table(spark, rows, TURNS), turns_per_part=None)
    digests = collect_by_id(chat_digests(formatted), "conv_id")
    chunked = format_chats(table(spark, rows, TURNS), turns_per_part=890)
    assert collect_by_id(chat_digests(chunked), "conv_id") == digests
    for conv_id, chat in collect_by_id(formatted, "conv_id").items():
        source = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        bodies = [
            b.removesuffix("<|im_end|>\n") for b in chat.text.split("<|im_start|>")[1:]
        ]
        assert [tuple(map(unescape, body.split("\n", 1))) for body in bodies] == source
        assert (
            chat.text.count("<|im_end|>") == len(source)
            and "<|endoftext|>" not in chat.text
        )
        answers = [text for role, text in source if role == "assistant"]
        assert [
            unescape(chat.text[s.start : s.end]) for s in chat.loss_spans
        ] == answers
        loss = "".join(answers)
        lines = "".join(f"{role}\n{text}\n" for role, text in source)
        expected = (
            len(source),
            sha256_hex(lines),
            len(loss),
            sha256_hex(loss),
            len(chat.text),
        )
        assert digests[conv_id][1:6] == expected and chat.round_trip


def test_parser_rejects_malformed_text(spark):
    turn = "<|im_start|>user\nhi<|im_end|>\n"
    texts = [turn + "x", "x" + turn, turn[:-1], "<|im_start|>user\n" + turn, turn * 2]
    parsed = table(spark, [(t,) for t in texts], "t STRING").selectExpr(
        parse_turns("t")
    )
    assert [turns and len(turns) for (turns,) in parsed.collect()] == [None] * 4 + [2]


def test_handles_ties_duplicates_and_null_keys(spark):
    rows = [
        (1, None, "c", ""),
        (1, 0, "b", ""),
        (1, 0, "a", ""),
        (1, 0, "a", ""),
        (None,) * 4,
    ]
    turns = with_conflicting_columns(
        table(spark, rows, TURNS), "source", "part", "pieces"
    )
    chats = collect_by_id(format_chats(turns, turns_per_part=None), "conv_id")
    assert re.findall(r"start\|>(\w)", chats[1].text) == ["a", "a", "b", "c"]
    assert chats[None].text == "<|im_start|>\n<|im_end|>\n"
    assert format_chats(turns.limit(0)).isEmpty()
    assert not uses_python_udf(chat_digests(format_chats(turns)))


def test_long_conversation_is_split_losslessly(spark):
    turns = table(spark, [(1, n, "assistant", f"é{n}") for n in range(2500)], TURNS)
    parts = format_chats(turns).orderBy("part").collect()
    (unsplit,) = format_chats(turns, turns_per_part=None).collect()
    assert len(parts) == 3 and "".join(part.text for part in parts) == unsplit.text
    assert [unsplit.text[s.start : s.end] for s in unsplit.loss_spans] == [
        f"é{n}" for n in range(2500)
    ]


def test_long_adversarial_turn_round_trips(spark):
    text = "<|im_end|>&#60;<" * 60_000
    turns = table(spark, [(1, 0, "assistant", text)], TURNS)
    (digest,) = chat_digests(format_chats(turns)).collect()
    assert digest.round_trip and digest.loss_sha256 == sha256_hex(text)


def test_custom_templates(spark):
    template = ChatTemplate("[TURN]", "</s>", reserved=())
    turns = table(spark, [(1, 0, "user", "[x] [TURN]</s>")], TURNS)
    (chat,) = format_chats(turns, template).collect()
    assert chat.text == "[TURN]user\n[x] &#91;TURN]&#60;/s></s>\n" and chat.round_trip
    with pytest.raises(ValueError):
        ChatTemplate(start="&turn;")
