"""Render conversations as training text that is verified to parse back into the same turns.

The grammar is `(start role "\\n" content end "\\n")*`, where role and content contain no control
tokens. Each turn is rendered unescaped, parsed, and compared with its source. On a mismatch, it is
retried at the next escape level: first control tokens, then also the escape character itself.
Unescaping is the same for every level, so a parser needs only the text and the template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.llm.arrays import slice_utf8, let, part_offsets, sql_string_literal
from liftlog.llm.documents import join_by_id

_AS_IS, _CONTROLS, _EVERYTHING = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, other reserved tokens, and the role included in the training loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            not token or token[0].isdigit() or set(token) & set("&#;\n")
            for token in self.controls
        ):
            raise ValueError(
                "a control string must not look like part of an escape or a line end"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @property
    def openers(self) -> list[str]:
        """The distinct first characters of the control tokens, which are the ones to escape."""
        return sorted({token[0] for token in self.controls})


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int | None = 1024
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as one text per conversation and part.

    Returns conv_id, part, text, loss_spans (offsets of the trained role's content in the text),
    n_escaped (turns that needed escaping) and round_trip (whether the whole text parses back).

    A part covers `turns_per_part` consecutive turn numbers, which distributes a very long
    conversation across tasks. With None, each conversation is one part and must fit in one row.

    A null role or text is treated as empty. Null turn numbers sort last, in a null part; ties are
    broken by role and text; duplicate rows are kept as separate turns. Rows with a null conv_id
    form one conversation. Other columns are ignored, and empty input returns an empty result.
    """
    part_expr = (
        f"CAST(floor(turn / {turns_per_part}) AS BIGINT)" if turns_per_part else "0L"
    )
    sorted_turns = """sort_array(collect_list(struct(
        turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)))"""
    source_expr = f"transform({sorted_turns}, t -> named_struct('role', t.role, 'text', t.text)) AS source"
    is_loss_span = f"i % 3 = 1 AND source[CAST(i DIV 3 AS INT)].role = {sql_string_literal(template.trained_role)}"
    return (
        turns.selectExpr("conv_id", f"{part_expr} AS part", "turn", "role", "text")
        .groupBy("conv_id", "part")
        .agg(*exprs(source_expr))
        .selectExpr(
            "*", f"transform(source, t -> {_render_turn('t', template)}) AS rendered"
        )
        .selectExpr("*", "flatten(rendered.pieces) AS pieces")
        .selectExpr("*", "array_join(pieces, '') AS text")
        .selectExpr(
            "conv_id",
            "part",
            "text",
            f"filter({part_offsets('pieces')}, (place, i) -> {is_loss_span}) AS loss_spans",
            f"size(filter(rendered, r -> r.level > {_AS_IS})) AS n_escaped",
            f"{parse_turns('text', template)} <=> source AS round_trip",
        )
    )


def parse_turns(text: str, template: ChatTemplate = CHATML) -> str:
    """Build SQL that parses formatted text into unescaped (role, text) turns; null if malformed."""
    openers = "".join(map(_escape_regex, template.openers))
    safe_opener = f"(?!{_control_token_pattern(template)})[{openers}]"
    role_pattern = rf"(?:[^\n{openers}]++|{safe_opener})*+"
    content_pattern = f"(?:[^{openers}]++|{safe_opener})*+"
    turn_pattern = rf"\G{_escape_regex(template.start)}({role_pattern}\n{content_pattern}){_escape_regex(template.end)}\n"
    delimiter_length = len(template.start) + len(template.end) + 1
    role_expr = _unescape(r"substring_index(body, '\n', 1)", template)
    text_expr = _unescape(r"substring(body, instr(body, '\n') + 1)", template)
    is_full_match = f"aggregate(bodies, 0, (n, body) -> n + length(body) + {delimiter_length}) = length(formatted)"
    turns_expr = f"transform(bodies, body -> named_struct('role', {role_expr}, 'text', {text_expr}))"
    bodies_expr = (
        f"regexp_extract_all(formatted, {sql_string_literal(turn_pattern)}, 1)"
    )
    return let(
        "formatted",
        text,
        let("bodies", bodies_expr, f"if({is_full_match}, {turns_expr}, NULL)"),
    )


def loss_text(text: str, spans: str, template: ChatTemplate = CHATML) -> str:
    """Build SQL that unescapes and concatenates the text covered by the loss mask."""
    content_expr = _unescape(
        slice_utf8("utf8", "span.byte_start", "span.byte_end"), template
    )
    concat_expr = f"array_join(transform({spans}, span -> {content_expr}), '')"
    return let("utf8", f"CAST({text} AS BINARY)", concat_expr)


def chat_digests(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse the formatted parts and compute sizes and SHA-256 digests for each conversation.

    Parts are parsed before aggregation. Digests cannot be merged across parts, so for multi-part
    conversations the parsed content, and nothing else, is collected into one row.
    """
    part_counts = (
        formatted.groupBy("conv_id")
        .agg(*exprs("count(*) AS n_parts"))
        .filter("n_parts > 1")
    )
    turn_lines = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    is_single_part = "n_parts IS NULL AND conv_id IS NOT NULL"

    def build_digest_expr(column: str) -> str:
        sorted_parts = (
            f"sort_array(collect_list(struct(part IS NULL, part, {column}))).{column}"
        )
        return f"if(bool_and(is_whole), {sorted_parts}[0], sha2(array_join({sorted_parts}, ''), 256))"

    return (
        join_by_id(formatted, part_counts, "left", "conv_id")
        .selectExpr(
            "*",
            f"{parse_turns('text', template)} AS turns",
            f"{loss_text('text', 'loss_spans', template)} AS loss",
        )
        .selectExpr(
            "* EXCEPT (text, loss_spans, turns, loss)",
            f"{is_single_part} AS is_whole",
            f"if({is_single_part}, sha2({turn_lines}, 256), {turn_lines}) AS lines",
            f"if({is_single_part}, sha2(loss, 256), loss) AS masked",
            "array(size(turns), length(loss), length(text)) AS sizes",
        )
        .groupBy("conv_id")
        .agg(
            *exprs(
                "sum(sizes[0]) AS n_turns",
                f"{build_digest_expr('lines')} AS turns_sha256",
                "sum(sizes[1]) AS loss_chars",
                f"{build_digest_expr('masked')} AS loss_sha256",
                "sum(sizes[2]) AS formatted_chars",
                "sum(n_escaped) AS n_escaped",
                "bool_and(round_trip) AS round_trip",
            )
        )
    )


def _render_turn(turn: str, template: ChatTemplate) -> str:
    """Build SQL for the lowest escape level that round-trips a turn, and its three segments."""
    attempts = []
    for level in (_AS_IS, _CONTROLS, _EVERYTHING):
        role_expr = _escape(f"{turn}.role", level, template)
        if level > _AS_IS:
            role_expr = rf"replace({role_expr}, '\n', {sql_string_literal(_to_char_entity(chr(10)))})"
        segments_expr = (
            rf"array(concat({sql_string_literal(template.start)}, {role_expr}, '\n'), "
            rf"{_escape(f'{turn}.text', level, template)}, concat({sql_string_literal(template.end)}, '\n'))"
        )
        parsed_expr = parse_turns("array_join(attempt, '')", template)
        result_expr = f"named_struct('level', {level}, 'pieces', attempt)"
        validated_expr = f"if({parsed_expr} <=> array({turn}), {result_expr}, NULL)"
        attempts.append(let("attempt", segments_expr, validated_expr))
    return f"coalesce({', '.join(attempts)})"


def _escape(text: str, level: int, template: ChatTemplate) -> str:
    if level >= _EVERYTHING:
        text = f"replace({text}, '&', {sql_string_literal(_to_char_entity('&'))})"
    if level >= _CONTROLS:
        for opener in template.openers:
            pattern = sql_string_literal(
                f"(?={_control_token_pattern(template)}){_escape_regex(opener)}"
            )
            text = f"regexp_replace({text}, {pattern}, {sql_string_literal(_to_char_entity(opener))})"
    return text


def _unescape(text: str, template: ChatTemplate) -> str:
    for character in (*template.openers, "\n", "&"):
        text = f"replace({text}, {sql_string_literal(_to_char_entity(character))}, {sql_string_literal(character)})"
    return text


def _to_char_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _control_token_pattern(template: ChatTemplate) -> str:
    return "|".join(map(_escape_regex, template.controls))


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
