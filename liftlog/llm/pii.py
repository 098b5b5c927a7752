"""Find and mask personal data, with built-in expressions only and no shuffle.

A pattern proposes spans, a validator such as Luhn or mod-97 confirms them, and the words nearby
raise or lower their score. Patterns repeat possessively and start only where a run of their
characters starts, so that a megabyte of digits takes linear time and no stack.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlog.llm.arrays import (
    slice_utf8,
    let,
    part_offsets,
    sql_string_literal,
    exclusive_scan,
)
from liftlog.llm.documents import VALID_UTF8_TEXT, temp_column_name

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.3
# Words that mark a nearby value as made up, or as the number of a thing and not of a person.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|placeholder|version|isbn|sku|serial|invoice|order|tracking"
)

_DIGITS = "regexp_replace(found, '[^0-9]+', '')"


@dataclass(frozen=True)
class Detector:
    """One way to find one kind of data.

    `valid` is a SQL condition on the matched text `found`, and `context` a pattern of words that
    support a match. Every match holds the pattern `clue`, so texts without it are not searched.
    A `base` detector's valid matches are reported whatever their score.
    """

    kind: str
    pattern: str
    score: float
    context: str
    valid: str = "true"
    clue: str = "[0-9]"
    base: bool = False


def _digit_sum(term: str) -> str:
    """The sum of `term` over the digits `d` of a match, at places `k` counted from the right."""
    digits = (
        "transform(regexp_extract_all(reverse(found), '[0-9]', 0), d -> CAST(d AS INT))"
    )
    return (
        f"aggregate(transform({digits}, (d, k) -> {term}), 0, (total, n) -> total + n)"
    )


def _passes_luhn(fewest: int, most: int) -> str:
    checksum = _digit_sum("if(k % 2 = 0, d, 2 * d - if(d > 4, 9, 0))")
    return f"length({_DIGITS}) BETWEEN {fewest} AND {most} AND {checksum} % 10 = 0"


_HAS_VALID_OCTETS = r"forall(split(found, '\\.'), part -> coalesce(try_cast(part AS INT) <= 255, false))"
_HAS_VALID_ROUTING_CHECKSUM = f"{_digit_sum('d * array(1, 7, 3)[k % 3]')} % 10 = 0"
_IS_VALID_IBAN = """length(replace(found, ' ')) BETWEEN 15 AND 34 AND aggregate(
    regexp_extract_all(substring(found, 5) || left(found, 4), '[0-9A-Z]', 0), 0,
    (rest, c) -> if(c < 'A', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97) = 1"""

# Words that announce each kind of data, in English, German, French and Spanish.
_MAIL_WORDS = "e-?mail|mail|contact|kontakt|courriel|correo"
_HOST_WORDS = "ip|ipv4|ipv6|host|client|server|serveur|servidor|address|adresse"
_CARD_WORDS = (
    "card|credit|debit|visa|mastercard|amex|cvv|kreditkarte|karte|carte|tarjeta"
)
_PHONE_WORDS = "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil"
_BANK_WORDS = "iban|bank|account|transfer|konto|banque|compte|banco|cuenta"
_SECRET_WORDS = (
    "password|passwd|passwort|contraseña|secret|token|api_key|apikey|access_key"
)

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_HEXTET = "[0-9A-Fa-f]{1,4}"

DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        _MAIL_WORDS,
        clue="@",
        base=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        _HOST_WORDS,
        _HAS_VALID_OCTETS,
        base=True,
    ),
    Detector(
        "ip",
        rf"(?<![\w:])(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{2,6}}:(?:{_HEXTET}:){{0,4}})"
        rf"{_HEXTET}(?![\w:])",
        0.6,
        _HOST_WORDS,
        clue=":",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.75,
        _CARD_WORDS,
        _passes_luhn(16, 19),
        base=True,
    ),
    # Shorter card numbers, and ones that run on into an expiry date or another number.
    Detector(
        "card",
        r"\b[3-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{9,12})\b",
        0.4,
        _CARD_WORDS,
        _passes_luhn(13, 16),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_WORDS,
        f"length({_DIGITS}) BETWEEN 8 AND 15",
        base=True,
    ),
    # Numbers without a country code: North American ones, and those with a trunk zero.
    Detector(
        "phone",
        r"(?<![\w+])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        0.35,
        _PHONE_WORDS,
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: [0-9][A-Z0-9]{0,2})?)\b",
        0.85,
        _BANK_WORDS,
        _IS_VALID_IBAN,
    ),
    Detector(
        "routing", r"\b[0-9]{9}\b", 0.3, "routing|aba|rtn", _HAS_VALID_ROUTING_CHECKSUM
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        "ssn|social security",
        "found NOT RLIKE '^(000|666|9)|-00-|-0000'",
    ),
    Detector("secret", r"\bA[KS]IA[A-Z0-9]{16}\b", 0.85, _SECRET_WORDS, clue="A[KS]IA"),
    # The value assigned to a name such as `password`, unless it is a plain word.
    Detector(
        "secret",
        rf"""(?<=[ "':=])(?=[!-~]{{8}})(?<=[:=][ ]?["']?)"""
        rf"""(?<=(?iu:{_SECRET_WORDS})["']?[ ]?[:=][ ]?["']?)[\w+/=@!#$%^&*~-]{{8,}}+""",
        0.5,
        _SECRET_WORDS,
        "found RLIKE '[^A-Za-z]'",
        clue="[:=]",
    ),
)


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `pii`, the spans of personal data in the text, in text order.

    A span has start and end (code points, end exclusive), byte_start, byte_end, kind, score and
    base. Other detectors than the base ones add the spans that reach `min_score` and touch no
    base span. Spans of different kinds may overlap.

    Every row is handled alone, repeated ones too, and keeps its other columns; an earlier `pii`
    is replaced. A null or empty text has no spans, and an empty table gives an empty result.
    """
    return _with_spans(docs, "pii", detectors, min_score)


def redact_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans that `find_pii` gives by tags such as `[EMAIL]`.

    Overlapping spans become one tag, that of the first. All rows and all other columns stay as
    they are, and so does a null text.
    """
    spans = temp_column_name(docs, "spans")
    gap = slice_utf8("utf8", "covered[i]", "span.byte_start")
    pieces = f"""transform({spans}, (span, i) ->
        if(span.byte_start < covered[i], '', concat({gap}, '[', upper(span.kind), ']')))"""
    rest = slice_utf8("utf8", f"array_max({spans}.byte_end)", "length(utf8)")
    joined = f"array_join({pieces}, '') || {rest}"
    masked = let(
        "covered", exclusive_scan(f"{spans}.byte_end", "greatest(so_far, item)"), joined
    )
    masked = let("utf8", f"CAST({VALID_UTF8_TEXT} AS BINARY)", masked)
    return (
        _with_spans(docs, spans, detectors, min_score)
        .withColumn("text", expr(f"if(size({spans}) = 0, text, {masked})"))
        .drop(spans)
    )


def format_spans(spans: str, detectors: Sequence[Detector] = DETECTORS) -> str:
    """SQL that writes spans as `kind:start:end,...`, in the detectors' order of kinds."""
    kinds = f"array({', '.join(sql_string_literal(detector.kind) for detector in detectors)})"
    keyed = (
        f"transform({spans}, s -> struct(array_position({kinds}, s.kind), s AS span))"
    )
    written = "concat_ws(':', k.span.kind, k.span.start, k.span.end)"
    return f"array_join(transform(sort_array({keyed}), k -> {written}), ',')"


def _with_spans(
    docs: DataFrame, name: str, detectors: Sequence[Detector], min_score: float
) -> DataFrame:
    searches = []
    for clue in dict.fromkeys(detector.clue for detector in detectors):
        found = ", ".join(
            _find_matches(one, name) for one in detectors if one.clue == clue
        )
        searches.append(
            f"if({name} RLIKE {sql_string_literal(clue)}, concat({found}), array())"
        )
    likely = (
        f"filter(concat({', '.join(searches)}), s -> s.base OR s.score >= {min_score})"
    )
    # U+0000 is about to mark the matches, so those in the text give way to another control code.
    return (
        docs.withColumn(name, expr(f"replace({VALID_UTF8_TEXT}, chr(0), chr(1))"))
        .withColumn(name, expr(f"sort_array({likely})"))
        .withColumn(
            name,
            expr(f"if(size({name}) < 2, {name}, {_drop_base_span_overlaps(name)})"),
        )
    )


def _find_matches(detector: Detector, text: str) -> str:
    """The scored, valid matches of a detector."""
    marked = f"regexp_replace({text}, {sql_string_literal(detector.pattern)}, chr(0) || '$0' || chr(0))"
    nearby = f"right(parts[i - 1], {_CONTEXT_CHARS}) || ' ' || left(parts[i + 1], {_CONTEXT_CHARS})"
    score = (
        f"{detector.score} + if({_has_context_words(detector.context)}, {_SUPPORT}, 0)"
        f" - if({_has_context_words(_NEGATIVE_CONTEXT_WORDS)}, {_DOUBT}, 0)"
    )
    span = f"""named_struct(
        'start', place.start, 'end', place.end,
        'byte_start', place.byte_start, 'byte_end', place.byte_end,
        'kind', {sql_string_literal(detector.kind)},
        'score', CAST(least(1, greatest(0, {let("nearby", nearby, score)})) AS DOUBLE),
        'base', {detector.base})"""
    confirmed = f"i % 2 = 1 AND {let('found', 'parts[i]', detector.valid)}"
    spans = f"transform({part_offsets('parts')}, (place, i) -> if({confirmed}, {span}, NULL))"
    kept = f"if(size(parts) = 1, array(), filter({spans}, s -> s IS NOT NULL))"
    return let("parts", f"split({marked}, chr(0))", kept)


def _has_context_words(words: str) -> str:
    return "nearby RLIKE " + sql_string_literal(
        rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})"
    )


def _drop_base_span_overlaps(spans: str) -> str:
    """Of spans in text order, the base ones and those that overlap none of them."""
    far = 2**31 - 1
    furthest = "greatest(so_far, item)"
    behind = exclusive_scan(f"transform({spans}, s -> if(s.base, s.end, 0))", furthest)
    ahead = exclusive_scan(
        f"transform(reverse({spans}), s -> if(s.base, {far} - s.start, 0))", furthest
    )
    clear = f"s.base OR s.start >= behind[i] AND s.end <= {far} - ahead[i]"
    kept = f"filter({spans}, (s, i) -> {clear})"
    return let("behind", behind, let("ahead", f"reverse({ahead})", kept))
