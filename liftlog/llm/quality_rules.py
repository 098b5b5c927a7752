"""Remove the lines that a host repeats across its documents, and reject what is then too thin.

Only built-in expressions are used. The texts are read once, into a narrow table of measures and
line hashes. Lines are counted under a hash of host and line, with partial aggregation, so neither
a large host nor a ubiquitous line burdens one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from liftlog.functions import exprs
from liftlog.llm.arrays import let
from liftlog.llm.documents import deduplicate_by_id
from liftlog.operators.keyed import lookup_join
from liftlog.sources.filesystem import unique_path
from liftlog.sources.scratch import materialize, temporary_folder, write_table

_WORD = r"r'[^\x20\x09-\x0D]+'"
_WINDOW_SIZE = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """What a document needs on its own, when a line is boilerplate, and what must remain.

    A line is boilerplate if more than `max_line_documents` documents of one host hold it. On a
    small host, more than `max_line_share` of its documents and `min_line_documents` suffice.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.5
    min_line_documents: int = 3
    min_words_left: int = 25
    min_share_left: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """One row of measures and verdicts per document.

    Measures of the text alone are n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one) and n_repeat_words (words in three-word windows that occur twice or more).
    `base_failed` marks short and repetitive texts. `removed_lines` numbers the boilerplate lines
    from 0, `n_words_left` counts the words of the others, and `depleted` says that too few are
    left. `kept` is true if neither verdict applies.

    Lines are compared without regard to case, spacing or the value of numbers. Exact copies count
    as one document, or a text would lose all its lines merely for having been fetched often.
    A null text has no words and fails. Documents without a host share one. Rows that share an id
    count once, by their longest text; rows without an id and other columns are ignored. An empty
    table gives an empty result.
    """
    with temporary_folder(docs.sparkSession, "line-frequency") as scratch:
        measured = _compute_text_metrics(
            deduplicate_by_id(docs.select("doc_id", "text", host)), host
        )
        measured = write_table(measured, unique_path(scratch, "measured"))
        lines = measured.selectExpr("doc_id", "host", "content", "inline(lines)")
        removed = (
            lookup_join(
                lines, _find_boilerplate_lines(measured, lines, limits), ["line"]
            )
            .groupBy("doc_id")
            .agg(
                *exprs(
                    "sort_array(collect_list(number)) AS numbers", "sum(words) AS lost"
                )
            )
        )
        short = f"n_words < {limits.min_words}"
        repetitive = f"100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
        needed = f"greatest({limits.min_words_left}, {limits.min_share_left} * n_words)"
        verdicts = (
            measured.join(removed, "doc_id", "left")
            .selectExpr(
                *measured.drop("host", "content", "lines").columns,
                f"{short} OR {repetitive} AS base_failed",
                "coalesce(numbers, array()) AS removed_lines",
                "n_words - coalesce(lost, 0) AS n_words_left",
            )
            .selectExpr("*", f"n_words_left < least(n_words, {needed}) AS depleted")
            .selectExpr("*", "NOT (base_failed OR depleted) AS kept")
        )
        return materialize(verdicts, "quality-verdicts")


def clean_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The documents that `judge_documents` keeps, with all their columns but no boilerplate."""
    docs = deduplicate_by_id(docs)
    kept = (
        evaluate_quality(docs, limits, host)
        .filter("kept")
        .select("doc_id", "removed_lines")
    )
    staying = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    joined = rf"array_join(transform({staying}, number -> lines[number]), '\n')"
    text = expr(let("lines", r"split(row.text, '\n')", joined))
    return (
        docs.selectExpr("doc_id", "struct(*) AS row")
        .join(kept, "doc_id")
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _compute_text_metrics(docs: DataFrame, host: str) -> DataFrame:
    normalised = "regexp_replace(lower(array_join(words, ' ')), '[0-9]+', '0')"
    line = f"""named_struct(
        'number', number, 'words', size(words), 'line', xxhash64(host, {normalised}))"""
    worded = "filter(texts, (text, number) -> size(line_words[number]) > 0)"
    repeated_lines = let(
        "worded", worded, "size(worded) - size(array_distinct(worded))"
    )
    counts = {
        "n_words": "size(all_words)",
        "word_chars": "length(array_join(all_words, ''))",
        "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
        "n_dup_lines": repeated_lines,
        "n_repeat_words": _count_repeated_words("all_words"),
    }
    return (
        docs.select(
            "doc_id", xxhash64(host).alias("host"), expr("coalesce(text, '') AS text")
        )
        .selectExpr("*", r"split(text, '\n') AS texts")
        .selectExpr(
            "*",
            f"transform(texts, t -> regexp_extract_all(t, {_WORD}, 0)) AS line_words",
        )
        .selectExpr("*", "flatten(line_words) AS all_words")
        .selectExpr(
            "doc_id",
            "host",
            "xxhash64(text) AS content",
            *(f"CAST({count} AS BIGINT) AS {name}" for name, count in counts.items()),
            f"filter(transform(line_words, (words, number) -> {line}), l -> l.words > 0) AS lines",
        )
    )


def _count_repeated_words(words: str) -> str:
    """How many words lie in a window that occurs more than once.

    Sorting numbers that hold a window's hash above its place finds the few suspects cheaply.
    Sorting those by their words then settles it exactly.
    """
    window = ", ".join(f"{words}[at + {step}]" for step in range(_WINDOW_SIZE))
    places = f"sequence(0, size({words}) - {_WINDOW_SIZE})"
    hashed = f"transform({places}, at -> shiftleft(xxhash64({window}), {_POSITION_BITS}) | at)"
    suspects = _filter_duplicate_keys(hashed, f"shiftright({{}}, {_POSITION_BITS})")
    places = f"transform({suspects}, packed -> CAST(packed & {2**_POSITION_BITS - 1} AS INT))"
    spelled = f"transform({places}, at -> struct(concat_ws(' ', {window}) AS words, at AS at))"
    repeats = _filter_duplicate_keys(spelled, "{}.words")
    covered = (
        f"flatten(transform({repeats}, w -> sequence(w.at, w.at + {_WINDOW_SIZE - 1})))"
    )
    return f"if(size({words}) <= {_WINDOW_SIZE}, 0, size(array_distinct({covered})))"


def _filter_duplicate_keys(values: str, key: str) -> str:
    """The values whose key is not unique. `key` is a template for the leading part of a value."""
    own, before, after = map(
        key.format, ("value", "get(sorted, i - 1)", "get(sorted, i + 1)")
    )
    twins = f"filter(sorted, (value, i) -> {own} <=> {before} OR {own} <=> {after})"
    return let("sorted", f"sort_array({values})", twins)


def _find_boilerplate_lines(
    measured: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    hosts = measured.groupBy("host").agg(
        *exprs("count(DISTINCT content) AS host_documents")
    )
    frequent = f"documents > {limits.max_line_documents}"
    repeated = (
        lines.groupBy("host", "line")
        .agg(*exprs("count(DISTINCT content) AS documents"))
        .filter(f"{frequent} OR documents >= {limits.min_line_documents}")
    )
    return (
        lookup_join(repeated, hosts, ["host"])
        .filter(f"{frequent} OR documents > {limits.max_line_share} * host_documents")
        .select("line")
    )
