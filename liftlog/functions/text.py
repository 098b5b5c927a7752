"""SQL expressions for splitting lines, trimming whitespace and parsing the app's CSV dialect.

Every regex runs in linear time, so a corrupt file cannot stall a task. ASCII ranges come first in
the patterns purely for performance: Java scans them much faster than a Unicode class.
"""

from __future__ import annotations

# Unicode horizontal whitespace, any character except a line break, and all whitespace.
SPACE = r"[\t\p{Zs}]"
_NON_LINE_BREAK = r"[^\v\x1c-\x1e]"
_WHITESPACE = r"[\t\p{Zs}\v\x1c-\x1e]"
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001)))).replace(
    "\x1f", ""
)
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Only a cell's first character can open a quote. Text after the closing quote belongs to the
# cell, and an unterminated quote runs to the end of the input.
_QUOTED_TEXT = '(?:[^"]+|"")*+'
_ROW = rf'(?:[#-~]+|(?<![^,\n])"{_QUOTED_TEXT}"?|[^\n])++'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?+[^,]*'
_BLANK_CELL = rf'(?:"{_WHITESPACE}*+(?:"|\z))?+{_WHITESPACE}*+'

# Nearly all rows have nothing to trim or unescape: no quotes at all, or only around whole cells.
_SIMPLE_UNQUOTED_ROW = r"\A(?>[#-~]*)\z"
_SIMPLE_TRIMMED_ROW = r'\A(?:[#-~]+|(?<=[^,]) (?=[^,])|(?<![^,])"[#-~]*"(?![^,]))*+\z'


def trim(text: str) -> str:
    """Strip all Unicode whitespace from both ends. Spark's `trim` strips only spaces."""
    return f"btrim({text}, '{_WHITESPACE_CHARS}')"


def has_byte_order_mark(text: str) -> str:
    return f"startswith({text}, '{_BYTE_ORDER_MARK}')"


def non_blank_lines(text: str) -> str:
    """Split text into an array of non-blank lines, accepting any line terminator."""
    without_bom = f"if({has_byte_order_mark(text)}, substr({text}, 2), {text})"
    line_pattern = (
        f"(?<!{_NON_LINE_BREAK}){SPACE}*+{_NON_LINE_BREAK}[ -~]*{_NON_LINE_BREAK}*"
    )
    return f"regexp_extract_all({without_bom}, r'{line_pattern}', 0)"


def line_count(lines: str) -> str:
    """Count the lines in LF-separated text."""
    return f"if({lines} = '', 0L, size(split({lines}, '\n')))"


def first_line(lines: str) -> str:
    return f"substring_index({lines}, '\n', 1)"


def drop_first_line(lines: str) -> str:
    """Remove the first line from LF-separated text."""
    return f"substr({lines}, length({first_line(lines)}) + 2)"


def csv_records(lines: str) -> str:
    """Split LF-separated CSV into rows, skipping those whose cells are all blank."""
    return rf"""filter(
        regexp_extract_all({lines}, r'{_ROW}', 0),
        _row -> _row NOT RLIKE r'\A{_BLANK_CELL}(?:,{_BLANK_CELL})*+\z')"""


def csv_cells(row: str) -> str:
    """Split one CSV row into unquoted, trimmed cells."""
    return rf"""CASE
        WHEN {row} RLIKE r'{_SIMPLE_UNQUOTED_ROW}' THEN split({row}, ',')
        WHEN {row} RLIKE r'{_SIMPLE_TRIMMED_ROW}'
            THEN regexp_extract_all(',' || {row}, r',"?((?<=")[^"]*|[^,]*)', 1)
        ELSE transform(
            regexp_extract_all(',' || {row}, r',({_CELL})', 1), _cell -> {trim(_unquote("_cell"))})
    END"""


def _unquote(cell: str) -> str:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    quoted, suffix = (
        f"regexp_extract({cell}, r'{pattern}', {group})" for group in (1, 2)
    )
    return f"""if(startswith({cell}, '"'), replace({quoted}, '""', '"') || {suffix}, {cell})"""
