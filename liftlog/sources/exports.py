"""Parse exports into sections and records.

An export is a text file of CSV tables separated by banner lines. The inbox is shuffled once, by
file_id, to deduplicate deliveries. Later per-file steps also group by file_id and reuse that
partitioning, so the size of each group is bounded by the size of its file.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlog.functions import cells, exprs, text
from liftlog.functions.text import SPACE
from liftlog.sources.layouts import ALL_LAYOUTS, OWNER_HEADER, SLOTS, Layout

# Source file metadata included in every parsed row.
FILE_COLUMNS = ("file_id", "userid", "received_at", "load_mode")

# Only this exact load mode triggers an upsert. Any other value, or null, means a full refresh.
IS_UPSERT = "(load_mode <=> 'upsert')"

# Upper bound on the average bytes of export text parsed per task.
TEXT_LIMIT_SETTING = "spark.liftlog.maxTextBytesPerTask"
_DEFAULT_TEXT_LIMIT = str(32 * 2**20)

# SQL expressions that extract the column names and records from a section body.
HEADER = text.csv_cells(text.first_line("body"))
RECORD_TEXTS = text.csv_records(text.drop_first_line("body"))
_RECORD_CELLS = f"transform({RECORD_TEXTS}, _record -> {text.csv_cells('_record')})"

# Patterns for the text after the leading ### of a banner (capturing the section name) or footer.
_BANNER = rf"{SPACE}([^\n]+){SPACE}#++{SPACE}*+(?![^\n])"
_FOOTER = rf"#{{3,}}+{SPACE}*+(?![^\n])"


def deduplicate_files(inbox_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per file_id."""
    return inbox_df.dropDuplicates(["file_id"])


def repartition_files(inbox_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_files` and repartition as needed to limit the text size per task.

    Spark sizes tasks by compressed bytes, but parsed records take about 50 times that space when
    sorted. Text sizes are therefore measured first, in a scan that does not shuffle the content.
    """
    spark = inbox_df.sparkSession
    max_task_bytes = int(spark.conf.get(TEXT_LIMIT_SETTING, _DEFAULT_TEXT_LIMIT))
    size = "octet_length(content)"
    sizes_df = inbox_df.groupBy("file_id").agg(
        *exprs(f"max({size}) once", f"sum({size}) sent")
    )
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "coalesce(sum(once), 0)", "max(sent - once)"
    ).first()
    if total_bytes <= max_task_bytes:
        return deduplicate_files(inbox_df)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        total_bytes / (max_task_bytes * parallelism)
    )
    if max_duplicate_bytes > max_task_bytes:
        # Duplicates of a single file would skew its partition, so drop them before repartitioning.
        return deduplicate_files(inbox_df).repartition(num_partitions, "file_id")
    return deduplicate_files(inbox_df.repartition(num_partitions, "file_id"))


def split_sections(files_df: DataFrame) -> DataFrame:
    """Return one row per file and section name, with the non-blank lines of its last occurrence."""
    return _keep_last_occurrences(_split_blocks(files_df).filter("section IS NOT NULL"))


def section_cells(sections_df: DataFrame) -> DataFrame:
    """Explode all sections, including unknown ones, into one row per record and header name."""
    column_indices = f"""transform(array_distinct(header),
        _name -> named_struct('column_name', _name, 'place', {_header_index("_name")}))"""
    return (
        sections_df.selectExpr("file_id", "section", "body", f"{HEADER} AS header")
        .selectExpr("*", f"{column_indices} AS places")
        .selectExpr("*", f"posexplode({_RECORD_CELLS}) AS (position, cells)")
        .selectExpr("*", "inline_outer(places)")
        .selectExpr(
            "file_id",
            "section",
            "position + 1L AS row_no",
            "column_name",
            "coalesce(get(cells, place), '') AS cell",
        )
    )


def section_records(
    files_df: DataFrame, layouts: Sequence[Layout] = ALL_LAYOUTS
) -> DataFrame:
    """Parse the records of the given sections, mapping their cells to `SLOTS` by header name.

    userid is the file's owner: the uploader, falling back to the first user id in its records. Each
    file also gets one row with null section and row_no, so files without records are retained.
    """
    predicate = " OR ".join(
        ["section IS NULL", *(layout.has_record for layout in layouts)]
    )
    # Any section may identify the owner, so without an uploader, keep them all until it is resolved.
    df = _keep_last_occurrences(
        _split_blocks(files_df).filter(f"userid IS NULL OR {predicate}")
    )
    column_indices = f"""if(header = expected,
        sequence(0, size(header) - 1), transform(expected, _name -> {_header_index("_name")}))"""
    slots = SLOTS[: max(len(layout.fields) for layout in layouts)]
    return (
        _with_owner(df.selectExpr("*", f"{HEADER} AS header"))
        .filter(predicate)
        .selectExpr("*", f"{expected_headers(layouts)} AS expected")
        .selectExpr(*FILE_COLUMNS, "section", "body", f"{column_indices} AS places")
        .selectExpr("*", f"posexplode_outer({_RECORD_CELLS}) AS (position, cells)")
        .filter("section IS NULL OR position IS NOT NULL")
        .selectExpr(
            *FILE_COLUMNS,
            "section",
            "position + 1L AS row_no",
            *(
                f"coalesce(get(cells, get(places, {n})), '') AS {s}"
                for n, s in enumerate(slots)
            ),
        )
    )


def section_lookup_expr(
    get_values: Callable[[Layout], Sequence[str | int]],
    layouts: Sequence[Layout] = ALL_LAYOUTS,
) -> str:
    """Build a CASE expression mapping each section to its `get_values` array (empty if unknown)."""
    cases = (
        f"WHEN {layout.has_record} THEN array{tuple(get_values(layout))}"
        for layout in layouts
    )
    return f"CASE {' '.join(cases)} ELSE array() END"


def expected_headers(layouts: Sequence[Layout] = ALL_LAYOUTS) -> str:
    """Build a SQL expression for the expected header names of a row's section."""
    return section_lookup_expr(lambda layout: layout.headers, layouts)


def _split_blocks(df: DataFrame) -> DataFrame:
    """Split each file before every banner and footer. Text outside sections has a null section."""
    lines = f"concat_ws('\n', '', {text.non_blank_lines('content')})"
    chunks = rf"split({lines}, r'\n###(?={_BANNER}|{_FOOTER})')"
    banner_pattern = rf"r'\A{_BANNER}'"
    section_name = f"upper({text.trim(f'regexp_extract(_piece, {banner_pattern}, 1)')})"
    blocks = f"""transform({chunks}, _piece -> if(_piece RLIKE {banner_pattern},
        named_struct('section', {section_name}, 'body', {text.drop_first_line("_piece")}), NULL))"""
    return df.selectExpr(
        *FILE_COLUMNS, f"posexplode({blocks}) AS (block_no, block)"
    ).selectExpr(*FILE_COLUMNS, "block_no", "block.section", "block.body")


def _keep_last_occurrences(blocks_df: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY file_id, section)"
    return (
        blocks_df.selectExpr(
            "*",
            f"count(*) {window} AS occurrences",
            f"max(block_no) {window} AS last_no",
        )
        .filter("block_no = last_no")
        .drop("last_no")
    )


def _with_owner(sections_df: DataFrame) -> DataFrame:
    owner_cell = (
        f"array(get({text.csv_cells('_record')}, {_header_index(repr(OWNER_HEADER))}))"
    )
    owner = f"transform({owner_cell}, _owner -> {cells.integer('_owner')})[0]"
    # coalesce short-circuits, so records after the first user id are not split into cells.
    section_owner = f"reduce({RECORD_TEXTS}, bigint(NULL), (_found, _record) -> coalesce(_found, {owner}))"
    should_infer_owner = f"userid IS NULL AND array_contains(header, '{OWNER_HEADER}')"
    file_owner = (
        "min_by(named, if(named IS NULL, NULL, block_no)) OVER (PARTITION BY file_id)"
    )
    return (
        sections_df.selectExpr(
            "*", f"if({should_infer_owner}, {section_owner}, NULL) AS named"
        )
        .withColumn("userid", expr(f"coalesce(userid, {file_owner})"))
        .drop("named")
    )


def _header_index(name: str) -> str:
    """Build a SQL expression for the last header index of `name`; -1 (out of range) if absent."""
    return (
        f"int(size(header) - array_position(reverse(array({name}) || header), {name}))"
    )
