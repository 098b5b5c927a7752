"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ra nu se ha yo".split(),
    "bb": "sch ber ung lich keit ver ach ö".split(),
    "cc": "ción que ado ez ñi lla os é".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 !?",
    "a\x00b \x01",
    "İstanbul ΟΔΟΣ 日本語 😀 x y ▁z",
    "y" * 30_000,
]


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}x{mark}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: list, lang=None, source=None
) -> DataFrame:
    """Build a documents DataFrame with ids from 0. `lang` and `source` are functions of the id."""
    rows = [
        (
            i,
            text,
            lang and lang(i),
            source and source(i),
            None if text is None else len(text),
        )
        for i, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and intermediate names, plus one that needs quoting."""
    names = (*names, "row", "count", "items", "parts", "root", "a.b ``c``")
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in dict.fromkeys(names))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_tables(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
