"""Test each stage of the corpus pipeline. The texts and email address are synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from liftlog.llm.token_counts import count_tokens
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support.compare import collect_tuples

CLEAN_DOC_COUNT = 60


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    def get_language(n):
        return ["aa", "bb"][n % 2] if n < CLEAN_DOC_COUNT else None

    benchmark_text = generate_text("item", 20)
    texts = [generate_text(n, 120, get_language(n)) for n in range(CLEAN_DOC_COUNT)]
    texts += [
        None,
        "",
        "12 34",
        texts[0],
        replace_words(texts[2], 50),
        f"{generate_text('leak', 60)} {benchmark_text}",
    ]
    texts += [
        f"{generate_text('mail', 60)} kim@mail.example",
        generate_text("long", 50_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, get_language), "score", "kept", "pii", "n_tokens"
    )
    null_id_docs = docs.filter("doc_id = 5").replace(5, None, "doc_id")
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=docs.union(docs.filter("doc_id = 7")).union(null_id_docs),
        benchmark=table(spark, [(1, benchmark_text)], "item_id BIGINT, text STRING"),
    )


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    packed = run(spark, corpus, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in STAGES[:-1]
    ]
    schema = spark.read.parquet(f"{corpus}/documents.parquet").schema
    assert all(df.schema == schema for df in stage_outputs)

    identified, deduplicated, decontaminated, masked = stage_outputs
    assert {n for (n,) in collect_tuples(identified, "doc_id")} == {
        *range(CLEAN_DOC_COUNT),
        *range(63, 68),
        None,
    }
    assert set(collect_by_id(deduplicated)) == {*range(CLEAN_DOC_COUNT), 65, 66, 67}
    assert set(collect_by_id(decontaminated)) == {*range(CLEAN_DOC_COUNT), 66, 67}
    expected_text = f"{generate_text('mail', 60)} [EMAIL]"
    changed = masked.exceptAll(decontaminated)
    assert collect_tuples(changed, "doc_id", "text", "n_chars") == [
        (66, expected_text, len(expected_text))
    ]
    expected_counts = collect_tuples(count_tokens(masked), "doc_id", "n_tokens")
    assert collect_tuples(packed.groupBy("doc_id").sum("n_tokens")) == expected_counts


def test_each_stage_handles_empty_input(spark, corpus):
    empty_docs = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id < 0")
    assert all(stage(spark, empty_docs, corpus).isEmpty() for _, stage in STAGES)
