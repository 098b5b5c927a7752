"""Test token counts against the SentencePiece and Hugging Face tokenizers."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from liftlog.llm import token_counts as counting
from liftlog.llm.jobs import token_counts
from liftlog.llm.token_counts import count_tokens, load_counter, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import read_table_rows

JSON_MODELS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_path()))


def test_counts_match_sentencepiece_on_random_pieces_and_edge_cases(
    library, monkeypatch
):
    monkeypatch.setattr(counting, "_MAX_REMEMBERED_BYTES", 1000)
    rng = random.Random(4)
    pieces = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "\x00",
        "😀",
        "𠜎",
        "﻿",
        "é",
        "12",
    ]
    counter = load_counter(tokenizer_path())
    for _ in range(4):
        texts = [
            "".join(
                map(rng.choice, rng.choices([pieces, edge_cases], k=rng.randint(0, 9)))
            )
            for _ in range(5000)
        ]
        assert counter.count(pa.array(texts)).tolist() == list(
            map(len, library.encode(texts))
        )


@pytest.mark.parametrize(
    ("name", "unknown"),
    [
        ("piece_bpe_32k.model", " tionthering"),
        ("byte_bpe_50k.json", "Ġtionthering"),
        ("word_bpe_49k.json", "tionthering"),
    ],
)
def test_in_vocabulary_pre_tokens_skip_bpe_merging(monkeypatch, name, unknown):
    counter = load_counter(tokenizer_path(name))
    merge_inputs = []

    def fake_merged_lengths(pre_tokens):
        merge_inputs.extend(pre_tokens)
        return [3] * len(pre_tokens)

    monkeypatch.setattr(counter, "_merged_lengths", fake_merged_lengths)
    assert counter.count(
        pa.array(["the house of tionthering, the tionthering"])
    ).tolist() == [11]
    assert merge_inputs == [unknown]


@pytest.mark.parametrize("name", JSON_MODELS)
def test_json_models_handle_edge_cases_and_special_tokens(spark, name):
    path, rng = tokenizer_path(name), random.Random(6)
    parts = [
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "e\u0301",
    ]
    parts += ["😀", "12", "the", " House", "ΟΔΟΣ", "!?"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(2, 20_000)]
    encode = Tokenizer.from_file(str(path)).encode
    expected = [len(encode(text or "", add_special_tokens=False)) for text in texts]
    rows = count_tokens(make_documents(spark, texts), path).collect()
    assert [row.n_tokens for row in rows] == expected


def test_json_model_ignores_truncation_and_padding(tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(JSON_MODELS[0])))
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=3)
    tokenizer.save(str(tmp_path / "fixed_length.json"))
    texts = pa.array(["<|endoftext|>", "<|endoftext|>" * 5])
    assert load_counter(tmp_path / "fixed_length.json").count(texts).tolist() == [1, 5]


def test_sample_document_counts_match_sentencepiece(spark, library, sample_folder):
    actual = collect_by_id(token_counts(spark, sample_folder))
    for doc in read_table_rows(sample_folder, "documents"):
        n_tokens = len(library.encode(doc["text"]))
        assert actual[doc["doc_id"]][1:] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 4096,
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, library):
    texts = [*EDGE_CASE_TEXTS, "<s> </s><unk>", generate_text(1, 700_000)]
    docs = with_conflicting_columns(make_documents(spark, texts), "N_TOKENS")
    rows = count_tokens(docs.union(docs)).drop("text").collect()
    assert [row.n_tokens for row in rows] == [
        len(library.encode(t or "")) for t in texts
    ] * 2
    assert {row["a.b `c`"] for row in rows} == {"mine"}
    assert [
        row.n_tokens for row in count_tokens(make_documents(spark, [None])).collect()
    ] == [0]
    assert count_tokens(docs.limit(0)).isEmpty()
