"""Test that packing preserves all tokens, respects constraints and matches full-scan best fit."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from liftlog.llm.packing import pack_best_fit, pack_documents, token_sequences
from liftlog.llm.token_counts import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS = "doc_id BIGINT, n_tokens INT, source STRING, cluster BIGINT"


def make_skewed_items(count):
    rng = random.Random(5)
    sources = ["hot"] * 5 + list("abcdefghi") + [None]
    return [
        (
            n,
            1 + int(rng.expovariate(1 / 35)),
            rng.choice(sources),
            rng.choice([n, n % 40]),
        )
        for n in range(count)
    ]


def pack_by_full_scan(items, capacity, max_per_source):
    chunks = [
        (min(capacity, length - start), doc_id, start, source, cluster)
        for doc_id, length, source, cluster in items
        for start in range(0, length, capacity)
    ]
    bins = []
    for chunk in sorted(chunks, key=lambda chunk: -chunk[0]):
        size, _, _, source, cluster = chunk
        candidate_bins = [
            bin_chunks
            for bin_chunks in bins
            if sum(c[0] for c in bin_chunks) + size <= capacity
            and (
                source is None
                or sum(c[3] == source for c in bin_chunks) < max_per_source
            )
            and all(c[4] != cluster for c in bin_chunks)
        ]
        best_bin = max(
            candidate_bins,
            key=lambda bin_chunks: sum(c[0] for c in bin_chunks),
            default=[],
        )
        bins = [bin_chunks for bin_chunks in bins if bin_chunks is not best_bin] + [
            [*best_bin, chunk]
        ]
    return sorted([chunk[:3] for chunk in bin_chunks] for bin_chunks in bins)


def collect_bins(packed):
    bins = defaultdict(list)
    for row in packed.orderBy("bin_offset").collect():
        bins[row.bin_id].append(row)
    return list(bins.values())


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_best_fit_matches_full_scan(spark, max_per_source):
    items = make_skewed_items(400)
    bins = collect_bins(pack_best_fit(table(spark, items, ITEMS), 100, max_per_source))
    actual = sorted(
        [(c.n_tokens, c.doc_id, c.token_start) for c in bin_chunks]
        for bin_chunks in bins
    )
    assert actual == pack_by_full_scan(items, 100, max_per_source)


def test_sharded_packing_preserves_tokens_and_constraints_regardless_of_partitioning(
    spark,
):
    items = make_skewed_items(5000)
    items_df = table(spark, items, ITEMS)
    packed = pack_best_fit(items_df, 100, shard_size=500)
    bins = collect_bins(packed)
    tokens_by_doc = Counter()
    for bin_chunks in bins:
        end_offsets = [c.bin_offset + c.n_tokens for c in bin_chunks]
        assert [c.bin_offset for c in bin_chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 100
        assert len({c.cluster for c in bin_chunks}) == len(bin_chunks)
        assert sum(c.source == "hot" for c in bin_chunks) <= 4
        tokens_by_doc.update({c.doc_id: c.n_tokens for c in bin_chunks})
    assert tokens_by_doc == {item[0]: item[1] for item in items}
    assert tokens_by_doc.total() > 0.95 * 100 * len(bins)
    assert packed.exceptAll(
        pack_best_fit(items_df.repartition(7), 100, shard_size=500)
    ).isEmpty()


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, 5, None, None), (1, 5, None, None), (1, 2, "a", 1), (2, 5, None, None)]
    rows += [(3, None, "a", 1), (4, 0, "a", 1), (None, 5, "a", 1)]
    items = with_conflicting_columns(table(spark, rows, ITEMS), "shard", "bin_id")
    actual = (
        pack_best_fit(items, 10, 1).select("doc_id", "n_tokens", "bin_id").collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, 5, 0),
        (2, 5, 0),
        (3, 0, None),
        (4, 0, None),
    ]
    assert pack_best_fit(items.limit(0)).isEmpty()


def test_duplicate_texts_never_share_a_sequence(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["one text"] * 3 + EDGE_CASE_TEXTS), "cluster"
    )
    rows = pack_documents(docs).collect()
    assert len({row.bin_id for row in rows if row.doc_id < 3}) == 3
    assert {row.doc_id for row in rows} == set(range(3 + len(EDGE_CASE_TEXTS)))


def load_encoder(model_file):
    if model_file.suffix == ".model":
        return SentencePieceProcessor(model_file=str(model_file)).encode
    tokenizer = Tokenizer.from_file(str(model_file))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("model", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_sequences_contain_document_tokens_at_packed_offsets(spark, model):
    model_file = tokenizer_path(model)
    texts = [generate_text(n, 1 + n % 30) for n in range(60)] + EDGE_CASE_TEXTS
    docs = make_documents(spark, texts).union(make_documents(spark, [texts[0], "x"]))
    docs = with_conflicting_columns(docs, "token_ids", "pieces")
    packed = pack_documents(docs, 64, model_file=model_file)

    encode = load_encoder(model_file)
    encodings = [encode(text or "") for text in texts]
    expected = {
        bin_chunks[0].bin_id: (
            [
                token_id
                for c in bin_chunks
                for token_id in encodings[c.doc_id][c.token_start :][: c.n_tokens]
            ],
            [c.doc_id for c in bin_chunks],
            [c.bin_offset for c in bin_chunks],
        )
        for bin_chunks in collect_bins(packed.filter("bin_id IS NOT NULL"))
    }
    sequences = token_sequences(docs, packed, model_file).collect()
    assert {row.bin_id: row[1:] for row in sequences} == expected
    assert sum(len(row.token_ids) for row in sequences) == sum(map(len, encodings))


def test_token_sequences_raises_when_documents_do_not_match_packing(spark):
    docs = make_documents(spark, ["one text", "another"])
    packed = pack_documents(docs)
    assert token_sequences(docs, packed.limit(0)).isEmpty()
    for mismatched_texts in (["one text"], ["one text", "another, but longer"]):
        with pytest.raises(PySparkException, match="document 1 does not match"):
            token_sequences(make_documents(spark, mismatched_texts), packed).collect()
