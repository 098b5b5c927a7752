"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Benchmark items are split into windows, and each window is a set of word shingles. If a match may
miss `slack` of them, it must contain one of any `slack + 1`. So only that many of a window's rarest
shingles, its prefix, are joined with the corpus (Chaudhuri et al., ICDE 2006). Length and position
filters prune the candidates, and the rest are verified against the actual words.

Both sides stay distributed, so the benchmark may be of any size. Full texts are never shuffled: the
scan applies a size-capped Bloom filter and emits only a few words around each prefix shingle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.llm.batches import add_text_columns, map_text_chunks
from liftlog.llm.documents import VALID_UTF8_TEXT, deduplicate_by_id, join_by_id
from liftlog.llm.words import Words, build_byte_table
from liftlog.operators.keyed import lookup_join
from liftlog.sources.filesystem import unique_path
from liftlog.sources.scratch import materialize, temporary_folder, write_table

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTE_TABLE = build_byte_table(_WORD_CHARACTER)
_SHINGLE_HITS_SCHEMA = "n_words BIGINT, sightings ARRAY<STRUCT<token: BIGINT, at: INT, first: INT, excerpt: STRING>>"

_MAX_FILTER_WORDS = 1 << 21
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None = 10,
    containment: float = 1.0,
    width: int = 3,
) -> DataFrame:
    """Return one row per document: doc_id, n_words, hit_words (0-based), items and contaminated.

    `benchmark` has item_id and text. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lower-cased. Each item is split into sliding windows of `window` words; if the item is
    shorter or `window` is None, the whole item is one window. A document span of the same length
    matches if it contains the fraction `containment` of the window's `width`-word shingles, each
    shifted by no more than the number of shingles that may be missing. A value of 1.0 requires an
    exact match; lower values tolerate edits.

    Null texts have no words and never match. An item with a null id flags words but is not listed,
    and duplicate items are listed once. Documents are deduplicated by id, keeping the longest
    text; rows with a null id and other columns are ignored. An empty benchmark flags no documents,
    and empty `docs` returns an empty result.
    """
    if not 0 < containment <= 1 or width < 1 or (window is not None and window < 1):
        raise ValueError(
            "containment must lie between 0 and 1, and sizes must be positive"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))

    with temporary_folder(docs.sparkSession, "decontamination") as temp_dir:

        def checkpoint(df: DataFrame) -> DataFrame:
            return write_table(df, unique_path(temp_dir, "table"))

        windows = checkpoint(_build_benchmark_windows(benchmark, window))
        shingles = checkpoint(_window_shingles(windows, width, containment))
        widths, max_length = shingles.selectExpr(
            "collect_set(width)", "max(length)"
        ).first()
        prefixes = checkpoint(
            _select_prefix_shingles(
                shingles, _count_shingle_frequencies(texts, shingles, widths)
            )
        )

        find_hits = partial(
            _find_shingle_hits,
            wanted=_build_bloom_filter(prefixes),
            widths=widths,
            window=max_length,
        )
        shingle_hits = checkpoint(
            add_text_columns(texts, find_hits, _SHINGLE_HITS_SCHEMA).drop("text")
        )
        matches = (
            _find_window_matches(shingle_hits, prefixes)
            .join(windows, "passage")
            .groupBy("doc_id")
            .agg(
                *exprs(
                    "collect_set(struct(start, length)) runs",
                    "collect_set(item_id) ids",
                )
            )
        )
        matched_positions = "flatten(transform(runs, run -> sequence(run.start, run.start + run.length - 1)))"
        result = shingle_hits.join(matches, "doc_id", "left").selectExpr(
            "doc_id",
            "n_words",
            f"coalesce(sort_array(array_distinct({matched_positions})), array()) AS hit_words",
            "coalesce(sort_array(ids), array()) AS items",
            "runs IS NOT NULL AS contaminated",
        )
        return materialize(result, "contamination")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, benchmark, window, containment)
    return join_by_id(
        docs, contamination.filter("contaminated").select("doc_id"), "anti"
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each token sets four bits of one 64-bit word."""

    words: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens that may be in the set, including false positives."""
        words = self.words[tokens & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for shift in _BLOOM_HASH_SHIFTS:
            indices = indices[
                (words[indices] >> (tokens[indices] >> shift & 63)) & 1 == 1
            ]
        return indices


def _build_bloom_filter(tokens: DataFrame) -> BloomFilter:
    """Build a Bloom filter of at most 16 MB. Excess tokens only raise the false positive rate."""
    size = min(_MAX_FILTER_WORDS, 8 << tokens.count().bit_length())
    bitmask_expr = " | ".join(
        f"shiftleft(1L, INT(shiftright(token, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_words = (
        tokens.groupBy(*exprs(f"token & {size - 1} AS word"))
        .agg(*exprs(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words)


def _build_benchmark_windows(benchmark: DataFrame, window: int | None) -> DataFrame:
    """Return (item_id, passage) for every window, with words joined by single spaces."""
    lowercase_text = f"translate({VALID_UTF8_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    words = f"regexp_extract_all({lowercase_text}, r'{_WORD_CHARACTER}+', 0)"
    length = window or "size(words)"
    starts = f"sequence(1, greatest(1, size(words) - {length} + 1))"
    passages = f"transform({starts}, at -> array_join(slice(words, at, {length}), ' '))"
    return (
        benchmark.selectExpr("item_id", f"{words} AS words")
        .selectExpr("item_id", f"explode({passages}) AS passage")
        .filter("passage != ''")
        .distinct()
    )


def _shingles_expr(words: str) -> str:
    starts = "sequence(1, length - width + 1)"
    return f"transform({starts}, n -> array_join(slice({words}, n, width), ' '))"


def _window_shingles(windows: DataFrame, width: int, containment: float) -> DataFrame:
    """Return (passage, length, width, slack, place, token) per shingle of each distinct window."""
    n_shingles = "(length - width + 1)"
    shingle_texts = (
        windows.select("passage")
        .distinct()
        .selectExpr("passage", "split(passage, ' ') AS words")
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {width}) AS width"
        )
        .selectExpr(
            "* EXCEPT (words)",
            f"INT({n_shingles} - ceil({containment} * {n_shingles})) AS slack",
            f"posexplode({_shingles_expr('words')}) AS (place, text)",
        )
    )

    def hash_shingles(texts: pa.Array) -> list:
        return [Words(texts, _WORD_BYTE_TABLE).shingles(width)[0].view(np.int64)]

    return add_text_columns(shingle_texts, hash_shingles, "token BIGINT").drop("text")


def _count_shingle_frequencies(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return corpus-wide (token, frequency) counts for at least the benchmark's shingles."""
    bloom_filter = _build_bloom_filter(shingles)

    def count_shingles(chunk: pa.Array) -> list:
        words = Words(chunk, _WORD_BYTE_TABLE)
        candidates = [np.empty(0, np.int64)]
        for width in widths:
            tokens = words.shingles(width)[0].view(np.int64)
            candidates.append(tokens[bloom_filter.find(tokens)])
        return np.unique(np.concatenate(candidates), return_counts=True)

    counts = map_text_chunks(texts, count_shingles, "token BIGINT, frequency BIGINT")
    return counts.groupBy("token").agg(*exprs("sum(frequency) AS frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    frequency_rank = "row_number() OVER (PARTITION BY passage ORDER BY frequency NULLS FIRST, token, place)"
    return (
        lookup_join(shingles, frequencies, ["token"], "left")
        .selectExpr("*", f"{frequency_rank} AS rarity")
        .filter("rarity <= slack + 1 AND frequency IS NOT NULL")
        .select(*shingles.columns)
    )


def _find_shingle_hits(
    texts: pa.Array, wanted: BloomFilter, widths: Sequence[int], window: int
) -> list:
    """Return each text's word count and Bloom filter hits, with enough context for any window."""
    words = Words(texts, _WORD_BYTE_TABLE)
    hits = [[] for _ in range(len(texts))]
    for width in widths:
        shingles, offsets = words.shingles(width)
        tokens = shingles.view(np.int64)
        indices = wanted.find(tokens)
        for index, row in zip(indices, np.searchsorted(offsets, indices, "right") - 1):
            position = index - offsets[row]
            row_offset = words.offsets[row]
            start = max(0, position + width - window)
            end = min(words.counts[row], position + window)
            excerpt = words.passage(row_offset + start, row_offset + end)
            hits[row].append((tokens[index], position, start, excerpt))
    return [words.counts, hits]


def _find_window_matches(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return (doc_id, passage, start, length) for each document span that matches a window."""
    shifts = "sequence(-least(slack, place), least(slack, length - width - place))"
    nearby_shingles = (
        "slice(seen, greatest(0, k - slack) + 1, least(k, slack) + slack + 1)"
    )
    n_missing = f"size(filter(sought, (shingle, k) -> NOT array_contains({nearby_shingles}, shingle)))"
    return (
        shingle_hits.selectExpr("doc_id", "n_words", "inline(sightings)")
        .join(prefixes, "token")
        .filter("length <= n_words")
        .selectExpr(
            "*", f"explode(transform({shifts}, shift -> at - place - shift)) AS start"
        )
        .filter("start >= first AND start + length <= n_words")
        .selectExpr(
            "*",
            "slice(split(excerpt, ' +'), start - first + 1, length) AS stretch",
            "split(passage, ' ') AS words",
        )
        .selectExpr(
            "doc_id",
            "passage",
            "start",
            "length",
            "slack",
            f"inline(array(struct({_shingles_expr('stretch')}, {_shingles_expr('words')})))"
            " AS (seen, sought)",
        )
        .filter(f"{n_missing} <= slack")
        .select("doc_id", "passage", "start", "length")
    )
