"""Compute exact token counts while skipping BPE merges for most of the text.

Text is split into pre-tokens whose boundaries no token can cross, so their counts are additive.
Vocabulary entries that encode to a single token are precomputed once, and matching pre-tokens are
counted directly. The remaining pre-tokens are encoded by the tokenizer library, and their counts
are cached per task.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from liftlog.llm.batches import (
    add_text_columns,
    reduce_lists,
    strings_from_offsets,
    utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Appending these protobuf fields to a model disables its normaliser's character map, dummy prefix
# and whitespace trimming, which must not be reapplied to individual pre-tokens.
_NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
_CHUNK_BYTES = 2 << 20
_MAX_REMEMBERED_BYTES = 48 << 20
_ENTRY_BYTES = 100


def tokenizer_path(name: str = DEFAULT_MODEL, folder: str | None = None) -> Path:
    """Return the path to a model file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, model_file: str | Path | None = None) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the text, excluding BOS and EOS tokens.

    The model file is read on the driver. It must be a Hugging Face tokenizers `.json` file or a
    SentencePiece model with byte fallback. Special tokens in the text follow each library's
    default: one token in tokenizers, ordinary text in SentencePiece.

    Null and empty texts have no tokens, and no truncation or padding is applied. Rows are counted
    independently. Other columns are preserved and an existing `n_tokens` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    counter = load_counter(Path(model_file or tokenizer_path()))
    return add_text_columns(
        docs, lambda texts: [counter.count(texts)], "n_tokens BIGINT", _CHUNK_BYTES
    )


def encode_tokens(docs: DataFrame, model_file: str | Path | None = None) -> DataFrame:
    """Add `token_ids`, the encoded text, with the same semantics as `count_tokens`."""
    counter = load_counter(Path(model_file or tokenizer_path()))
    return add_text_columns(
        docs, lambda texts: [counter.encode(texts)], "token_ids ARRAY<INT>"
    )


def load_counter(model_file: Path) -> TokenCounter:
    counter_cls = JsonCounter if model_file.suffix == ".json" else SentencePieceCounter
    return counter_cls(model_file.read_bytes())


class TokenCounter(ABC):
    """Base token counter with a single-token lookup and a cache of counts per pre-token."""

    def __init__(self, vocabulary: list[str]) -> None:
        vocab_lengths = zip(vocabulary, self._merged_lengths(vocabulary))
        self.whole_tokens = pa.array(
            [text for text, length in vocab_lengths if length == 1], pa.string()
        )
        self._remembered: dict[str, int] = {}
        self._remembered_bytes = 0

    @abstractmethod
    def encode(self, texts: pa.Array) -> list[list[int]]:
        """Encode each text to token ids using the tokenizer library."""

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of the normalised texts and each text's offset."""

    @abstractmethod
    def _merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens each pre-token encodes to, using the tokenizer library."""

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        needs_merge = pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
        lengths = np.ones(len(needs_merge), np.int64)
        lengths[np.asarray(needs_merge)] = self._lengths(
            encoded.dictionary.filter(needs_merge).to_pylist()
        )
        return reduce_lists(np.add, lengths[encoded.indices.to_numpy()], offsets)

    def _lengths(self, pre_tokens: list[str]) -> list[int]:
        if self._remembered_bytes > _MAX_REMEMBERED_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        cache = self._remembered
        misses = [text for text in pre_tokens if text not in cache]
        cache.update(zip(misses, self._merged_lengths(misses)))
        self._remembered_bytes += _ENTRY_BYTES * len(misses) + sum(map(len, misses))
        return [cache[text] for text in pre_tokens]


class SentencePieceCounter(TokenCounter):
    """Token counter for SentencePiece models.

    These have no pre-tokenizer, so text is split between bytes that are never adjacent in a piece.
    """

    def __init__(self, model: bytes) -> None:
        self._normaliser = SentencePieceProcessor(model_proto=model)
        self._merger = processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALISATION
        )
        piece_ids = range(processor.get_piece_size())
        if not any(map(processor.is_byte, piece_ids)):
            raise ValueError(
                "without byte fallback, unknown characters fuse across pre-tokens"
            )
        pieces = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in piece_ids
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id))
        ]
        self._may_cut = _build_safe_split_table(pieces)
        super().__init__(pieces)

    def encode(self, texts: pa.Array) -> list[list[int]]:
        return list(map(self._normaliser.encode, texts.to_pylist()))

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = map(self._normaliser.normalize, texts.to_pylist())
        unescaped = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalised], pa.string()
        )
        data, text_offsets = utf8_bytes(unescaped)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_offsets(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        return (
            list(map(len, self._merger.encode(pre_tokens, num_threads=1)))
            if pre_tokens
            else []
        )


class JsonCounter(TokenCounter):
    """Token counter for Hugging Face `.json` tokenizers, using the model's own pre-tokenizer.

    An added token such as `<|endoftext|>` changes how the surrounding text is split, so the rare
    texts that contain one fall back to full encoding.
    """

    def __init__(self, model: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(model)
        if getattr(tokenizer.model, "dropout", None):
            raise ValueError("with dropout, a text has no fixed number of tokens")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = {*added_tokens, *map(self._normalised, added_tokens)}
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        super().__init__(
            sorted({token.removesuffix(word_suffix) for token in tokenizer.get_vocab()})
        )

    def encode(self, texts: pa.Array) -> list[list[int]]:
        encode = self._tokenizer.encode
        return [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]

    def count(self, texts: pa.Array) -> np.ndarray:
        has_added_token = np.fromiter(
            map(self._has_added_token, texts.to_pylist()), bool
        )
        counts = np.empty(len(texts), np.int64)
        counts[~has_added_token] = super().count(texts.filter(~has_added_token))
        counts[has_added_token] = list(
            map(len, self.encode(texts.filter(has_added_token)))
        )
        return counts

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pre_token_lists = pa.array(
            map(self._split, texts.to_pylist()), pa.list_(pa.string())
        )
        return pre_token_lists.values, pre_token_lists.offsets.to_numpy()

    def _merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, map(self._tokenizer.model.tokenize, pre_tokens)))

    def _has_added_token(self, text: str) -> bool:
        variants = (text, self._normalised(text))
        return any(token in variant for token in self._added for variant in variants)

    def _normalised(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)

    def _split(self, text: str) -> list[str]:
        text, pre_tokenizer = self._normalised(text), self._tokenizer.pre_tokenizer
        if not text:
            return []
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _build_safe_split_table(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without breaking a piece or character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    data, offsets = utf8_bytes(pa.array(pieces))
    inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
    can_split[data[inner_positions - 1], data[inner_positions]] = False
    return can_split.ravel()
