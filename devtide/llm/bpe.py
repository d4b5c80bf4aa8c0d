"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.llm.batches import chunk_by_size, with_columns_from_text

# Pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries where a `SPLIT_PATTERN` match always ends, regardless of the surrounding text.
_SAFE_SPLIT_BOUNDARY = regex.compile(
    r"\S(?=[ \t\r\n])|\p{L}(?=[\p{N}\p{P}])|\p{N}(?=[\p{L}\p{P}])"
)


class Vocabulary:
    """A BPE vocabulary defined by its merge ranks. Texts are encoded in pieces of about `piece_chars` characters."""

    def __init__(self, ranks: dict[bytes, int], piece_chars: int = 2**15):
        self.ranks = ranks
        self.piece_chars = piece_chars

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.piece_chars)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, treating special token names as ordinary text."""
        return np.concatenate(
            [
                np.array(ids, np.int32)
                for piece in self._pieces(text)
                for ids in self._ids(piece)
            ]
        )

    def decode(self, token_ids: list[int]) -> bytes:
        """Decode token IDs to raw bytes, which may contain incomplete UTF-8 sequences."""
        return self._splitting.decode_bytes(token_ids)

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_SPLIT_BOUNDARY.search(text, start + self.piece_chars):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _ids(self, piece: str) -> list[list[int]]:
        if len(piece) <= 2 * self.piece_chars:
            return [self._splitting.encode_ordinary(piece)]
        # A very long run with no safe boundary would overflow the stack in tiktoken's regex engine, so split it here.
        return [
            self._unsplit.encode_ordinary(match)
            for match in regex.findall(SPLIT_PATTERN, piece)
        ]

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def read_vocabulary(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> Vocabulary:
    """Load a rank file from `directory` (default: `$TOKENIZER_DIR`). The file is only needed on the driver."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return Vocabulary(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text and add `token_ids` and `n_tokens`, replacing existing columns of the same name.

    Null or empty text produces no tokens. Duplicate rows are preserved.
    """

    def encode_batch(texts: list[bytes]) -> list[tuple[np.ndarray, int]]:
        encoded = (vocabulary.encode(text.decode(errors="replace")) for text in texts)
        return [(ids, len(ids)) for ids in encoded]

    return with_columns_from_text(
        docs, "token_ids array<int>, n_tokens long", encode_batch
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, or null if the array is null or has a null or unknown ID."""

    def decode_or_none(token_ids: pa.Array | None) -> bytes | None:
        if token_ids is None or token_ids.null_count:
            return None
        try:
            return vocabulary.decode(token_ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(
                (decode_or_none(ids.values) for ids in batch),
                lambda raw: len(raw or b""),
            ):
                yield pa.array(chunk, pa.binary())

    return df.withColumn("decoded", decode_udf("token_ids"))
