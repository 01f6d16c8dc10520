"""Compute exact token counts for full texts with an Arrow UDF that returns only the counts.

Long texts are split at boundaries no token can span, and the segments are encoded in batches of
similar byte size. This keeps task memory independent of the maximum text length and the row count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from termstar.llm.batches import byte_ranges, offsets
from termstar.llm.corpus import BROADCAST_BYTES, coalesce_empty

SEGMENT_CHARS = 512
BATCH_BYTES = 256 << 10

# A single space between alphanumeric characters, where tokenization and normalization restart.
_SPLIT_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = (
    "One of the 12 345 café owners said so,  in a way.\nIt isn't 日本 語 at all"
)


class _Encoder:
    """Token counter loaded from the bytes of a SentencePiece ``.model`` or tokenizers ``.json``."""

    def __init__(self, suffix: str, model_bytes: bytes) -> None:
        if suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
            vocabulary = model.id_to_piece(list(range(model.get_piece_size())))
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            splits_on_whitespace = not any(
                _WORD_MARK in p.lstrip(_WORD_MARK) for p in vocabulary
            )
        else:
            model = tokenizers.Tokenizer.from_buffer(model_bytes)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: model.encode_batch_fast(
                texts, add_special_tokens=False
            )
            pre_tokenizer = model.pre_tokenizer
            splits_on_whitespace = (
                pre_tokenizer is not None
                and len(pre_tokenizer.pre_tokenize_str("a b")) == 2
            )
        # SentencePiece prepends a space to every input, so skip the space at each split boundary.
        self._skipped = int(suffix == ".model")
        full_count, *segment_counts = self._lengths(
            [_PROBE_TEXT, *self._segments(_PROBE_TEXT, 1)]
        )
        self._may_split = splits_on_whitespace and full_count == sum(segment_counts)

    def count(
        self, texts: list[str], segment_chars: int, batch_bytes: int
    ) -> np.ndarray:
        segments_by_text = [
            self._segments(text, segment_chars) if self._may_split else [text]
            for text in texts
        ]
        segments = [segment for parts in segments_by_text for segment in parts]
        token_counts = np.zeros(len(segments), np.int64)
        byte_sizes = np.array([len(segment.encode()) for segment in segments])
        for start, end in byte_ranges(byte_sizes, batch_bytes):
            token_counts[start:end] = self._lengths(segments[start:end])
        return np.add.reduceat(
            token_counts, offsets([len(parts) for parts in segments_by_text])[:-1]
        )

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(tokens) for tokens in self._encode(texts)]

    def _segments(self, text: str, min_chars: int) -> list[str]:
        segments, start = [], 0
        while boundary := _SPLIT_BOUNDARY.search(text, start + min_chars):
            segments.append(text[start : boundary.start()])
            start = boundary.start() + self._skipped
        return [*segments, text[start:]]


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    segment_chars: int = SEGMENT_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of ``text`` excluding BOS, EOS and padding.

    The tokenizer file is read on the driver and broadcast to the executors. ``segment_chars`` and
    ``batch_bytes`` never affect the counts: spans without a safe boundary are encoded unsplit, as
    is every text if tokens can span words. Null text is treated as empty, and each row is counted
    independently.
    """
    path = Path(tokenizer_file)
    if (
        path.suffix not in (".model", ".json")
        or path.stat().st_size > 2 * BROADCAST_BYTES
    ):
        raise ValueError(f"{path} is not a tokenizer's .model or .json file")
    if min(segment_chars, batch_bytes) < 1:
        raise ValueError("segments and batches must have a positive size")
    suffix = path.suffix
    model_broadcast = documents.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def token_count(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(suffix, model_broadcast.value)
        for texts in text_batches:
            for start, end in byte_ranges(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                batch = texts[start:end].to_pylist()
                yield pa.array(encoder.count(batch, segment_chars, batch_bytes))

    return documents.withColumn("n_tokens", token_count(coalesce_empty("text")))
