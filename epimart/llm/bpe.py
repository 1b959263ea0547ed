"""Byte-level BPE as column functions: encoding, decoding, appending and re-encoding after edits.

Token IDs are packed into a binary column as little-endian unsigned 32-bit integers, the format
that training jobs memory-map. All functions run map-side, without a shuffle. The encoder finds the
unique valid last token of each byte prefix, which takes linear time even for multi-megabyte words.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat

from epimart.llm.frames import as_bytes, limit_arrow_batch_size
from epimart.llm.tasks.arrays import iter_chunks
from epimart.llm.tasks.prefix_bpe import decode, encoder, reencode, round_trip
from epimart.llm.tasks.word_cache import CHUNK_BYTES, WorkerSingleton


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BpeTokenizer:
    """Tokenizer matching tiktoken for ``ranks`` and the GPT-2 split pattern, with no special tokens.

    Null text and null token IDs are treated as empty. Invalid UTF-8 bytes are encoded unchanged, so
    decoding is always lossless. Token IDs from another vocabulary fail the job. Each value is
    encoded in full and independently, so other columns, other rows and the row count have no effect.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        limit_arrow_batch_size(spark)
        id_to_token = {rank: token for token, rank in ranks.items()}
        vocab = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._tokens = spark.sparkContext.broadcast(vocab)
        self._encoder = WorkerSingleton(spark.sparkContext, partial(encoder, ranks))

    def encode(self, text: Column) -> Column:
        """Encode text as packed token IDs."""
        worker_encoder = self._encoder
        return _apply_streaming_udf(
            lambda texts: worker_encoder.get().encode(texts), "binary", text
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode packed token IDs to bytes."""
        vocab = self._tokens
        return _apply_streaming_udf(
            lambda packed: decode(packed, vocab.value), "binary", token_ids
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python pass, returning a struct of ``ids`` and ``decoded``."""
        worker_encoder = self._encoder
        vocab = self._tokens
        schema = "ids binary, decoded binary"
        return _apply_streaming_udf(
            lambda texts: round_trip(texts, worker_encoder.get(), vocab.value),
            schema,
            text,
        )

    def reencode(self, token_ids: Column, edited_text: Column) -> Column:
        """Compute ``encode(edited_text)`` incrementally from a previous version's ``token_ids``.

        Only the words from the first to the last changed byte are re-encoded.
        """
        worker_encoder = self._encoder
        vocab = self._tokens
        reencode_udf = arrow_udf(
            lambda packed, texts: reencode(
                packed, texts, worker_encoder.get(), vocab.value
            ),
            "binary",
        )
        return reencode_udf(as_bytes(token_ids), as_bytes(edited_text))

    def append(self, token_ids: Column, suffix: Column) -> Column:
        """Return the token IDs after appending ``suffix``. Tokens may merge across the boundary."""
        return self.reencode(
            token_ids, concat(self.decode(token_ids), as_bytes(suffix))
        )


def _apply_streaming_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``func`` to a column, yielding per chunk to avoid buffering a whole batch's output."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(chunk)
            for batch in batches
            for chunk in iter_chunks(batch, CHUNK_BYTES)
        )

    return arrow_udf(process_batches, return_type)(as_bytes(column))
