"""Tokenize documents with the tokenizers library and split their token ids into pieces."""

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from epimart.llm.tasks import arrays
from epimart.llm.tasks.word_cache import (
    CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    WorkerSingleton,
    WordCache,
)

_BYTES_PER_CALL = 1 << 15


def encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts to packed token ids, given a tokenizer's JSON definition.

    Special token strings are encoded as ordinary text, so a document cannot inject a separator.
    """
    # Spark already runs one task per core, and extra threads would each use additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunk(texts: pa.Array) -> pa.Array:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        offsets = arrays.sizes_to_offsets(list(map(len, ids)))
        return arrays.binary_array(
            np.fromiter(chain(*ids), TOKEN_ID_DTYPE), TOKEN_ID_DTYPE.itemsize * offsets
        )

    def encode(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(encode_chunk, texts, _BYTES_PER_CALL)

    return (
        WordCache(encode).encode
        if _encodes_words_independently(json.loads(definition))
        else encode
    )


def cut(
    batches: arrays.Batches, encode: WorkerSingleton, capacity: int, end_id: int
) -> arrays.Batches:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter.
    """
    for batch in batches:
        row_offset = 0
        for texts in arrays.iter_chunks(batch["text"], CHUNK_BYTES):
            packed, offsets = arrays.flatten_bytes(encode.get()(texts))
            ids = np.insert(
                packed.view(TOKEN_ID_DTYPE),
                offsets[1:] // TOKEN_ID_DTYPE.itemsize,
                end_id,
            )
            n_tokens = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
            n_pieces = (n_tokens + capacity - 1) // capacity
            doc_index = arrays.segment_ids(n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - arrays.sizes_to_offsets(n_pieces)[doc_index]
            )
            length = np.where(
                piece_index == 0, (n_tokens[doc_index] - 1) % capacity + 1, capacity
            )
            bounds = arrays.sizes_to_offsets(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": bounds[:-1] - arrays.sizes_to_offsets(n_tokens)[doc_index],
                    "length": length,
                    "ids": arrays.binary_array(
                        ids, TOKEN_ID_DTYPE.itemsize * bounds
                    ).cast(pa.binary()),
                }
            )
            row_offset += len(texts)


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer splits on the GPT-2 pattern with no preprocessing or dropout."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
