"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is. Any prefix
of a valid encoding is therefore valid too, and each prefix of a text has exactly one valid last
token: the one compatible with the last token of the preceding prefix. The table of last tokens
grows by one entry per byte and entries never change, so it supports both append and truncate.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, pre_tokenizers

from epimart.llm.tasks import arrays
from epimart.llm.tasks.word_cache import TOKEN_ID_DTYPE, WordCache, find_word_boundaries

# The GPT-2 pre-tokenization pattern; each match is encoded independently.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 1 << 32
_LAST_LATIN_LEAD_BYTE = 0xCB
_PAIR_CACHE_SIZE = 1 << 17


class Vocabulary:
    """A BPE vocabulary of tokens and their merge ranks. Must include every single-byte token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)
        # Map each token prefix to the tokens that are suffixes of it, longest first.
        tokens = {token: token for token in ranks}
        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        self.endings = {
            prefix: tuple(
                tokens[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in tokens
            )
            for prefix in prefixes
        }

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether ``left + right`` encodes to these same tokens; ``left`` may be empty."""
        text, get_rank = left + right, self.ranks.get
        bounds = list(range(len(text) + 1))
        ranks = [get_rank(text[i : i + 2], _NO_RANK) for i in range(len(text) - 1)]
        while (min_rank := min(ranks, default=_NO_RANK)) != _NO_RANK:
            i = ranks.index(min_rank)
            if bounds.pop(i + 1) == len(left):
                return False
            del ranks[i]
            for j in range(max(i - 1, 0), min(i + 1, len(ranks))):
                ranks[j] = get_rank(text[bounds[j] : bounds[j + 2]], _NO_RANK)
        return len(bounds) == 2 + bool(left)


class PrefixTable:
    """Tracks the valid last token of each prefix of a byte string across appends and truncation."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.last = [b""]
        # For each prefix, its longest suffix that is also a token prefix.
        self._tails = [b""]

    def append(self, data: bytes) -> None:
        """Append ``data`` to the string, leaving existing entries unchanged."""
        suffix_tokens = self._vocabulary.endings
        may_follow = self._vocabulary.may_follow
        last_tokens, suffixes = self.last, self._tails
        suffix = suffixes[-1]
        for i in range(len(data)):
            suffix += data[i : i + 1]
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for token in suffix_tokens[suffix]:
                if len(token) == 1 or may_follow(last_tokens[-len(token)], token):
                    break
            last_tokens.append(token)
            suffixes.append(suffix)

    def truncate(self, n_bytes: int) -> None:
        """Keep only the first ``n_bytes`` of the string."""
        del self.last[n_bytes + 1 :], self._tails[n_bytes + 1 :]

    def ids(self) -> list[int]:
        """Return the token ids of the whole string by backtracking from its end."""
        ranks = self._vocabulary.ranks
        last_tokens = self.last
        ids = []
        end = len(self.last) - 1
        while end:
            ids.append(ranks[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]


def encoder(ranks: dict[bytes, int]) -> WordCache:
    """Build an encoder for text columns. Pre-tokens in the vocabulary map directly to their ids."""
    table = PrefixTable(Vocabulary(ranks))
    pre_tokenize = _get_matcher()

    def encode_words(words: pa.Array) -> pa.Array:
        # Sort so that each word can reuse most of the previous word's prefix table.
        order = pc.sort_indices(words).to_numpy()
        ids, offsets, prev_piece = [], [0], b""
        for word in words.take(order).to_pylist():
            for pre_token in pre_tokenize(word):
                piece = pre_token.encode(errors="surrogateescape")
                if piece in ranks:
                    ids.append(ranks[piece])
                    continue
                prefix_length = _common_prefix_length(piece, prev_piece)
                table.truncate(prefix_length)
                table.append(piece[prefix_length:])
                ids += table.ids()
                prev_piece = piece
            offsets.append(len(ids))
        packed = arrays.binary_array(
            np.array(ids, TOKEN_ID_DTYPE), TOKEN_ID_DTYPE.itemsize * np.array(offsets)
        )
        return packed.take(np.argsort(order))

    return WordCache(encode_words)


def decode(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode packed token ids to bytes, using ``tokens`` as the id-to-bytes lookup table."""

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        packed, offsets = arrays.flatten_bytes(chunk)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("packed ids take four bytes each")
        token_ids = packed.view(TOKEN_ID_DTYPE)
        if (
            token_ids.max(initial=0) >= len(tokens)
            or (decoded := tokens.take(token_ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = arrays.flatten_bytes(decoded)
        return arrays.binary_array(
            data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    return arrays.map_chunks(decode_chunk, ids).cast(pa.binary())


def round_trip(
    texts: pa.Array, word_cache: WordCache, tokens: pa.Array
) -> pa.StructArray:
    """Encode and decode each text, returning its packed ``ids`` and ``decoded`` bytes."""
    ids = word_cache.encode(texts)
    return pa.StructArray.from_arrays([ids, decode(ids, tokens)], ["ids", "decoded"])


def reencode(
    ids: pa.Array, texts: pa.Array, word_cache: WordCache, tokens: pa.Array
) -> pa.Array:
    """Re-encode edited ``texts``, reusing the previous ``ids`` outside the changed span of words."""
    prefix_ids, changed_spans, suffix_ids = [], [], []
    for packed, text in zip(ids.to_pylist(), texts.to_pylist()):
        old_ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
        new = np.frombuffer(text, np.uint8)
        old, token_starts = arrays.flatten_bytes(tokens.take(old_ids))
        prefix_len = _common_prefix_length(old.tobytes(), text)
        suffix_len = _common_prefix_length(
            old[prefix_len:][::-1].tobytes(), text[prefix_len:][::-1]
        )
        # A boundary depends on the next byte and the previous two, so these must be unchanged.
        boundaries = find_word_boundaries(new, np.array([0, len(new)]))
        start = boundaries[boundaries < prefix_len].max(initial=0)
        end = boundaries[boundaries >= len(new) - suffix_len + 2].min(initial=len(new))
        prefix_end, suffix_start = np.searchsorted(
            token_starts, [start, end + len(old) - len(new)]
        )
        prefix_ids.append(old_ids[:prefix_end].tobytes())
        changed_spans.append(text[start:end])
        suffix_ids.append(old_ids[suffix_start:].tobytes())
    encoded = word_cache.encode(pa.array(changed_spans, pa.binary())).to_pylist()
    return pa.array(map(b"".join, zip(prefix_ids, encoded, suffix_ids)), pa.binary())


def _get_matcher() -> Callable[[bytes], list[str]]:
    """Return a function that splits a word into pre-tokens using ``PATTERN``.

    The regex module is fastest, but its Unicode tables are newer than those of the vocabularies'
    reference tokenizers. Non-Latin words are therefore split with the tokenizers library.
    """
    latin_regex = regex.compile(PATTERN)
    fallback = pre_tokenizers.Split(Regex(PATTERN), "isolated")

    def pre_tokenize(word: bytes) -> list[str]:
        text = word.decode(errors="surrogateescape")
        if word.isascii() or max(word) <= _LAST_LATIN_LEAD_BYTE:
            return latin_regex.findall(text)
        spans = fallback.pre_tokenize_str(text.encode(errors="replace").decode())
        return [text[start:end] for _, (start, end) in spans]

    return pre_tokenize


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    n = min(len(left), len(right))
    difference = int.from_bytes(left[:n], "big") ^ int.from_bytes(right[:n], "big")
    return n - (difference.bit_length() + 7) // 8
