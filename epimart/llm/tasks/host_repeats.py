"""Finding what the pages of one host repeat, on suffix arrays of their concatenated tokens.

A suffix array counts the pages that share a window of tokens within one shard. Across shards, a
window is known by its 64-bit hash.
"""

from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epimart.llm.tasks import arrays, shard_counts
from epimart.llm.tasks.html_blocks import ARTICLE, FURNITURE, BlockLocation, blocks

_COVERED_BLOCK_TYPE = pa.struct(
    dict.fromkeys(["number", "zone", "heading"], pa.int32())
    | {"is_sitewide": pa.bool_()}
)
SLOT_SUM_COLUMNS = ["n_blocks", "n_words", "n_shared", "novelty"]
# Join keys that cannot be null get no filters, which would keep readers from sharing a shuffle.
SLOT_STATS_SCHEMA = pa.schema(
    [
        pa.field("host", pa.string(), nullable=False),
        pa.field("slot", pa.int32(), nullable=False),
    ]
    + [("shard", pa.int64()), ("sitewide", pa.float64())]
    + [(name, pa.int64()) for name in SLOT_SUM_COLUMNS]
    + [("covered", pa.list_(_COVERED_BLOCK_TYPE))]
)

# The least share of a page's unique text that an element must hold to be taken for its article.
_ARTICLE_SHARE = 1 / 3
# The novelty of a word that one page has alone. Integers sum to the same in any order.
_NOVELTY_SCALE = 1 << 24


@dataclass(frozen=True)
class BoilerplateRule:
    """When a block of text counts as boilerplate.

    A repeat is a substring of at least ``min_tokens`` tokens that distinct pages share. A block is
    boilerplate if repeats cover ``covered_share`` of it and of all blocks in its slot; so a passage
    that two articles quote stays. A marked article needs more evidence, and at least ``min_pages``:
    the block must be repeated on ``sitewide_share`` of the pages, or be no heading and lie in a
    slot that is filled that often.
    """

    min_tokens: int = 8
    covered_share: float = 0.7
    sitewide_share: float = 0.9
    min_pages: int = 5


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes sorted by their first ``depth`` tokens, and for each its interval of equals.

    Every longer repeat is a chain of repeats of this length, so prefix doubling stops there. Where
    a sort key has room for more than two ranks, the prefixes grow faster and need fewer sorts.
    """
    rank = tokens.astype(np.int64)
    known = 1
    base = len(tokens) + 1
    ranks_per_key = max(63 // base.bit_length(), 2)
    while True:
        reach = min(known * ranks_per_key, depth)
        key = rank.copy()
        for start in range(known, reach, known):
            step = min(start, reach - known)
            key *= base
            key[: max(len(key) - step, 0)] += rank[step:] + 1
        order = np.argsort(key)
        intervals = np.cumsum(arrays.run_start_mask(key[order])) - 1
        if (known := reach) >= depth:
            return order, intervals
        rank[order] = intervals


def count_pages_per_window(
    tokens: np.ndarray, pages: np.ndarray, length: int
) -> np.ndarray:
    """For each position, on how many of the ``pages`` the ``length`` tokens from there occur."""
    order, intervals = build_suffix_array(tokens, length)
    recurring = np.bincount(intervals)[intervals] > 1
    order = order[recurring]
    intervals = intervals[recurring]
    n_pages = pages.max() + 1
    visits = np.sort(intervals * n_pages + pages[order])
    support = np.ones(len(tokens), np.int64)
    support[order] = np.bincount(visits[arrays.run_start_mask(visits)] // n_pages)[
        intervals
    ]
    return support


def extract_and_hash_blocks(pages: pa.Array) -> pa.Array:
    """Each page's ``text`` and ``places``, and ``content``: a hash of all but its furniture.

    Copies of a page under several addresses are no evidence of a template, and count as one.
    """
    text, places = blocks(pages).flatten()
    texts, fields, n_blocks = _flatten_blocks(text, places)
    own = _join_blocks(
        texts, fields.zone != FURNITURE, arrays.sizes_to_offsets(n_blocks)
    )
    content = _hash_texts(own).view(np.int64)
    return pa.StructArray.from_arrays(
        [text, places, content], ["text", "places", "content"]
    )


def compress_texts(texts: pa.Array) -> pa.Array:
    """Texts in the form in which shards hold them."""
    return pa.array(
        [shard_counts.compress_bytes(text.as_py().encode()) for text in texts],
        pa.binary(),
    )


def page_sizes(pages: pa.Array) -> pa.Array:
    """Each page's ``content`` hash, and about the ``n_bytes`` that it takes in a shard's task."""
    text, places, content = extract_and_hash_blocks(pages).flatten()
    n_blocks = places.value_lengths().to_numpy().astype(np.int64)
    n_bytes = pc.binary_length(text).to_numpy() + 16 * n_blocks + 256
    return pa.StructArray.from_arrays([content, n_bytes], ["content", "n_bytes"])


def stored_pages(pages: pa.Array) -> pa.Array:
    """The :func:`hashed_blocks` of each page, with its text compressed before it leaves Python."""
    text, places, content = extract_and_hash_blocks(pages).flatten()
    fields = [compress_texts(text), places, content]
    return pa.StructArray.from_arrays(fields, ["text", "places", "content"])


def emit_window_prefixes(pages: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """The first bits of a shard's window hashes, which show that most are in no other shard."""
    if pages["n_shards"][0].as_py() == 1:
        return shard_counts.PARTIAL_COUNTS_SCHEMA.empty_table()
    n_bits = _prefix_bits(pages)
    prefixes = np.sort(_Shard(pages, rule).windows()[1] >> (64 - n_bits))
    prefixes = prefixes[arrays.run_start_mask(prefixes)]
    return shard_counts.emit_partial_counts(
        pages, prefixes, np.ones_like(prefixes), n_bits
    )


def count_windows(
    pages: pa.Table, announced: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """A shard's number of distinct pages for each window that another shard may have too."""
    if not len(announced):
        return shard_counts.PARTIAL_COUNTS_SCHEMA.empty_table()
    shard = _Shard(pages, rule)
    at, hashes = shard.windows()
    wanted = (
        shard_counts.lookup_counts(announced, hashes >> (64 - _prefix_bits(pages))) > 0
    )
    hashes, numbers = np.unique(hashes[wanted], return_inverse=True)
    visits = np.sort(numbers * len(pages) + shard.contents[at[wanted]])
    counts = np.bincount(visits[arrays.run_start_mask(visits)] // len(pages))
    return shard_counts.emit_partial_counts(pages, hashes, counts, 64)


def compute_slot_stats(
    pages: pa.Table, summed: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """A shard's part of each slot's sums, and the blocks there that the host's repeats cover."""
    shard = _Shard(pages, rule)
    places = shard.places
    starts = shard.starts
    ends = shard.ends
    support = shard.support()
    if len(summed):
        at, hashes = shard.windows()
        support[at] = np.maximum(
            support[at], shard_counts.lookup_counts(summed, hashes)
        )
    n_pages = pages["n_pages"][0].as_py() or len(pages["content"].unique())
    sitewide = max(rule.min_pages, rule.sitewide_share * n_pages)
    needed = rule.covered_share * (ends - starts)

    def per_block(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, np.column_stack([starts, ends]).ravel(), dtype=np.int64
        )[::2]

    def covered_words(min_pages: float) -> np.ndarray:
        begins = support >= min_pages
        inside = begins.copy()
        for step in range(1, rule.min_tokens):
            inside[step:] |= begins[:-step]
        return per_block(inside)

    page = arrays.segment_ids(shard.n_blocks)
    shared = covered_words(2)
    novelty = per_block(np.maximum(_NOVELTY_SCALE // support, 1)) * (
        places.zone != FURNITURE
    )
    order = np.argsort(shard.slots)
    by_slot = arrays.sizes_to_offsets(np.bincount(shard.slots))
    n_rows = shard.n_rows[page]
    sums = [
        arrays.segment_sums((values * n_rows)[order], by_slot)
        for values in (1, ends - starts, shared, novelty)
    ]
    fields = [
        np.arange(len(page), dtype=np.int32),
        places.zone,
        places.heading,
        covered_words(sitewide) >= needed,
    ]
    is_covered = ((shared >= needed) | fields[-1])[order]
    covered = pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(is_covered)[by_slot].astype(np.int32),
        pa.StructArray.from_arrays(
            [own[order[is_covered]] for own in fields], fields=_COVERED_BLOCK_TYPE
        ),
    )
    n_slots = len(shard.slot_hashes)
    host, number = (pa.repeat(pages[name][0], n_slots) for name in ("host", "shard"))
    sitewide = np.full(n_slots, float(sitewide))
    return pa.table(
        [host, shard.slot_hashes, number, sitewide, *sums, covered],
        schema=SLOT_STATS_SCHEMA,
    )


def strip_boilerplate(pages: pa.Table, slots: pa.Table) -> pa.Table:
    """Drop a shard's blocks numbered in its slots' ``repeats``, and reduce the rest to articles."""
    distinct, page_of_row = _deduplicate_pages(pages)
    texts, places, n_blocks = _load_blocks(distinct)
    sizes = pc.binary_length(texts).to_numpy()
    by_page = arrays.sizes_to_offsets(n_blocks)

    repeated = np.zeros(len(texts), bool)
    repeated[pc.list_flatten(slots["repeats"]).to_numpy()] = True
    kept = ~repeated & (places.zone != FURNITURE)
    for own in starmap(slice, pairwise(by_page)):
        kept[own] = _select_article_blocks(
            BlockLocation(*(values[own] for values in places)), sizes[own] * kept[own]
        )
    articles = pa.table(
        {
            "text": _join_blocks(texts, kept, by_page),
            "n_blocks": n_blocks.astype(np.int64),
            "n_repeated": arrays.segment_sums(repeated, by_page),
            "n_marked": arrays.segment_sums(~repeated & ~kept, by_page),
        }
    ).take(page_of_row)
    return articles.append_column("count", pages["count"]).append_column(
        "page", pages["page"]
    )


class _Shard:
    """The blocks of a shard's pages as one stream of tokens."""

    def __init__(self, pages: pa.Table, rule: BoilerplateRule) -> None:
        counts = pages["count"].to_numpy()
        pages, page_of_row = _deduplicate_pages(pages)
        self.n_rows = np.bincount(page_of_row, counts).astype(np.int64)
        texts, self.places, self.n_blocks = _load_blocks(pages)
        self.slot_hashes, self.slots = np.unique(self.places.slot, return_inverse=True)
        stream = _build_token_stream(texts, self.slots, self.n_blocks)
        self._tokens, self.starts, self.ends, self._page_sizes, self._words = stream
        distinct = np.unique(pages["content"].to_numpy(), return_inverse=True)[1]
        self.contents = distinct.repeat(self._page_sizes)
        self._length = rule.min_tokens

    def support(self) -> np.ndarray:
        """For each position, how many distinct pages of the shard have the window from there."""
        return count_pages_per_window(self._tokens, self.contents, self._length)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The positions and hashes of all windows that lie within a page."""
        page_ends = np.zeros(len(self.n_blocks), np.uint64)
        slots = arrays.mix64(self.slot_hashes.astype(np.uint64))
        tokens = np.concatenate([page_ends, _hash_texts(self._words), slots])[
            self._tokens
        ]
        sums = np.zeros_like(tokens)
        for step, salt in enumerate(arrays.generate_salts(self._length)[: len(tokens)]):
            sums[: len(tokens) - step] += tokens[step:] * salt
        last = (np.cumsum(self._page_sizes) - 1 - self._length).repeat(self._page_sizes)
        at = np.flatnonzero(np.arange(len(tokens)) <= last)
        return at, arrays.mix64(sums[at])


def _prefix_bits(pages: pa.Table) -> int:
    """Enough bits that only a few in a hundred of the host's windows share theirs by chance."""
    return min(pages["host_bytes"][0].as_py().bit_length() + 2, 64)


def _deduplicate_pages(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A shard's row for each ``key``, and which of them stands for each of the ``rows``.

    They come in the order of their keys, so every pass gives a block the same number.
    """
    _, firsts, numbers = np.unique(
        rows["key"].to_numpy(), return_index=True, return_inverse=True
    )
    return rows.select(["text", "places", "content"]).take(firsts), numbers


def _load_blocks(pages: pa.Table) -> tuple[pa.Array, BlockLocation, np.ndarray]:
    text = pa.array(
        map(shard_counts.decompressed, pages["text"].to_pylist()), pa.binary()
    )
    return _flatten_blocks(text.view(pa.string()), pages["places"].combine_chunks())


def _flatten_blocks(
    text: pa.Array, places: pa.ListArray
) -> tuple[pa.Array, BlockLocation, np.ndarray]:
    """All blocks' texts, their places with an array for each field, and the blocks per page."""
    n_blocks = places.value_lengths().to_numpy()
    texts = pc.split_pattern(text.filter(n_blocks > 0), "\n").flatten()
    return (
        texts,
        BlockLocation(*(values.to_numpy() for values in places.flatten().flatten())),
        n_blocks,
    )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:])


def _select_article_blocks(places: BlockLocation, sizes: np.ndarray) -> np.ndarray:
    """Which blocks of one page are its article; ``sizes`` is 0 for those that are gone already.

    The headline is the first of the highest headings, a marked one if there is a choice. A marked
    article counts if it holds that or a good share of the text; else it is only a teaser.
    """
    kept = sizes > 0
    is_marked = (sizes > 0) & (places.zone == ARTICLE)
    headings = np.flatnonzero(kept & (places.heading > 0))
    if not len(headings):
        return is_marked if is_marked.any() else kept
    headline = headings[(2 * places.heading - is_marked)[headings].argmin()]
    if is_marked[headline] or sizes[is_marked].sum() >= _ARTICLE_SHARE * sizes.sum():
        kept = is_marked
        kept[headline] |= places.heading[headline] == 1
    return (
        kept & _select_headline_container(headline, places, sizes * kept)
        if kept[headline]
        else kept
    )


def _select_headline_container(
    headline: int, places: BlockLocation, sizes: np.ndarray
) -> np.ndarray:
    """Which blocks lie in the smallest element that holds the headline and enough of the text.

    Unmarked comments lie outside it. It grows to take in text that goes on in the same slots.
    """
    before = np.minimum.accumulate(places.depth[headline:0:-1])[::-1]
    after = np.minimum.accumulate(places.depth[headline + 1 :])
    shared_depth = np.concatenate([before, [places.depth.max()], after])

    prose = sizes * (places.heading == 0)
    outward = np.argsort(-shared_depth)
    is_enough = prose[outward].cumsum() >= _ARTICLE_SHARE * prose.sum()
    inside = shared_depth >= shared_depth[outward[is_enough.argmax()]]
    if not prose[~inside].any():
        return inside
    goes_on = (prose > 0) & np.isin(places.slot, places.slot[inside & (prose > 0)])
    return shared_depth >= shared_depth[goes_on].min()


def _build_token_stream(
    texts: pa.Array, slots: np.ndarray, n_blocks: np.ndarray
) -> list:
    """All tokens, where each block's words start and end, the tokens per page, and the vocabulary.

    A block's words stand between two tokens for its slot, so a repeat is one of markup and text.
    Each page ends in a token of its own, which no repeat can cross. Tokens are densely numbered.
    """
    words = pc.split_pattern(texts, " ")
    n_words = words.value_lengths().to_numpy()
    numbered = words.flatten().dictionary_encode()
    spans = arrays.sizes_to_offsets(n_words + 2)
    starts = spans[:-1] + arrays.segment_ids(n_blocks) + 1
    page_sizes = np.diff(spans[arrays.sizes_to_offsets(n_blocks)]) + 1

    tokens = np.empty(page_sizes.sum(), np.int64)
    tokens[np.cumsum(page_sizes) - 1] = np.arange(len(n_blocks))
    at = np.arange(n_words.sum()) + (
        starts - arrays.sizes_to_offsets(n_words)[:-1]
    ).repeat(n_words)
    tokens[at] = len(n_blocks) + numbered.indices.to_numpy()
    tokens[starts - 1] = tokens[starts + n_words] = (
        len(n_blocks) + len(numbered.dictionary) + slots
    )
    return [tokens, starts, starts + n_words, page_sizes, numbered.dictionary]


def _join_blocks(texts: pa.Array, chosen: np.ndarray, by_page: np.ndarray) -> pa.Array:
    """Each page's chosen blocks, one per line."""
    offsets = arrays.sizes_to_offsets(chosen)[by_page].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts.filter(chosen)), "\n")
