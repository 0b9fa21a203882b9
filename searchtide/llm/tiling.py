"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from searchtide.llm.batches import sizes_to_offsets, ranges
from searchtide.llm.hashing import karp_rabin
from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The item and the text use different sentinels, so a match never extends across one.
_NO_ITEM_WINDOW = 0
_NO_TEXT_WINDOW = 1
_FIRST_NAME = 2


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length ``min_match``.

    Tiles never overlap on either side. Ties are broken by position in the item, then by position
    in the text. Each scan finds matches of at least the search length by hashing windows of that
    length, and the search length is halved between scans. Tokens are compared only when a match is
    about to be marked.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    remaining = min(len(item), len(text))
    tiles, search_length = [], 2 * remaining
    while search_length > min_match and remaining >= min_match:
        search_length = max(min(search_length // 2, remaining), min_match)
        heap = _scan(item, text, item_unmarked, text_unmarked, search_length)
        heapq.heapify(heap)
        while heap and remaining >= search_length:
            neg_length, i, j = heapq.heappop(heap)
            item_span = slice(i, i - neg_length)
            text_span = slice(j, j - neg_length)
            is_match = (
                item_unmarked[item_span]
                & text_unmarked[text_span]
                & (item[item_span] == text[text_span])
            )
            if is_match.all():
                item_unmarked[item_span] = text_unmarked[text_span] = False
                tiles.append(Tile(i, j, -neg_length))
                remaining += neg_length
            elif is_match.sum() >= search_length:
                edges = np.flatnonzero(
                    np.diff(is_match, prepend=False, append=False)
                ).tolist()
                for start, end in zip(edges[::2], edges[1::2]):
                    if end - start >= search_length:
                        heapq.heappush(heap, (start - end, i + start, j + start))
    return tiles


def _scan(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> list[tuple[int, int, int]]:
    """Return ``(-length, item start, text start)`` for each maximal run of matching windows.

    Windows match if both are unmarked and their hashes are equal. Only the endpoints of a run are
    located, so the cost does not depend on its length.
    """
    item_hashes, item_ids = np.unique(
        karp_rabin(item, search_length), return_inverse=True
    )
    text_hashes = karp_rabin(text, search_length)
    text_ids = np.searchsorted(item_hashes, text_hashes) % len(item_hashes)
    is_usable = _unmarked_window_mask(text_unmarked, search_length) & (
        item_hashes[text_ids] == text_hashes
    )
    if not is_usable.any():
        return []
    item_ids = _mask_window_ids(
        item_ids, _unmarked_window_mask(item_unmarked, search_length), _NO_ITEM_WINDOW
    )
    text_ids = _mask_window_ids(text_ids, is_usable, _NO_TEXT_WINDOW)
    (i, j), (last, _) = _find_match_boundaries(
        item_ids, text_ids, -1
    ), _find_match_boundaries(item_ids, text_ids, 1)
    return list(
        zip((i - last - search_length).tolist(), (i - 1).tolist(), (j - 1).tolist())
    )


def _unmarked_window_mask(unmarked: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = sizes_to_offsets(unmarked)
    return prefix_sums[width:] - prefix_sums[:-width] == width


def _mask_window_ids(
    window_ids: np.ndarray, is_usable: np.ndarray, sentinel: int
) -> np.ndarray:
    """Offset the ids of usable windows, mask the rest with ``sentinel``, and pad both ends with it."""
    return np.concatenate(
        [
            [sentinel],
            np.where(is_usable, window_ids + _FIRST_NAME, sentinel),
            [sentinel],
        ]
    )


def _find_match_boundaries(
    item_ids: np.ndarray, text_ids: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of equal windows whose neighbours in ``direction`` differ.

    Pairs are ordered by diagonal, then position. With the text's windows sorted by id and neighbour
    id, an item window's matches are the two ranges with its id on either side of the range that
    also has the same neighbour.
    """
    n_ids = len(item_ids) + _FIRST_NAME
    i = np.flatnonzero(item_ids >= _FIRST_NAME)
    j = np.flatnonzero(text_ids >= _FIRST_NAME)
    keys = text_ids[j] * n_ids + text_ids[j + direction]
    order = np.argsort(keys)
    min_key = item_ids[i] * n_ids
    same_neighbour_key = item_ids[i] * n_ids + item_ids[i + direction]
    edges = np.searchsorted(
        keys[order],
        [min_key, same_neighbour_key, same_neighbour_key + 1, min_key + n_ids],
    )
    starts = edges[::2].ravel()
    sizes = (edges[1::2] - edges[::2]).ravel()
    i = np.repeat(np.tile(i, 2), sizes)
    j = j[order[ranges(starts, sizes)]]
    diagonal_order = np.lexsort((i, j - i))
    return i[diagonal_order], j[diagonal_order]
