"""The Burrows-Wheeler transform and common prefixes of many short strings, from their sorted suffixes."""

from __future__ import annotations

import numpy as np

from cellar.llm.arrays import ranges

END = 0  # sorts before every byte; UTF-8 has no byte 255, so all can be stored plus one
_FIRST_SYMBOLS = 5  # sorted at once, as one number


def collection_index(strings: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index the strings ``strings[start : start + length]`` (UTF-8, fewer than 255 bytes each).

    Returns ``transform`` and ``common``: for all suffixes of all strings in
    sorted order, the symbol before the suffix and the length of the prefix it
    shares with the one before it.  Equal suffixes stand in the order of their
    strings.
    """
    sizes = lengths.astype(np.int64) + 1
    ends = np.cumsum(sizes)
    symbols = np.full(int(ends[-1]) + 1, END, dtype=np.uint8)  # the first stands before the first string
    inside = np.ones(len(symbols), dtype=bool)
    inside[0] = inside[ends] = False
    symbols[inside] = strings[ranges(starts, lengths)] + np.uint8(1)
    left = np.repeat(ends, sizes) - np.arange(1, len(symbols))  # from each place to the end of its string
    order = _sorted_suffixes(symbols[1:], left)
    return symbols[order], _common_prefixes(symbols[1:], order, left[order])


def _sorted_suffixes(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Where suffixes begin, in sorted order.

    Each round doubles the prefix they are sorted by: once all are ranked by
    ``known`` symbols, suffixes of one rank are told apart by the ranks of those
    that begin so much later.  A rank is the slot of its first suffix, so only
    suffixes that still equal another are sorted again.
    """
    prefix, symbol, ends = np.zeros(len(symbols) + 1, dtype=np.uint64), symbols.astype(np.uint64), np.flatnonzero(left == 0)
    for n in range(_FIRST_SYMBOLS):
        prefix[:-1] = symbol << np.uint64(8 * n) | prefix[1:]
        prefix[ends] = 0
    known, width = _FIRST_SYMBOLS, len(symbols).bit_length()
    order, new = _in_order(prefix[:-1], 8 * known)
    rank = np.empty(len(order), dtype=np.uint64)
    slots, own = np.arange(len(order)), order
    while len(own):
        rank[own] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = np.flatnonzero(~(new & np.append(new[1:], True)) & (left[own] >= known))
        slots, own = slots[tied], own[tied]
        if len(own):
            sooner, new = _in_order(rank[own] << np.uint64(width) | rank[own + known], 2 * width)
            order[slots] = own = own[sooner]
        known *= 2
    return order


def _in_order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of ``keys`` of so many ``bits``, and which of them differ from the one before."""
    width = len(keys).bit_length()
    if bits + width <= 64:  # a key and its place in one number are sorted far faster
        keys = keys << np.uint64(width) | np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        order, keys = (keys & np.uint64((1 << width) - 1)).astype(np.int64), keys >> np.uint64(width)
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.append(True, keys[1:] != keys[:-1])


def _common_prefixes(symbols: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it; ``left`` has their lengths."""
    lanes = np.ndarray((len(symbols),), dtype="<u8", buffer=np.append(symbols, np.zeros(7, np.uint8)), strides=(1,))
    most = np.minimum(left, np.append(0, left[:-1]))
    common = np.zeros(len(order), dtype=np.int64)
    going = np.flatnonzero(most)
    before, after, done = order[going - 1], order[going], 0
    while len(going):
        differ = lanes[before + done] ^ lanes[after + done]
        common[going] = done + (np.bitwise_count(~differ & (differ - np.uint64(1))) >> 3)  # equal low bytes
        done += 8
        on = np.flatnonzero(differ == 0)
        on = on[most[going[on]] > done]
        going, before, after = going[on], before[on], after[on]
    return np.minimum(common, most).astype(np.uint8)


def suffix_places(transform: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each string's suffixes stand: row ``k`` holds those of length ``k`` (-1: longer than the string)."""
    count = len(lengths)
    order = np.argsort(transform, kind="stable")
    order = order[np.searchsorted(transform[order], END, side="right") :]
    follow = np.full(len(transform), -1, dtype=np.int64)
    follow[order] = count + np.arange(len(order))
    places = np.full((int(lengths.max()) + 1, count), -1, dtype=np.int64)
    places[0] = np.arange(count)
    for k in range(1, len(places)):
        going = np.flatnonzero(lengths >= k)
        places[k, going] = follow[places[k - 1, going]]
    return places
