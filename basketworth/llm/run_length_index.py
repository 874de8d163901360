"""A run-length compressed Burrows-Wheeler transform with sampled run ends.

In the transform of a text that repeats itself, equal characters stand in long
runs.  At the first place of each run the index keeps three numbers: the text
position there, the position of the suffix sorted just before it, and how many
characters the two share.  For any other position the answer follows from the
nearest sample at or before it, because both suffixes move on together and
share one character less with each step.  So the matching statistics of the
whole text stream out of the samples alone, and space grows with the number of
runs, not with the text.
"""

from __future__ import annotations

import numpy as np

#: Bits for a character (0 lies behind the text), and how many fit into 64 bits.
BITS, PACKED = 9, 7


def _packs(text: np.ndarray) -> np.ndarray:
    """The next seven characters from each position, as a number that sorts like them."""
    padded = np.zeros(len(text) + PACKED, np.uint64)
    padded[:len(text)] = text.astype(np.uint64) + np.uint64(1)
    packs = np.zeros(len(text), np.uint64)
    for k in range(PACKED):
        packs = (packs << np.uint64(BITS)) | padded[k:k + len(text)]
    return packs


def suffix_order(packs: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the length that is compared."""
    n, length = len(packs), PACKED
    order = np.argsort(packs)
    sorted_keys = packs[order]
    rank = np.empty(n, np.int64)
    while True:
        new = np.empty(n, np.int64)
        new[0], new[1:] = 0, sorted_keys[1:] != sorted_keys[:-1]
        np.cumsum(new, out=new)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        # Only places that still tie are sorted again; they keep to the span that their group holds.
        after = np.zeros(n, np.int64)
        after[:max(0, n - length)] = rank[length:] + 1
        keys = rank * (n + 1) + after
        tied = np.zeros(n, bool)
        same = new[1:] == new[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        own = order[places]
        order[places] = own[np.argsort(keys[own])]
        sorted_keys = keys[order]
        length *= 2


class RunLengthIndex:
    """Index of ``text`` (int16): bytes plus 1, with a 0 behind each string."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        packs = _packs(text)
        order = suffix_order(packs)
        before = text[order - 1]  # the transform
        before[order == 0] = -1  # nothing stands before the text, so a run of its own
        heads = np.ones(len(order), bool)
        heads[1:] = before[1:] != before[:-1]
        heads = np.flatnonzero(heads)
        self.runs = len(heads)
        place, earlier = order[heads], order[heads - 1]
        shared = self._shared(packs, place, earlier)
        if len(order):
            shared[0] = 0  # nothing sorts before the first suffix
        by_text = np.argsort(place)
        self.place, self.earlier, self.shared = place[by_text], earlier[by_text], shared[by_text]

    @staticmethod
    def _shared(packs: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many characters the suffixes at ``a`` and ``b`` share."""
        n, shared, left = len(packs), np.zeros(len(a), np.int64), np.arange(len(a))
        while len(left):
            x, y = a[left] + shared[left], b[left] + shared[left]
            inside = (x < n) & (y < n)
            left, x, y = left[inside], x[inside], y[inside]
            differ = packs[x] ^ packs[y]
            for k in range(1, PACKED + 1):
                shared[left] += (differ >> np.uint64(BITS * (PACKED - k))) == 0
            left = left[(differ == 0) & (a[left] != b[left])]
        return np.minimum(shared, n - np.maximum(a, b))

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For each position: another place whose text goes on alike, and for how many characters.

        It is the neighbour that sorts just before, so all places that share a
        string of some length form one chain of such matches.
        """
        steps = np.diff(np.append(self.place, self.size))
        on = np.arange(self.size) - np.repeat(self.place, steps) if self.size else np.zeros(0, np.int64)
        source = np.repeat(self.earlier, steps) + on
        return source, np.maximum(np.repeat(self.shared, steps) - on, 0)


def repeated_windows(strings: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each string, where windows of ``width`` bytes start that an earlier window equals.

    Earlier means in a string before it, or further to the front of the same string.
    """
    if not strings:
        return []
    lengths = np.array([len(s) for s in strings])
    text = np.zeros(int(lengths.sum()) + len(strings), np.int16)
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    body = np.ones(len(text), bool)
    body[ends] = False
    text[body] = np.concatenate(strings).astype(np.int16) + 1
    source, shared = RunLengthIndex(text).matching_statistics()
    here = np.arange(len(text))
    room = np.repeat(ends, lengths + 1) - here
    linked = (shared >= width) & (room >= width)
    # Follow the matches to the end of their chain, which names the window's text.
    chain = np.where(linked, source, here)
    while True:
        further = chain[chain]
        if np.array_equal(further, chain):
            break
        chain = further
    first = here.copy()
    first[chain[::-1]] = here[::-1]  # the smallest position is written last
    repeated = (room >= width) & (first[chain] != here)
    return [np.flatnonzero(repeated[b:e]) for b, e in zip(begins, ends, strict=True)]
