"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words that share a beginning share its states, and equal endings are merged
too. Every transition carries the number of words that sort before those it
leads to, so the sum along a word's path is its rank, which locates its ids.
"""

from __future__ import annotations

import mmap
from itertools import accumulate

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file for words and their ids."""
    words = sorted(entries)
    states: dict[tuple, int] = {}  # a finished state's content -> its number
    sizes: list[int] = []  # words that each state leads to
    path: list[list] = [[False, []]]  # open states along the last word: [final, [(byte, target)]]

    def close(down_to: int) -> None:
        while len(path) > down_to + 1:
            final, edges = path.pop()
            content = (final, tuple(edges))
            if content not in states:
                states[content] = len(states)
                sizes.append(final + sum(sizes[target] for _, target in edges))
            path[-1][1][-1] = (path[-1][1][-1][0], states[content])

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    root = (path[0][0], tuple(path[0][1]))
    rows = [*states, root]
    keys, targets, skipped = [], [], []
    for state, (final, edges) in enumerate(rows):
        before = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            skipped.append(before)
            before += sizes[target]
    ids = [entries[word] for word in words]
    ends = [0, *accumulate(map(len, ids))]
    parts = [int(final) for final, _ in rows], keys, targets, skipped, ends, [i for own in ids for i in own]
    return np.array([*map(len, parts), *(number for part in parts for number in part)], np.uint32).tobytes()


class Lexicon:
    """Looks words up in a compiled file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            data = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint32)
        cuts = np.cumsum([6, *data[:6]])
        self._final, self._keys, self._targets, self._skipped, self._ends, self._ids = (
            data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)
        )

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers, or None. All words
        take a step at a time together, until they end or leave the lexicon."""
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(word) for word in words])
        at = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        state = np.full(len(words), len(self._final) - 1, np.uint32)
        rank = np.zeros(len(words), np.int64)
        going = np.flatnonzero(at < ends)
        known = np.ones(len(words), bool)
        while len(going):
            wanted = state[going] << 8 | text[at[going]]
            edge = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
            fits = self._keys[edge] == wanted
            known[going[~fits]] = False
            going, edge = going[fits], edge[fits]
            state[going] = self._targets[edge]
            rank[going] += self._skipped[edge]
            at[going] += 1
            going = going[at[going] < ends[going]]
        known &= self._final[state] == 1
        out: list[bytes | None] = [None] * len(words)
        for i, r in zip(np.flatnonzero(known).tolist(), rank[known].tolist(), strict=True):
            out[i] = self._ids[self._ends[r] : self._ends[r + 1]].tobytes()
        return out
