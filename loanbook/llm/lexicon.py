"""A minimal acyclic transducer from frequent words to their token ids.

Words that end alike share states. Every edge carries how many words sort before those behind it, so the sum
along a word's path is its number, and the number finds its ids. All of it is one array of 32-bit integers,
which tasks map into memory instead of loading.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HEADER = 3


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """Build the automaton of distinct ``words`` with their ``ids``; any order, none empty."""
    order = sorted(range(len(words)), key=words.__getitem__)
    register: dict[tuple, int] = {}
    states: list[tuple[int, tuple]] = []  # words reachable, (final, (byte, state), ...)

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        """The one state with this future."""
        key = (final, *edges)
        if key not in register:
            register[key] = len(states)
            states.append((final + sum(states[to][0] for _, to in edges), key))
        return register[key]

    path: list[list] = [[False, []]]  # open states along the latest word: final, edges
    last = b""
    for row in order:
        word = words[row]
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > shared + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, edges)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        final, edges = path.pop()
        path[-1][1].append((last[len(path) - 1], settle(final, edges)))
    root = settle(*path[0])

    keys, targets, skips = [], [], []
    for state, (_, (final, *edges)) in enumerate(states):
        before = int(final)
        for byte, to in edges:
            keys.append(state * 256 + byte)
            targets.append(to)
            skips.append(before)
            before += states[to][0]
    finals = [int(key[0]) for _, key in states]
    starts = np.cumsum([0, *(len(ids[row]) for row in order)])
    parts = [[len(keys), len(states), root], keys, targets, skips, finals, [len(words)], starts]
    return np.concatenate([np.asarray(p, np.int32) for p in (*parts, [i for row in order for i in ids[row]])])


class Lexicon:
    """Reader of a compiled automaton; ``packed`` may be a memory map."""

    def __init__(self, packed: np.ndarray):
        edges, states, self.root = (int(x) for x in packed[:HEADER])
        at = HEADER
        self.keys, self.targets, self.skips = (packed[at + i * edges : at + (i + 1) * edges] for i in range(3))
        at += 3 * edges
        self.finals = packed[at : at + states]
        at += states
        words = int(packed[at])
        self.starts = packed[at + 1 : at + 2 + words]
        self.ids = packed[at + 2 + words :]

    def find(self, words: pa.Array) -> np.ndarray:
        """Number of each word, -1 for words outside the lexicon. All words walk side by side, byte by byte."""
        found = np.full(len(words), -1, np.int64)
        if not len(words) or not len(self.keys):
            return found
        raw = words.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        text = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
        rows, at, ends = np.arange(len(raw)), offsets[:-1], offsets[1:]
        state, number = np.full(len(raw), self.root), np.zeros(len(raw), np.int64)
        while len(rows):
            ended = at == ends
            final = ended & (self.finals[state] == 1)
            found[rows[final]] = number[final]
            rows, at, ends, state, number = (x[~ended] for x in (rows, at, ends, state, number))
            key = state * 256 + text[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            edge = edge[known]
            rows, at, ends, number = rows[known], at[known] + 1, ends[known], number[known] + self.skips[edge]
            state = self.targets[edge].astype(np.int64)
        return found
