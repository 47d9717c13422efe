"""A minimal acyclic automaton that turns the words of a list into their numbers.

Words share equal beginnings and equal endings, so the automaton is small.  Each transition carries how many words of
the list come before those that continue through it: their sum along a word's path is the word's place in the list.
The whole automaton is one flat array of integers, which workers can map into memory and share.
"""

from __future__ import annotations

import numpy as np


class WordAutomaton:
    """Reads the array that ``compile_words`` returns."""

    def __init__(self, packed: np.ndarray):
        transitions, states = int(packed[0]), int(packed[1])
        #: Transitions by state and byte, the states they lead to, and the words they pass by.
        self.keys, self.targets, self.passed = packed[2 : 2 + 3 * transitions].reshape(3, -1)
        #: Whether a word ends in a state; the last state is the first of every path.
        self.ends = packed[2 + 3 * transitions : 2 + 3 * transitions + states]

    def numbers(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each word, or -1; word i is ``lengths[i]`` bytes of ``data`` from ``starts[i]``."""
        out = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return out
        word = np.arange(len(starts))
        state, passed = np.full(len(starts), len(self.ends) - 1), np.zeros(len(starts), np.int64)
        step = 0
        while len(word):
            over = lengths[word] == step
            known = over & (self.ends[state] == 1)
            out[word[known]] = passed[known]
            word, state, passed = word[~over], state[~over], passed[~over]
            key = (state << 8) | data[starts[word] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[at] == key
            word, state, passed = word[on], self.targets[at[on]], passed[on] + self.passed[at[on]]
            step += 1
        return out


def compile_words(words: list[bytes]) -> np.ndarray:
    """The automaton of distinct words in ascending order, built word by word (Daciuk et al., 2000)."""
    known: dict[tuple, int] = {}  # a finished state's number, by what can follow it
    behind: list[int] = []  # words that can be finished from a state
    path: list[list] = [[0, []]]  # unfinished states of the last word: whether a word ends there, and what follows
    last = b""

    def finish(depth: int) -> None:
        while len(path) > depth + 1:
            ends, following = path.pop()
            state = known.setdefault((ends, tuple(following)), len(known))
            if state == len(behind):
                behind.append(ends + sum(behind[target] for _, target in following))
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        finish(shared)
        path.extend([0, []] for _ in word[shared:])
        path[-1][0] = 1
        last = word
    finish(0)
    ends = [state[0] for state in known] + [path[0][0]]
    transitions = []
    for state, (end, following) in enumerate([*known, path[0]]):
        passed = end
        for byte, target in following:
            transitions.append((state << 8 | byte, target, passed))
            passed += behind[target]
    columns = np.array(transitions, np.int64).reshape(-1, 3).T
    return np.concatenate(([len(transitions), len(ends)], columns.reshape(-1), ends)).astype(np.int64)
