"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie with failure links. Where a word leaves the trie, its
state's link leads to the state of the remaining letters, and a precomputed
number says how many tokens have been completed on the way. So words are counted
without building their pieces and without reading a letter twice. All different
words of a block of texts walk through the automaton together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.vocabularies import read_ranks
from pitchside.llm.wordhash import word_blocks


FEW_WORDS = 16  # as many are faster one by one than together


class LongestMatch:
    """The automaton; state 0 is the trie's root, and -1 stands for letters that no token covers."""

    def __init__(self, tokens: list[bytes]):
        steps: list[dict[int, int]] = [{}]
        complete = [False]
        for token in tokens:
            state = 0
            for letter in token:
                if letter not in steps[state]:
                    steps[state][letter] = len(steps)
                    steps.append({})
                    complete.append(False)
                state = steps[state][letter]
            complete[state] = state > 0
        link, popped = [-1] * len(steps), [0] * len(steps)
        level = [0]
        while level:
            below = []
            for parent in level:
                for letter, state in steps[parent].items():
                    below.append(state)
                    if complete[state]:
                        link[state], popped[state] = 0, 1
                        continue
                    to, count = link[parent], popped[parent]
                    while to >= 0 and letter not in steps[to]:
                        to, count = link[to], count + popped[to]
                    if to >= 0:
                        link[state], popped[state] = steps[to][letter], count
            level = below
        edges = sorted((s << 8 | letter, to) for s, own in enumerate(steps) for letter, to in own.items())
        self.keys, self.targets = (np.array(x, np.int64) for x in zip(*edges)) if edges else (np.full(1, -1), np.zeros(1, np.int64))
        self.links, self.pops = link, popped
        self.link, self.popped = np.array(link), np.array(popped)
        self.steps = dict(zip(self.keys.tolist(), self.targets.tolist()))
        self.start = steps[0].get(ord(" "), 0)  # words are counted with the space before them

    def _step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        wanted = states << 8 | letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.targets[at], -1)

    def _walk_on(self, state: int, letters: bytes) -> tuple[int, int]:
        """The state after more letters of one word, and the tokens completed on the way."""
        steps, link, popped, count = self.steps, self.links, self.pops, 0
        for letter in letters:
            to = steps.get(state << 8 | letter)
            while to is None:
                count += popped[state]
                state = link[state]
                if state < 0:
                    return state, count
                to = steps.get(state << 8 | letter)
            state = to
        return state, count

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word, a span of ``data``; a word that the vocabulary can't cover is one token."""
        states, counts = np.full(len(starts), self.start), np.zeros(len(starts), np.int64)
        order = np.argsort(starts - ends, kind="stable")  # longest first
        lengths = (ends - starts)[order]
        for place in range(int(lengths[0]) if len(lengths) else 0):
            walking = order[: np.searchsorted(-lengths, -place)]
            if len(walking) <= FEW_WORDS:
                for word in walking[states[walking] >= 0].tolist():
                    states[word], more = self._walk_on(int(states[word]), data[starts[word] + place : ends[word]].tobytes())
                    counts[word] += more
                break
            letters = data[starts[walking] + place].astype(np.int64)
            live = states[walking] >= 0
            walking, letters = walking[live], letters[live]
            while len(walking):
                to = self._step(states[walking], letters)
                moved = to >= 0
                states[walking[moved]] = to[moved]
                walking, letters = walking[~moved], letters[~moved]
                counts[walking] += self.popped[states[walking]]
                states[walking] = self.link[states[walking]]
                known = states[walking] >= 0
                walking, letters = walking[known], letters[known]
        left = np.flatnonzero(states > 0)
        while len(left):
            counts[left] += self.popped[states[left]]
            states[left] = self.link[states[left]]
            left = left[states[left] > 0]
        return np.where(states < 0, 1, counts)


def count_column(texts: pa.Array, automaton: LongestMatch) -> tuple[list[int], list[int]]:
    """Words and tokens of each text."""
    words, tokens = [], []
    for block in word_blocks(texts, lower=False):
        _, first, at = np.unique(block.hashes, return_index=True, return_inverse=True)
        each = automaton.count(block.data, block.starts[first], block.ends[first])[at]
        words += np.diff(block.word_starts).tolist()
        tokens += np.diff(np.concatenate(([0], np.cumsum(each)))[block.word_starts]).tolist()
    return words, tokens


_COUNTS = T.StructType().add("n_words", "long").add("n_tokens", "long")


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``row`` (a struct of the input's columns, whatever their names), ``n_words`` and ``n_tokens``.

    Words are split at ASCII white space; each is matched with one space before
    it, always taking the longest token. Null and empty texts have none.
    ``ranks_path`` is a ``.tiktoken`` file that the driver can read.
    """
    held = documents.sparkSession.sparkContext.broadcast(LongestMatch(list(read_ranks(ranks_path))))

    @F.arrow_udf(_COUNTS)
    def counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in count_column(texts, held.value)], _COUNTS.names)

    return documents.select(F.struct("*").alias("row")).withColumn("c", counts("row.text")).select("row", "c.*")
