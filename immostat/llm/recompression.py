"""Recompression: names for the parts of a word sequence that agree wherever the words do.

Each round gives one name to every run of equal symbols, then to every pair of a
left and a right symbol. Which kind a symbol is follows from its name, so equal
passages are cut in the same way, except close to their ends.
"""

from __future__ import annotations

import numpy as np

from immostat.llm.hashing import Hashes, mixed

ROUNDS = 3


class Symbols:
    """Consecutive symbols, and the words ``[first, last)`` that settle where each begins and ends.

    ``first`` is -1 and ``last`` is huge where an end of the text had a say.
    """

    NEVER = np.int64(2**40)

    def __init__(self, names: np.ndarray, opens: np.ndarray):
        place = np.arange(len(names), dtype=np.int64)
        self.names, self.first, self.last = names, place, place + 1
        self.opens = opens  # the symbol is the first of its text

    def merge(self, joined: np.ndarray) -> None:
        """Makes one symbol of each chain of symbols that are ``joined`` to the one before."""
        heads = np.flatnonzero(~joined)
        tails = np.append(heads[1:], len(joined)) - 1
        size = (tails - heads + 1).astype(np.uint64)
        pair = mixed(self.names[heads] * np.uint64(3) + size) + self.names[tails]
        first, last = np.roll(self.first, 1)[heads], np.roll(self.last, -1)[tails]
        closes = np.roll(self.opens, -1)
        self.first = np.where(self.opens[heads], -1, first)
        self.last = np.where(closes[tails], self.NEVER, last)
        self.names = np.where(size == 1, self.names[heads], mixed(pair))
        self.opens = self.opens[heads]

    def round(self) -> None:
        same = np.append(False, self.names[1:] == self.names[:-1]) & ~self.opens
        self.merge(same)
        right = (mixed(self.names) & np.uint64(1)).astype(bool)
        self.merge(np.append(False, ~right[:-1] & right[1:]) & ~self.opens)


def window_anchors(names: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``size`` words: its first word, a key, and the number of its anchor.

    The anchor is a symbol, of the highest round there is, that the words of the
    window settle by themselves; the key is a hash of those words, and of several
    such symbols the one with the smallest key counts. Equal windows therefore have
    equal keys. Neighbouring windows mostly share an anchor, so far fewer keys than
    windows have to be compared. Windows without such a symbol, as in long
    repetitions of one word, are their own anchor.
    ``texts`` tells where each text's words start, and where the last text's end.
    """
    n = len(names)
    lengths = np.diff(texts)
    starts = np.arange(n, dtype=np.int64)
    starts = starts[starts + size <= np.repeat(texts[1:], lengths)]
    hashes = Hashes(names)
    keys, anchors = hashes.of(starts, starts + size), starts.copy()
    if not len(starts):
        return starts, keys, anchors
    opens = np.zeros(n, bool)
    opens[texts[:-1][lengths > 0]] = True
    symbols = Symbols(names, opens)
    for number in range(1, ROUNDS + 1):
        symbols.round()
        settled = np.flatnonzero((symbols.first >= 0) & (symbols.last - symbols.first <= size))
        if not len(settled):
            break
        first, last = symbols.first[settled], symbols.last[settled]
        since = np.cumsum(np.bincount(first + 1, minlength=n + 2))[starts]
        until = np.cumsum(np.bincount(last, minlength=n + 1))[starts + size]
        inside = until > since
        values = hashes.of(first, last)
        chosen = least_between(values, since[inside], until[inside])
        keys[inside] = values[chosen]
        anchors[inside] = chosen + number * n
    return starts, keys, anchors


def least_between(values: np.ndarray, since: np.ndarray, until: np.ndarray) -> np.ndarray:
    """Where the smallest of ``values[since:until]`` stands, for many non-empty ranges at once."""
    best = np.arange(len(values))
    power = np.frexp((until - since).astype(float))[1] - 1
    found = np.empty(len(since), np.int64)
    for k in range(int(power.max(initial=-1)) + 1):
        own = power == k
        a, b = best[since[own]], best[until[own] - 2**k]
        found[own] = np.where(values[b] < values[a], b, a)
        a, b = best[: -(2**k)], best[2**k :]
        best = np.where(values[b] < values[a], b, a)
    return found
