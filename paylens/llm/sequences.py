"""Sequences of different lengths, side by side, so that numpy takes a step of all of them at once."""

from __future__ import annotations

import numpy as np


class Lockstep:
    """Puts items of many sequences in order of their step; within a step, longer sequences come first.

    Step ``t`` takes rows ``start[t]`` to ``start[t + 1]``; its first sequences are those of the
    step before, less the ones that have ended.
    """

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        steps = int(lengths.max(initial=0))
        ended = np.bincount(lengths, minlength=steps + 1)
        width = len(lengths) - np.cumsum(ended)[:steps]
        self.start = np.concatenate([[0], np.cumsum(width)]).astype(np.int64)
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        first = np.cumsum(lengths) - lengths
        step = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        self.place = self.start[step] + np.repeat(rank, lengths)
        """Where the items, sequence after sequence, stand in order of steps."""

    def steps(self) -> list[tuple[int, int]]:
        return list(zip(self.start[:-1].tolist(), self.start[1:].tolist(), strict=True))

    def by_step(self, items: np.ndarray) -> np.ndarray:
        out = np.empty_like(items)
        out[self.place] = items
        return out

    def by_sequence(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.place]
