"""Byte-pair merges of many words at once, in rounds over one flat array of symbols."""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max


class PairMerges:
    """Merge rules over ids below ``size``.

    ``pairs`` maps (left id, right id) to (rank, merged id); the lowest rank goes first.
    """

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]], size: int):
        self.size = size
        rows = np.array(sorted((a * self.size + b, rank, merged) for (a, b), (rank, merged) in pairs.items()), np.int64)
        self.keys, self.rank, self.merged = rows[:, 0].copy(), rows[:, 1].astype(np.int32), rows[:, 2].astype(np.int32)
        # A new symbol can call for a merge that ranks before the one that made it.
        soonest = np.full(size, NONE)
        for part in (self.keys // self.size, self.keys % self.size):
            np.minimum.at(soonest, part, self.rank)
        self.steady = soonest[self.merged] > self.rank

    def pairs_at(self, at: np.ndarray, ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The rule for the symbols at ``at`` and after it, or -1."""
        keys = ids[at].astype(np.int64) * self.size + ids[at + 1]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (owner[at] == owner[at + 1]), found, -1)

    def merge(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word's best pair, again and again, until no word has one.

        ``owner`` numbers each symbol's word, in order. Of equal pairs the
        leftmost goes first. All places of a word's best pair merge at once if
        the new symbol can't start a better merge itself; otherwise only the
        leftmost does, so the order stays that of one merge at a time.
        """
        done_ids, done_owner = [ids[:0]], [owner[:0]]
        pair = np.append(self.pairs_at(np.arange(max(0, len(ids) - 1)), ids, owner), -1)[: len(ids)]
        while len(ids):
            rank = np.where(pair >= 0, self.rank[pair], NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            finished = best == NONE
            done_ids.append(ids[finished])
            done_owner.append(owner[finished])

            at = np.flatnonzero((rank == best) & ~finished)
            if not len(at):
                break
            order = np.arange(len(at))
            first = np.append(True, owner[at[1:]] != owner[at[:-1]])
            run = np.append(True, np.diff(at) != 1) | first
            even = (order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0
            at = at[first | (even & self.steady[pair[at]])]
            ids[at] = self.merged[pair[at]]
            keep = ~finished
            keep[at + 1] = False
            ids, owner, pair = ids[keep], owner[keep], pair[keep]
            new = np.cumsum(keep)[at] - 1
            pair[new] = -1
            changed = np.concatenate([new, new[new > 0] - 1])
            changed = changed[changed < len(ids) - 1]
            pair[changed] = self.pairs_at(changed, ids, owner)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]
