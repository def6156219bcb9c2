"""Lossless coding of token ids by an adaptive, context-mixing range coder.

Three predictions are made for every id: how often each id came so far, which
id last followed the one before, and which last followed the two before. Their
weighted sum is one distribution, by which the id is coded. The weights are
learned, apart for each degree of trust in the two guesses: each prediction
gains by its share of the chance that the right id was given.

The ids of a block are cut into lanes of equal length that advance together,
step by step, and share one model that starts afresh with every block.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
_CONTEXTS = 1 << 18
_WORD = np.int32
_HALF, _LOW = np.uint64(32), np.uint64((1 << 32) - 1)
_WHOLE = np.iinfo(np.uint64).max
_POINTS = 1 << 14  # evenly spread over all counts of ids; between most of them lies a single id
_MOST = 1 << 24  # counts of ids are halved beyond this sum, so that every id keeps a part of the narrowest interval


class _Model:
    """The mixed predictions, learned from the ids coded so far."""

    def __init__(self, vocabulary: int, lanes: int):
        self.often = np.ones(vocabulary, np.int64)
        self.fresh: list[np.ndarray] = []  # ids that `often` doesn't count yet
        self.kinds: list[np.ndarray] = []  # and what `gains` doesn't hold yet
        self.won: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
        self.guess = [np.zeros(vocabulary, _WORD), np.zeros(_CONTEXTS, _WORD)]  # 4 * guess + how far it is trusted
        self.gains = np.full((16, 3), 16, np.int64)
        self.last, self.before, self.step = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64), 0

    def predict(self, size: np.ndarray) -> None:
        """Share out intervals of these sizes: a unit per count of an id, and an extra part for each guess."""
        if self.step % 8 == 0:
            if self.fresh:
                self.often += 16 * np.bincount(np.concatenate(self.fresh), minlength=len(self.often))
                self._learn_gains()
                self.fresh = []
            while self.often.sum() > max(_MOST, 2 * len(self.often)):
                self.often = (self.often + 1) >> 1
            self.edges = np.concatenate([[0], np.cumsum(self.often)]).astype(np.uint64)
            self.near = None
            weights = 3968 * self.gains // self.gains.sum(1, keepdims=True)
            weights[:, 0] = 4096 - weights[:, 1] - weights[:, 2]
            self.weights = weights.T.astype(np.uint64)
        self.place = [self.last, (self.last * 0x9E3779B1 ^ self.before * 0x85EBCA6B) >> 7 & (_CONTEXTS - 1)]
        self.known = one, two = [guess[place] for guess, place in zip(self.guess, self.place)]
        self.one, self.two, self.trust = one >> 2, two >> 2, (one & 3, two & 3)
        self.kind = (self.trust[1] * 4 + self.trust[0]).astype(np.int64)
        part, (common, first, second) = size >> np.uint64(12), self.weights
        self.unit = part * common[self.kind] // self.edges[-1]
        self.extra = part * first[self.kind], part * second[self.kind]

    def _learn_gains(self) -> None:
        first, second = (np.bincount(*map(np.concatenate, zip(*won)), 16).astype(np.int64) for won in self.won)
        rest = 15 * np.bincount(np.concatenate(self.kinds), minlength=16) - first - second
        self.gains += np.stack([rest, first, second], axis=1)
        self.kinds, self.won = [], [[], []]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, size) of the part of each id; learns that these ids came."""
        left = self.edges[ids]
        start, size = self.unit * left, self.unit * (self.edges[ids + 1] - left)
        came = ids.astype(_WORD)
        right = [np.flatnonzero(guess == came) for guess in (self.one, self.two)]
        for guess, extra, hit in zip((self.one, self.two), self.extra, right):
            start += extra * (guess < came)
            size[hit] += extra[hit]
        self.kinds.append(self.kind)
        for extra, hit, won in zip(self.extra, right, self.won):  # a wrong guess gains nothing
            won.append((self.kind[hit], extra[hit] // ((size[hit] >> np.uint64(4)) + np.uint64(1))))
        newest = came << 2
        for guess, place, had, trust, hit in zip(self.guess, self.place, self.known, self.trust, right):
            kept = newest + 1
            kept += (had - 1 - kept) * (trust > 1)
            kept[hit] = np.minimum(had[hit] + 1, newest[hit] + 3)
            guess[place] = kept  # of lanes in one context, the last counts
        self.fresh.append(ids)
        self.before, self.last, self.step = self.last, ids, self.step + 1
        return start, size

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id in whose part each point lies."""
        # Take the extra parts out. A guess's own lies at the end of its units, that of the first guess before that of the second.
        first, second = self.extra
        after = self.one <= self.two
        out = np.zeros(len(point), np.uint64)
        for guess, own, before in ((self.one, first, second * ~after), (self.two, second, first * after)):
            last = self.unit * self.edges[guess + 1] + before - np.uint64(1)
            out += np.minimum(point - last, own) * (point > last)
        point = point - out
        return self._holder(point // self.unit)

    def _holder(self, count: np.ndarray) -> np.ndarray:
        """The id that each place among all counts belongs to."""
        if self.near is None:
            self.width = np.uint64(max(0, int(self.edges[-1]).bit_length() - _POINTS.bit_length() + 1))
            points = np.arange((int(self.edges[-1]) >> int(self.width)) + 2, dtype=np.uint64) << self.width
            self.near = np.searchsorted(self.edges, points, side="right") - 1
        point = (count >> self.width).astype(np.int64)
        found = self.near[point]
        unsure = np.flatnonzero(found != self.near[point + 1])
        found[unsure] = np.searchsorted(self.edges, count[unsure], side="right") - 1
        return found


def _shift(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widen narrow intervals by 32 bits; returns their lanes and the bits that leave.

    An interval across a multiple of 2**32 is cut there, so that no later step can change these bits.
    """
    lanes = np.flatnonzero(size <= _LOW)
    ends = low[lanes]
    rest = ends & _LOW
    size[lanes] = np.minimum(size[lanes], _LOW + np.uint64(1) - rest) << _HALF
    low[lanes] = rest << _HALF
    return lanes, ends >> _HALF


def shape(count: int) -> tuple[int, int]:
    """(lanes, steps) for a block of `count` ids."""
    lanes = max(1, min(LANES, count // 64))
    return lanes, -(-count // lanes)


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """(length of each lane's code, all codes), in 32-bit words."""
    lanes, steps = shape(len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    low, size, model = np.zeros(lanes, np.uint64), np.full(lanes, _WHOLE), _Model(vocabulary, lanes)
    out = []
    for now in np.ascontiguousarray(grid.reshape(lanes, steps).T):
        model.predict(size)
        start, size = model.interval(now)
        low += start
        out.append(_shift(low, size))
    out.append((np.arange(lanes), (low + _LOW) >> _HALF))  # every interval holds a multiple of 2**32
    lane, words = (np.concatenate(x) for x in zip(*out))
    return np.bincount(lane, minlength=lanes).astype(np.uint32), words[np.argsort(lane.astype(np.uint16), kind="stable")].astype(np.uint32)


def expand(lengths: np.ndarray, words: np.ndarray, count: int, vocabulary: int) -> np.ndarray:
    """The ids that `compress` was given."""
    lanes, steps = shape(count)
    ends = np.cumsum(lengths.astype(np.int64))
    at, words = ends - lengths, np.append(words, np.uint32(0)).astype(np.uint64)

    def take(which):
        found = words[np.where(at[which] < ends[which], at[which], -1)]  # a lane's code goes on with zeros
        at[which] += 1
        return found

    low, size, model = np.zeros(lanes, np.uint64), np.full(lanes, _WHOLE), _Model(vocabulary, lanes)
    value = take(slice(None)) << _HALF
    value |= take(slice(None))
    grid = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        model.predict(size)
        grid[step] = model.find(value - low)
        start, size = model.interval(grid[step])
        low += start
        which, _ = _shift(low, size)
        value[which] = value[which] << _HALF | take(which)
    return grid.T.ravel()[:count]
