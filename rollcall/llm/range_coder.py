"""Adaptive range coding of token ids.

Ids are cut into blocks of equal length, and all blocks of a call are coded
side by side, one id of each per step, in numpy. Every block starts from the
same state, so each can be decoded alone. Three predictions are mixed: the id
that last followed the two ids before (order 2), the one that last followed the
id before (order 1), and the ids' overall frequencies (order 0), which the
caller stores once. How much each prediction counts follows from how often it
was right in the block so far.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BLOCK_IDS = 2048
#: Frequencies of single ids sum to this.
SCALE_BITS = np.uint64(18)
SCALE = 1 << 18
_SLOTS = 1 << 10  # remembered contexts of a block, for each order
_DIGIT = np.uint64(31)  # bits of the coder's digits; the 32nd takes a carry
_MASK = np.uint64((1 << 31) - 1)
#: A shorter span takes in the next digit. Once for each id is enough: a block's counts sum to less than 2**13,
#: so what its choice of a prediction leaves of the span is still at least ``SCALE``.
FULL = np.uint64(1 << 31)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, at least 1 and ``SCALE`` in all."""
    distinct, count = np.unique(ids, return_counts=True)
    if len(distinct) > SCALE:
        raise ValueError(f"a segment can hold {SCALE} distinct ids, not {len(distinct)}")
    scaled = 1 + (count * ((SCALE - len(distinct)) / max(1, len(ids)))).astype(np.int64)
    if len(distinct):
        scaled[count.argmax()] += SCALE - scaled.sum()
    return distinct, scaled


class Mixer:
    """The predictions of all blocks for their next id."""

    def __init__(self, blocks: int) -> None:
        self.row = np.arange(blocks) * _SLOTS
        self.table1, self.table2 = (np.full(blocks * _SLOTS, -1, np.int32) for _ in range(2))
        self.seen = np.repeat(np.array([2, 1, 4], np.uint64), blocks * 8)
        self.state, self.events = np.arange(blocks) * 8, blocks * 8
        self.last = self.before = np.zeros(blocks, np.int64)
        self.right = np.zeros(blocks, np.int64)

    def predict(self) -> np.ndarray:
        """For each block (column), the summed weights before and after: order 2 is right, order 1 is right, neither."""
        self.slot1 = self.row + (self.last * 40503 >> 3 & _SLOTS - 1)
        self.slot2 = self.row + ((self.last * 40503 ^ self.before * 30011) >> 2 & _SLOTS - 1)
        self.guess1, self.guess2 = self.table1[self.slot1], self.table2[self.slot2]
        self.now = self.state + self.right + 2 * (self.guess2 >= 0) + 4 * (self.guess1 != self.guess2)
        ends = np.zeros((4, len(self.now)), np.uint64)
        for event in range(3):
            np.add(ends[event], self.seen[event * self.events + self.now], out=ends[event + 1])
        return ends

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        """Take in the ids that came, and which prediction was right."""
        self.seen[event * self.events + self.now] += np.uint64(3)
        self.table1[self.slot1] = self.table2[self.slot2] = ids
        self.before, self.last = self.last, ids.astype(np.int64)
        self.right = (event < 2).astype(np.int64)


def encode_blocks(ids: np.ndarray, distinct: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """The code of each block of ``BLOCK_IDS`` ids; the last may be shorter."""
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = np.append(ids, np.repeat(ids[-1:], blocks * BLOCK_IDS - len(ids))).reshape(blocks, -1).T.copy()
    place_of = np.zeros(distinct.max(initial=0) + 1, np.int32)
    place_of[distinct] = np.arange(len(distinct))
    places = place_of[steps]
    weights = weights.astype(np.uint64)
    below = np.cumsum(weights) - weights
    mixer, every = Mixer(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 1 << 31, np.uint64)
    digits, filled = np.zeros((2 * BLOCK_IDS + 3, blocks), np.uint64), np.zeros(blocks, np.int64)

    def shift() -> None:
        short = np.flatnonzero(span < FULL)
        digits[filled[short], short] = low[short] >> _DIGIT
        filled[short] += 1
        low[short] = (low[short] & _MASK) << _DIGIT
        span[short] <<= _DIGIT

    for now, at in zip(steps, places, strict=True):
        ends = mixer.predict().ravel()
        event = np.where(now == mixer.guess2, 0, np.where(now == mixer.guess1, 1, 2))
        place = event * blocks + every
        part, first = span // ends[3 * blocks :], ends[place]
        low += part * first
        np.multiply(part, ends[place + blocks] - first, out=span)
        # An id that was predicted takes the whole span.
        new = np.flatnonzero(event == 2)
        part, at = span[new] >> SCALE_BITS, at[new]
        low[new] += part * below[at]
        span[new] = part * weights[at]
        shift()
        mixer.learn(now, event)
    for rest in (low >> _DIGIT, low & _MASK):
        digits[filled, every] = rest
        filled += 1
    digits = digits[: filled.max(initial=0)]
    while (carry := digits >> _DIGIT).any():
        digits &= _MASK
        digits[:-1] += carry[1:]
    # The first digit of every block is 0.
    return [digits[1 : filled[k], k].astype("<u4").tobytes() for k in range(blocks)]


def decode_blocks(codes: Sequence[bytes], distinct: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The ids of the blocks, each of ``BLOCK_IDS``, one block after another."""
    blocks = len(codes)
    digits = np.zeros((max(map(len, codes), default=0) // 4 + 2, blocks), np.uint64)
    for k, code in enumerate(codes):
        digits[: len(code) // 4, k] = np.frombuffer(code, "<u4")
    weights = weights.astype(np.uint64)
    below = np.cumsum(weights) - weights
    owner = np.repeat(np.arange(len(distinct)), weights.astype(np.int64))
    mixer, every = Mixer(blocks), np.arange(blocks)
    ahead, span, used = digits[0].copy(), np.full(blocks, 1 << 31, np.uint64), np.ones(blocks, np.int64)
    out = np.empty((BLOCK_IDS, blocks), np.int32)

    def shift() -> None:
        short = np.flatnonzero(span < FULL)
        ahead[short] = ahead[short] << _DIGIT | digits[np.minimum(used[short], len(digits) - 1), short]
        used[short] += 1
        span[short] <<= _DIGIT

    for step in range(BLOCK_IDS):
        ends = mixer.predict()
        part = span // ends[3]
        event = (ahead >= part * ends[1]).astype(np.int64) + (ahead >= part * ends[2])
        ends, place = ends.ravel(), event * blocks + every
        first = ends[place]
        ahead -= part * first
        np.multiply(part, ends[place + blocks] - first, out=span)
        ids = np.where(event == 0, mixer.guess2, mixer.guess1)
        new = np.flatnonzero(event == 2)
        part = span[new] >> SCALE_BITS
        at = owner[np.minimum(ahead[new] // part, np.uint64(SCALE - 1)).astype(np.int64)]
        ahead[new] -= part * below[at]
        span[new] = part * weights[at]
        ids[new] = distinct[at]
        shift()
        out[step] = ids
        mixer.learn(ids, event)
    return out.T.ravel()
