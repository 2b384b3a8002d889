"""Context-mixing range coder for token ids, with many blocks coded side by side.

Ids are cut into blocks of ``BLOCK_IDS``, and each block carries a checksum.
The blocks of a frame advance in step: step ``n`` codes the ``n``-th id of
every block with NumPy operations over all blocks.

Three models predict each id.  Order 2 and order 1 guess the id that most often
follows the same two ids, or the same one.  Order 0 knows how often each id
occurs.  How reliable both guesses are gives the probability that order 2 is
right, that order 1 is right, or that neither is.  In the last case order 0
codes the id.  All this is counted over the whole frame and stands at its
start, so a block can be decoded with the head of its frame alone.

Inside a frame an id is its place among the distinct ids of the frame, which
keeps the tables small enough for the processor's cache.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024

# Ids lie below 2**ID_BITS.  Order 0 shares out 2**ID_BITS slots, so that each id can have one.
ID_BITS = 18
ID_SLOTS = 1 << ID_BITS

# Order 2 keeps a guess for each value of a hash of two ids, if it was right this often; others don't pay for their place.
PAIR_BITS = 16
LEAST_RIGHT = 8

# What codes an id: the guess of order 2, the guess of order 1, or order 0.
SECOND, FIRST, NEITHER = range(3)

# The probabilities of the three add up to 2**ODDS_BITS.  They depend on how reliable each guess is, from 0 (no guess) to 7.
ODDS_BITS = 12
LEVEL_BITS = 3
SITUATION_BITS = 2 * LEVEL_BITS
SITUATIONS = 1 << SITUATION_BITS

INTERVAL_BITS = np.uint64(ODDS_BITS + ID_BITS)
# A product with ``per_unit``, shifted by these bits, is exactly the quotient by ``unit`` for all values of order 0.
PER_UNIT_BITS = np.uint64(2 * ODDS_BITS + ID_BITS)
HALF = np.uint64(32)
LOW_HALF = np.uint64((1 << 32) - 1)
WHOLE = (1 << 64) - 1
ONE = np.uint64(1)

MAGIC = b"IDR4"
FRAME_HEAD = "<4sIIIIII"  # magic, blocks, ids, distinct ids, pairs with a guess, bytes of the model, its checksum
BLOCK_HEAD = "<III"  # ids, words, checksum


def _pair(second: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of two ids in the table of order 2."""
    return last * 0x9E3779B1 + second * 0x85EBCA6B >> 16 & (1 << PAIR_BITS) - 1


def _followers(contexts: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, the id that follows it most often, and how reliable that is."""
    seen = (contexts << ID_BITS | ids).ravel()
    seen.sort()
    at = np.flatnonzero(np.concatenate([[True], seen[1:] != seen[:-1]]))
    times = np.diff(at, append=len(seen))
    seen = seen[at]
    context = seen >> ID_BITS
    at = np.flatnonzero(np.diff(context, prepend=-1))
    best = np.maximum.reduceat(times << ID_BITS | seen & ID_SLOTS - 1, at)
    right, total = best >> ID_BITS, np.add.reduceat(times, at)
    kept = right >= LEAST_RIGHT
    guess, level = np.zeros((2, size), np.int64)
    guess[context[at[kept]]] = best[kept] & ID_SLOTS - 1
    level[context[at[kept]]] = (1 + right * ((1 << LEVEL_BITS) - 2) // total)[kept]
    return guess, level


class Model:
    """What the three orders know of a frame.

    ``known`` are its distinct ids and ``slots`` their shares of order 0, in
    proportion to their frequency and at least one.  ``after1`` and ``after2``
    are the guesses, and ``shares`` the odds of SECOND and FIRST in each situation.
    """

    def __init__(self, known: np.ndarray, slots: np.ndarray, after1: np.ndarray, after2: np.ndarray, shares: np.ndarray) -> None:
        self.known, self.slots, self.after1, self.after2, self.shares = known, slots, after1, after2, shares
        # Where each id lies among the slots; the place after the last id stands for a guess, which needs none.
        self.width = np.append(slots, 1).astype(np.uint64)
        self.start = np.append(np.cumsum(slots) - slots, 0).astype(np.uint64)
        # Where SECOND, FIRST and NEITHER lie among 2**INTERVAL_BITS values.
        second, first = shares.astype(np.uint64).T
        self.first, self.neither = second << np.uint64(ID_BITS), (second + first) << np.uint64(ID_BITS)
        self.unit = np.uint64(1 << ODDS_BITS) - second - first  # values for each slot of order 0
        self.per_unit = (np.uint64(1) << PER_UNIT_BITS) // self.unit + ONE

    @classmethod
    def of(cls, steps: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[Model, np.ndarray]:
        """The model of a frame, and for each id its situation * 3 + what codes it."""
        last, second = np.zeros((2, *steps.shape), np.int64)
        last[1:], second[2:] = steps[:-1], steps[:-2]
        pairs = _pair(second, last)
        guess1, level1 = _followers(last, steps, len(known))
        guess2, level2 = _followers(pairs, steps, 1 << PAIR_BITS)
        after1, after2 = guess1 << SITUATION_BITS | level1 << LEVEL_BITS, guess2 << SITUATION_BITS | level2
        cases = np.empty_like(steps)
        for ids, one, two, case in zip(steps, last, pairs, cases, strict=True):
            found1, found2 = after1[one], after2[two]
            right2 = found2 >> SITUATION_BITS == ids
            right1 = (found1 >> SITUATION_BITS == ids) > right2
            case[:] = ((found1 | found2) & SITUATIONS - 1) * 3 + (NEITHER - right1 - 2 * right2)
        times = np.bincount(cases.ravel(), minlength=SITUATIONS * 3).reshape(SITUATIONS, 3)
        # Each of the three keeps a share, if only a small one.
        shares = (1 + times * ((1 << ODDS_BITS) - 3) // np.maximum(times.sum(axis=1, keepdims=True), 1))[:, :NEITHER]
        slots = 1 + counts * (ID_SLOTS - len(known)) // counts.sum()
        return cls(known, slots, after1, after2, shares), cases

    def to_bytes(self) -> tuple[int, bytes]:
        """How many pairs have a guess, and the packed model."""
        pairs = np.flatnonzero(self.after2)
        values = [np.diff(self.known, prepend=0), self.slots, self.after1, np.diff(pairs, prepend=0), self.after2[pairs], self.shares.ravel()]
        return len(pairs), zlib.compress(np.concatenate(values).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())

    @classmethod
    def from_bytes(cls, stored: bytes, ids: int, pairs: int) -> Model:
        values = np.frombuffer(zlib.decompress(stored), np.uint8).reshape(4, -1).T.copy().view("<u4").astype(np.int64).ravel()
        steps, slots, after1, gaps, guesses, shares = np.split(values, np.cumsum([ids, ids, ids, pairs, pairs]))
        after2 = np.zeros(1 << PAIR_BITS, np.int64)
        after2[np.cumsum(gaps)] = guesses
        return cls(np.cumsum(steps), slots, after1, after2, shares.reshape(SITUATIONS, 2))


def encode_frame(ids: np.ndarray) -> bytes:
    """One frame with all ``ids``; an id of more than ``ID_BITS`` bits raises ValueError."""
    ids = np.ascontiguousarray(ids, "<u4")
    blocks = -(-len(ids) // BLOCK_IDS)
    if not blocks:
        return struct.pack(FRAME_HEAD, MAGIC, 0, 0, 0, 0, 0, 0)
    if int(ids.max()) >> ID_BITS:
        raise ValueError(f"ids must be below {ID_SLOTS}")
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int64)
    place[known] = np.arange(len(known))
    # The last block is filled up with an id that has slots.
    padded = np.full(blocks * BLOCK_IDS, place[ids[-1]])
    padded[: len(ids)] = place[ids]
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    model, cases = Model.of(steps, known, counts[known])
    starts = np.stack([np.zeros_like(model.first), model.first, model.neither], 1).ravel()
    widths = np.stack([model.first, model.neither - model.first, model.unit], 1).ravel()
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, WHOLE, np.uint64)
    words, at = np.zeros((BLOCK_IDS + 2) * blocks, np.uint64), np.arange(blocks)
    by_guess = np.arange(SITUATIONS * 3) % 3 != NEITHER
    for now, case in zip(steps, cases, strict=True):
        now[by_guess[case]] = len(known)
        size >>= INTERVAL_BITS
        width = widths[case]
        start = model.start[now]
        start *= width
        start += starts[case]
        start *= size
        size *= width
        size *= model.width[now]
        low += start
        carried = (low < start).nonzero()[0]
        words[at[carried] - blocks] += ONE
        moved = (size <= LOW_HALF).nonzero()[0]
        settled, place = low[moved], at[moved]
        words[place] = settled >> HALF
        at[moved] = place + blocks
        low[moved] = settled << HALF
        size[moved] <<= HALF
    words[at], words[at + blocks] = low >> HALF, low & LOW_HALF
    while len(over := np.flatnonzero(words > LOW_HALF)):  # carry into the words before
        words[over] &= LOW_HALF
        words[over - blocks] += ONE
    by_block = np.ascontiguousarray(words.reshape(-1, blocks).T, "<u4")
    heads, bodies = [], []
    for block, length in enumerate((at // blocks + 2).tolist()):
        part = ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS]
        heads.append(struct.pack(BLOCK_HEAD, len(part), length, zlib.crc32(part.tobytes())))
        bodies.append(by_block[block, :length].tobytes())
    pairs, stored = model.to_bytes()
    head = struct.pack(FRAME_HEAD, MAGIC, blocks, len(ids), len(known), pairs, len(stored), zlib.crc32(stored))
    return b"".join([head, stored, *heads, *bodies])


def decode_frame(frame: bytes) -> np.ndarray:
    """The ids of a frame; a head or block that doesn't match its checksum raises ValueError."""
    magic, blocks, total_ids, distinct, pairs, length, checksum = struct.unpack_from(FRAME_HEAD, frame)
    if magic != MAGIC:
        raise ValueError("not a frame of token ids")
    if not blocks:
        return np.zeros(0, "<u4")
    head = struct.calcsize(FRAME_HEAD) + length
    stored = frame[head - length : head]
    if zlib.crc32(stored) != checksum:
        raise ValueError("the head of the frame is damaged")
    model = Model.from_bytes(stored, distinct, pairs)
    id_at = np.full(ID_SLOTS, distinct - 1, np.uint32)
    id_at[: model.slots.sum()] = np.repeat(np.arange(distinct), model.slots)
    heads = np.frombuffer(frame, "<u4", 3 * blocks, head).reshape(blocks, 3)
    body = np.frombuffer(frame, "<u4", -1, head + struct.calcsize(BLOCK_HEAD) * blocks)
    by_block = np.zeros((blocks, BLOCK_IDS + 4), np.uint32)
    end = 0
    for block, length in enumerate(heads[:, 1].tolist()):
        by_block[block, :length] = body[end : end + length]
        end += length
    words, at = by_block.T.ravel(), np.arange(blocks) + 2 * blocks
    # ``code`` is how far the stored number lies above the start of the present interval.
    code = words[:blocks].astype(np.uint64) << HALF | words[blocks : 2 * blocks]
    size = np.full(blocks, WHOLE, np.uint64)
    steps = np.empty((BLOCK_IDS, blocks), np.int64)
    last = second = np.zeros(blocks, np.int64)
    for now in steps:
        found1, found2 = model.after1[last], model.after2[_pair(second, last)]
        situation = (found1 | found2) & SITUATIONS - 1
        size >>= INTERVAL_BITS
        value = code // size
        start, width = model.neither[situation], model.unit[situation]
        guessed = (value < start).nonzero()[0]
        guess, case = value[guessed], situation[guessed]
        # Read all values by order 0, then replace those that a guess codes.
        value -= start
        value *= model.per_unit[situation]
        value >>= PER_UNIT_BITS
        now[:] = id_at.take(value.view(np.int64), mode="clip")
        start += model.start[now] * width
        width *= model.width[now]
        first = model.first[case]
        by_first = guess >= first
        now[guessed] = np.where(by_first, found1[guessed], found2[guessed]) >> SITUATION_BITS
        start[guessed] = first * by_first
        width[guessed] = np.where(by_first, model.neither[case] - first, first)
        start *= size
        code -= start
        size *= width
        moved = (size <= LOW_HALF).nonzero()[0]
        place = at[moved]
        code[moved] = code[moved] << HALF | words[place]
        at[moved] = place + blocks
        size[moved] <<= HALF
        second, last = last, now
    ids = model.known.take(steps.T.reshape(-1)[:total_ids]).astype("<u4")
    for block, (n, _, checksum) in enumerate(heads.tolist()):
        if zlib.crc32(ids[block * BLOCK_IDS : block * BLOCK_IDS + n].tobytes()) != checksum:
            raise ValueError(f"block {block} is damaged")
    return ids
