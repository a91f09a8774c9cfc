"""A range coder for token ids that predicts each id from the ids before it.

Ids are coded in blocks that know nothing of each other: a damaged block spoils no other, and any block can be read alone.
A block starts with its distinct ids in order; its other ids are coded as places in that list.  Three predictions are
mixed into one distribution: how often each id came so far in the block (order 0), and the id that last followed the same
id (order 1) or the same two ids (order 2).  The weight of the latter two follows from how often they were right.

NumPy codes many blocks at once, one id of every block in each step; when encoding, the predictions are made beforehand.  The coder's state are whole numbers below 2**53 in
double precision, where all its operations are exact.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
#: Blocks that are coded together; bounds memory.
BLOCKS_AT_ONCE = 2048
#: Sum of the order-0 frequencies; the other two predictions can double it.
SCALE_BITS = 15
SCALE = 1 << SCALE_BITS
#: Places of the order-2 predictions of a block; contexts that fall on one place share it.
PAIRS = 1 << 12
#: Ids of a block after which its order-0 frequencies are counted anew.
RECOUNTS = [64 * 3 ** i for i in range(16)]
#: A search for an order-0 interval starts from a table of the intervals of every 32nd value.
NEAR_BITS = 5
#: Stands above all bounds.
LAST = 2 ** 31 - 1
#: What a guess says of an id: how often in a row it was right (0: there is none), if it is right, or else if it is smaller.
LEVEL, RIGHT, BELOW = (np.uint8(x) for x in (3, 4, 8))
SQUARES = np.arange(4, dtype=np.int32) ** 2
#: Blocks whose predictions are computed together when coding; few enough for the processor's cache.
MODELLED = 64
HEADER = struct.Struct("<IIIBI")  # checksum of all that follows, ids, distinct ids, low bits of each gap, bytes of gaps
WORD = 65536.0
HIGH = WORD ** 2
FULL = WORD ** 3 - 1


class Frequencies:
    """The order-0 intervals of some blocks: places in a block's list of distinct ids, each with a part of ``SCALE``.

    The intervals of all blocks stand in one ascending array, those of block i from ``i * SCALE``.
    """

    def __init__(self, distinct: np.ndarray):
        self.sizes = distinct
        self.firsts = np.cumsum(distinct + 1) - distinct - 1  # of each block in the arrays of all blocks
        self.owner = np.repeat(np.arange(len(distinct)), distinct + 1)
        self.place = np.arange(len(self.owner)) - self.firsts[self.owner]
        self.counts = np.ones(len(self.owner))
        self.counts[self.firsts + distinct] = 0
        self.count(np.zeros((len(distinct), 0), np.uint16))

    def count(self, places: np.ndarray) -> None:
        """Bring the bounds up to date with more ids, a row for each block; each distinct id keeps a place."""
        self.counts += 32 * np.bincount((places + self.firsts[:, None]).ravel(), minlength=len(self.counts))
        sums = np.cumsum(self.counts) - self.counts
        own = sums - sums[self.firsts][self.owner]
        share = (SCALE - self.sizes) / own[self.firsts + self.sizes]
        bounds = (own * share[self.owner] + self.place).astype(np.int32)
        bounds[self.firsts + self.sizes] = SCALE
        self.bounds = np.append(bounds + SCALE * self.owner.astype(np.int32), np.full(2 << NEAR_BITS, LAST, np.int32))

    def cells(self) -> np.ndarray:
        """The last bound at or below each value that ``1 << NEAR_BITS`` divides."""
        cells = (len(self.sizes) * SCALE) >> NEAR_BITS
        above = (self.bounds[:len(self.owner)] + (1 << NEAR_BITS) - 1) >> NEAR_BITS
        return (np.cumsum(np.bincount(above, minlength=cells)[:cells]) - 1).astype(np.int32)


def _context(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of an order-2 prediction in the table of its block."""
    return (before * 2003 + last) & (PAIRS - 1)


def _guesses(places: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """What the id that last followed the same context says of each id: ``LEVEL`` bits, and ``RIGHT`` or ``BELOW``.

    Both arguments have a row for each block.  Ids with equal contexts are brought together by sorting, in their order.
    """
    order = np.argsort(contexts, axis=1, kind="stable")
    order += np.arange(len(places))[:, None] * places.shape[1]
    order = order.ravel()
    ids, own = places.ravel()[order], contexts.ravel()[order]
    known = np.zeros(len(ids), bool)
    np.equal(own[1:], own[:-1], out=known[1:])
    known[::places.shape[1]] = False
    guess = np.zeros_like(ids)
    np.multiply(ids[:-1], known[1:], out=guess[1:])
    right = guess == ids
    again = right & known
    level = again.astype(np.uint8) + 1  # after each id: how often in a row it came
    level[1:] += again[1:] & again[:-1]
    said = right * RIGHT + (guess < ids) * BELOW
    said[1:] += level[:-1] * known[1:]
    out = np.empty(len(ids), np.uint8)
    out[order] = said
    return out.reshape(places.shape)


def pack_gaps(values: np.ndarray) -> tuple[int, bytes]:
    """Ascending numbers as gaps: the low bits of each as they are, the rest as a count of zeros."""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    low = int(np.log2(gaps.mean() + 1))
    stops = np.cumsum((gaps >> low) + 1) - 1
    bits = np.zeros(int(stops[-1]) + 1 + low * len(gaps), np.uint8)
    bits[stops] = 1
    bits[int(stops[-1]) + 1:] = ((gaps[:, None] >> np.arange(low)) & 1).ravel()
    return low, np.packbits(bits).tobytes()


def unpack_gaps(data: bytes, low: int, n: int) -> np.ndarray:
    """The numbers that ``pack_gaps`` took."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    stops = np.flatnonzero(bits)[:n]
    rest = bits[stops[-1] + 1:stops[-1] + 1 + low * n].reshape(n, low) @ (1 << np.arange(low))
    return np.cumsum(((np.diff(stops, prepend=-1) - 1) << low) + rest + 1) - 1


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code arrays of 1 to ``BLOCK_IDS`` unsigned 32-bit ids; each result can be decoded alone."""
    return _together(_encode, blocks, [len(block) for block in blocks])


def decode(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; a damaged block raises ``ValueError``."""
    return _together(_decode, blocks, [HEADER.unpack_from(block)[1] for block in blocks])


def _together(code, blocks: list, lengths: list[int]) -> list:
    """Results of ``code`` in the order of ``blocks``; it gets many at a time, longest first."""
    order = sorted(range(len(blocks)), key=lambda i: -lengths[i])
    out = [None] * len(blocks)
    for at in range(0, len(order), BLOCKS_AT_ONCE):
        chosen = order[at:at + BLOCKS_AT_ONCE]
        for i, result in zip(chosen, code([blocks[i] for i in chosen])):
            out[i] = result
    return out


def _unfinished(lengths: np.ndarray) -> np.ndarray:
    """For each step, how many of the blocks, longest first, still have an id."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")


def _encode(blocks: list[np.ndarray]) -> list[bytes]:
    lengths = np.array([len(b) for b in blocks])
    lists, steps = [], lengths[0]
    starts, sizes = (np.empty((steps, len(blocks)), np.uint16) for _ in range(2))  # one row for each step
    said = np.empty((steps, 2, len(blocks)), np.uint8)
    for at in range(0, len(blocks), MODELLED):  # all ids are known, so the predictions need no steps
        group = [_distinct(b) for b in blocks[at:at + MODELLED]]
        lists += [ids for ids, _ in group]
        some = slice(at, at + len(group))
        starts[:, some], sizes[:, some], said[:, 0, some], said[:, 1, some] = _predictions(group, steps)
    low, width = np.zeros(len(blocks)), np.full(len(blocks), FULL)
    ends, stops = np.zeros(len(blocks)), set(lengths.tolist())
    words, given = np.zeros((steps + 3, len(blocks)), np.uint32), np.ones((steps + 3, len(blocks)), bool)
    trust = np.full((2, len(blocks)), SCALE >> 6, np.int32)
    for step, n in enumerate(_unfinished(lengths)):
        if (row := step % 64) == 0:
            some = said[step:step + 64].astype(np.int32)
            squares, right, below = SQUARES.take(some & LEVEL), -((some & RIGHT) // RIGHT), -((some & BELOW) // BELOW)  # all bits or none
        weight = (trust * squares[row]) >> 3
        part = np.floor(width / (weight[0] + weight[1] + SCALE))
        before, own = weight & below[row], weight & right[row]
        low += part * (before[0] + before[1] + starts[step])
        width = part * (own[0] + own[1] + sizes[step])
        trust += ((right[row] & (SCALE >> 2)) - trust) >> 5
        short = np.less(width, HIGH, out=given[step])
        if n < len(blocks):
            short[n:], width[n:] = False, FULL
        word = np.floor(low * (1 / HIGH))  # may pass 16 bits; carried over to the word before at the end
        words[step] = word
        moved = short.astype(np.float64)
        low -= word * moved * HIGH
        shift = 1 + (WORD - 1) * moved
        low *= shift
        width *= shift
        if step + 1 in stops:
            ends[lengths == step + 1] = low[lengths == step + 1]
    for i in range(3):
        words[steps + i] = np.floor(ends / HIGH)
        ends = (ends - words[steps + i] * HIGH) * WORD
    sizes = given.sum(axis=0)
    flat = words.T[given.T]
    while (carry := flat >> 16).any():
        flat &= 0xFFFF
        flat[:-1] += carry[1:]
    out = []
    for ids, length, row in zip(lists, lengths, np.split(flat.astype("<u2"), np.cumsum(sizes)[:-1])):
        bits, gaps = pack_gaps(ids)
        body = HEADER.pack(0, length, len(ids), bits, len(gaps))[4:] + gaps + row.tobytes()
        out.append(struct.pack("<I", zlib.crc32(body)) + body)
    return out


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and the place of each id among them."""
    largest = int(ids.max())
    if largest >= 16 * BLOCK_IDS:
        return np.unique(ids, return_inverse=True)
    there = np.zeros(largest + 1, bool)  # ids of most vocabularies are small enough for a table
    there[ids] = True
    distinct = np.flatnonzero(there)
    place = np.empty(largest + 1, np.uint16)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[ids]


def _predictions(group: list[tuple[np.ndarray, np.ndarray]], steps: int) -> tuple[np.ndarray, ...]:
    """For each step and block: start and size of the order-0 interval, and what the order-1 and order-2 guesses say."""
    places = np.zeros((len(group), steps), np.uint16)
    for row, (_, own) in zip(places, group):
        row[:len(own)] = own
    order0, counted = Frequencies(np.array([len(ids) for ids, _ in group])), 0
    starts, sizes = np.empty_like(places), np.empty_like(places)
    for until in [*(step for step in RECOUNTS if step < steps), steps]:
        at = places[:, counted:until] + order0.firsts[:, None]
        start = order0.bounds.take(at)
        starts[:, counted:until] = start & (SCALE - 1)
        sizes[:, counted:until] = order0.bounds.take(at + 1) - start
        if until < steps:
            order0.count(places[:, counted:until])
        counted = until
    last, before = np.zeros_like(places), np.zeros_like(places)
    last[:, 1:], before[:, 2:] = places[:, :-1], places[:, :-2]
    return starts.T, sizes.T, _guesses(places, last).T, _guesses(places, _context(before, last)).T


def _jumps(cells: np.ndarray) -> list[int]:
    """Steps of a binary search among the bounds of any one cell."""
    most = max(int(np.diff(cells).max()), 1)
    return [1 << bit for bit in reversed(range(most.bit_length()))]


def _decode(blocks: list[bytes]) -> list[np.ndarray]:
    lists, lengths, rows = [], [], []
    for data in blocks:
        checksum, length, distinct, bits, gaps = HEADER.unpack_from(data)
        if zlib.crc32(memoryview(data)[4:]) != checksum:
            raise ValueError("a block of token ids is damaged")
        lists.append(unpack_gaps(data[HEADER.size:HEADER.size + gaps], bits, distinct))
        lengths.append(length)
        rows.append(np.frombuffer(data[HEADER.size + gaps:], "<u2"))
    lengths, sizes = np.array(lengths), np.array([len(row) for row in rows])
    words = np.concatenate(rows)
    at = np.cumsum(sizes) - sizes
    value = (words[at] * HIGH + words[at + 1] * WORD) + words[at + 2]
    at += 3
    order0, counted = Frequencies(np.array([len(ids) for ids in lists])), 0
    bounds, cells, firsts = order0.bounds, order0.cells(), order0.firsts
    tops, jumps = bounds[1:] - 1, _jumps(cells)  # tops: the last value of each interval
    origin = SCALE * np.arange(len(blocks), dtype=np.int32)
    # what last followed an id or two, times 4, plus how often in a row; 0: nothing yet
    follows = np.zeros(len(order0.owner) + PAIRS * len(blocks), np.uint16)
    pairs = len(order0.owner) + PAIRS * np.arange(len(blocks))
    slots, last = np.stack([firsts, pairs]), np.zeros(len(blocks), np.int64)
    trust, width = np.full((2, len(blocks)), SCALE >> 6, np.int32), np.full(len(blocks), FULL)
    places = np.zeros((lengths[0], len(blocks)), np.uint16)  # one row for each step
    for step, n in enumerate(_unfinished(lengths)):
        if step in RECOUNTS:
            order0.count(places[counted:step].T)
            bounds, cells, counted = order0.bounds, order0.cells(), step
            tops, jumps = bounds[1:] - 1, _jumps(cells)
        if n < len(blocks):
            value[n:], width[n:] = 0, FULL
        found = follows.take(slots).astype(np.int32)
        guess, level = found >> 2, found & 3
        weight = (trust * (level * level)) >> 3
        both = weight[0] + weight[1]
        part = np.floor(width / (both + SCALE))
        target = np.minimum((value / part).astype(np.int32), both + (SCALE - 1)) + origin
        # without the room of both guesses, smaller one first, order 0 is left
        one, two = tops.take(firsts + guess)
        room = weight[0] + ((weight[1] - weight[0]) & ((two - one) >> 31))
        target -= np.minimum(np.maximum(target - np.minimum(one, two), 0), room)
        target -= np.minimum(np.maximum(target - np.maximum(one, two), 0), both - room)
        near = cells.take(target >> NEAR_BITS).astype(np.int64)
        later = np.flatnonzero(tops.take(near) < target)  # most ids are found in the table
        some, sought = near[later], target[later]
        for jump in jumps:
            some += jump * (bounds.take(some + jump) <= sought)
        near[later] = some
        start = bounds.take(near)
        place = near - firsts
        places[step] = place
        other = guess - place.astype(np.int32)
        right = (other * other - 1) >> 31  # all bits or none
        before, own = weight & (other >> 31), weight & right
        value -= part * (before[0] + before[1] + (start - origin))
        width = part * (own[0] + own[1] + (tops.take(near) - start + 1))
        moved = (width < HIGH).astype(np.float64)
        shift = 1 + (WORD - 1) * moved
        width *= shift
        value = value * shift + words.take(at, mode="clip") * moved
        at += moved.astype(np.int64)
        follows[slots] = ((place << 2) + 1 + (np.minimum(level, 2) & right)).astype(np.uint16)
        trust += ((right & (SCALE >> 2)) - trust) >> 5
        slots[0], slots[1], last = near, pairs + _context(last, place), place
    places = np.ascontiguousarray(places.T)
    return [ids[row[:length]].astype(np.uint32) for ids, length, row in zip(lists, lengths, places)]
