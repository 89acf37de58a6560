"""Lossless coding of token ids: context mixing and a range coder, over many blocks at once.

Three predictions are made for each id: the id that last followed the two ids before it (order 2), the
one that last followed the id before it (order 1), and the one last seen with the same low byte (order
0). The range coder stores which of them was right. How likely each case is comes from a mix of two
adaptive distributions, chosen by how reliable the order-2 and order-1 contexts have been. Order 0 also
needs that byte, and an id that nothing predicted its three bytes; these follow the coded cases as they
are. Every block starts afresh, so blocks can be decoded on their own; numpy takes one step in all
blocks of a batch at a time. The coder narrows its interval by two cases at once. When encoding, all
ids are known, so only what the contexts remember and the interval need single steps.
"""

from __future__ import annotations

import numpy as np

#: Ids per block, and blocks coded side by side. Ids must be below 2**24.
BLOCK, LANES = 4096, 1024
SHARE = 12  # bits of a probability
#: Contexts of order 2, 1 and 0 remembered per block.
CONTEXTS = np.array([1024, 512, 256])[:, None]
#: Steps after which the distributions take in what was counted, and after which settled bits leave.
ADAPT, SETTLE = 64, 4
#: Plain bytes that follow from each case, and the bits of an id that they hold.
PLAIN = np.array([0, 0, 1, 3])
PLAIN_BITS = np.array([0, 0, 0xFF, 0xFFFFFF])
#: Two bits each: how often in a row a context was right, by how often it was before; OTHER stands for another id.
RIGHT, OTHER, THREE = np.array([1 | 2 << 2 | 3 << 4 | 3 << 6, 4, 3], np.uint32)
#: Three 16-bit fields of a number: their lowest bits, and their highest.
FIELDS, TOPS = 1 | 1 << 16 | 1 << 32, 1 << 15 | 1 << 31 | 1 << 47
U = np.uint64


class Model:
    """What each of ``lanes`` blocks has learnt so far."""

    def __init__(self, lanes: int):
        lane = np.arange(lanes)
        self.slots = lane * CONTEXTS + lanes * (np.cumsum(CONTEXTS) - CONTEXTS.ravel())[:, None]
        self.lane, self.case = lane, 16 * lanes
        # Cells are ordered by case, by how reliable the contexts of order 2 and 1 are, and by block.
        self.counts = np.zeros(lanes * 64, np.int64)
        # Four times the id that followed a context, plus how often in a row it was right (3 at most).
        self.following = np.full(lanes * CONTEXTS.sum(), -4, np.int32)

    def adapt(self) -> None:
        """Where each case starts, and its size, of 2**SHARE, for every reliability of both contexts."""
        counts = self.counts.reshape(4, 4, 4, -1)
        by2, by1 = (counts.sum(axis=k).cumsum(axis=0) + np.arange(1, 5)[:, None, None] for k in (2, 1))
        share2, share1 = ((by[:3] << SHARE) // by[3] for by in (by2, by1))
        starts = np.zeros((5, *counts.shape[1:]), np.int64)
        mixed = (share2[:, :, None] + share1[:, None]) >> 1
        starts[1:4] = (mixed * 63 >> 6) + np.array([16, 32, 48])[:, None, None, None]  # no case is ever impossible
        starts[4] = 1 << SHARE
        self.starts, self.sizes = starts.ravel(), np.diff(starts, axis=0).ravel()

    def count(self, cells: np.ndarray) -> None:
        self.counts += np.bincount(cells.ravel(), minlength=len(self.counts))

    def learn(self, at: np.ndarray, seen: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Remember ``fresh``, four times the ids, in their contexts; below 4 where a context had ``seen`` them."""
        gap = np.minimum((seen - fresh).view(np.uint32), OTHER)
        self.following[at] = fresh + (RIGHT >> (gap + gap) & THREE).view(np.int32)
        return gap


class Range:
    """The interval each block has been narrowed to; 16 bits leave when no later step can change them."""

    #: No case takes more than 8 bits, so an interval of this width lasts for ``SETTLE`` steps.
    FLOOR = 1 << 44

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)

    def narrow(self, start: np.ndarray, size: np.ndarray, unit: np.ndarray) -> None:
        self.low += start * unit
        self.width = size * unit

    def settled(self) -> np.ndarray:
        """Blocks with a narrow interval, which is cut short where its top 16 bits aren't final yet."""
        lanes = np.flatnonzero(self.width < U(self.FLOOR))
        low, width = self.low[lanes], self.width[lanes]
        open_ones = np.flatnonzero((low ^ (low + width)) >> U(48))
        self.width[lanes[open_ones]] = (~low[open_ones] + U(1)) & U(self.FLOOR - 1)
        return lanes

    def shift(self, lanes: np.ndarray) -> None:
        self.low[lanes] <<= U(16)
        self.width[lanes] <<= U(16)


def padded_steps(total: int) -> int:
    return min(BLOCK, -(-total // SETTLE) * SETTLE)


def encode(ids: np.ndarray) -> list[bytes]:
    """One byte string for every ``BLOCK`` ids, the last block being shorter; up to ``LANES`` blocks."""
    lanes, steps = -(-len(ids) // BLOCK), padded_steps(len(ids))
    padded = np.zeros((lanes, steps), "<i4")
    padded.ravel()[: len(ids)] = ids
    table, cases = np.zeros((steps + 2, lanes), np.int32), np.zeros((steps, lanes), np.uint8)
    table[2:] = padded.T
    model, state = Model(lanes), Range(lanes)
    out, used = np.zeros((lanes, steps // 2 + 8), "<u2"), np.zeros(lanes, np.int64)
    for first in range(0, steps, ADAPT):
        model.adapt()
        before, last, now = (table[first + k : min(first + ADAPT, steps) + k].astype(np.int64) for k in range(3))
        at = np.stack([last * 37 + before, last, now], axis=1) & (CONTEXTS - 1)
        at += model.slots
        seen, gaps, fresh = np.empty(at.shape, np.int32), np.empty(at.shape, np.uint32), (now << 2).astype(np.int32)
        for k in range(len(now)):
            model.following.take(at[k], out=seen[k], mode="clip")
            gaps[k] = model.learn(at[k], seen[k], fresh[k])
        wrong = gaps == 4
        case = wrong[:, 0] * (1 + wrong[:, 1] * (1 + wrong[:, 2].astype(np.int64)))
        cases[first : first + ADAPT] = case
        right = seen[:, :2] & 3
        cells = case * model.case + ((right[:, 0] << 2) + right[:, 1]).astype(np.int64) * lanes + model.lane
        model.count(cells)
        start, size = model.starts.take(cells), model.sizes.take(cells)
        start = ((start[::2] << SHARE) + start[1::2] * size[::2]).astype(U)
        size = (size[::2] * size[1::2]).astype(U)
        for k in range(len(start)):
            state.narrow(start[k], size[k], state.width >> U(2 * SHARE))
            if k % (SETTLE // 2) == SETTLE // 2 - 1:
                while len(ready := state.settled()):
                    out[ready, used[ready]] = state.low[ready] >> U(48)
                    used[ready] += 1
                    state.shift(ready)
    for shift in (48, 32, 16, 0):
        out[np.arange(lanes), used] = (state.low >> U(shift)) & U(0xFFFF)
        used += 1
    cases = np.ascontiguousarray(cases.T)
    some = np.flatnonzero(cases > 1)
    kept, sizes = padded.ravel()[some], PLAIN.astype(np.uint8)[cases.ravel()[some]]
    del table, some  # the largest arrays
    places = np.cumsum(sizes, dtype=np.int32) - sizes
    literals, long = np.zeros(sizes.sum(dtype=np.int64), np.uint8), sizes == 3
    literals[places] = kept & 255
    for k in (1, 2):
        literals[places[long] + k] = kept[long] >> 8 * k & 255
    literals = literals.tobytes()
    ends = np.cumsum((cases == 2).sum(axis=1) + 3 * (cases == 3).sum(axis=1)).tolist()
    parts = zip(used.tolist(), out, [0, *ends], ends, strict=False)
    return [n.to_bytes(4, "little") + words[:n].tobytes() + literals[a:b] for n, words, a, b in parts]


def decode(blocks: list[bytes], total: int) -> np.ndarray:
    """The ``total`` ids that ``encode`` turned into these blocks."""
    lanes, steps = len(blocks), padded_steps(total)
    coded = [int.from_bytes(block[:4], "little") for block in blocks]
    words = np.zeros((lanes, max(coded, default=0) + 4), U)
    for lane, (n, block) in enumerate(zip(coded, blocks, strict=True)):
        words[lane, :n] = np.frombuffer(block, "<u2", n, 4)
    literals = [block[4 + 2 * n :] for n, block in zip(coded, blocks, strict=True)]
    plain = np.frombuffer(b"".join([*literals, bytes(3)]), np.uint8).astype(np.int32)
    plain = plain[:-2] | plain[1:-1] << 8 | plain[2:] << 16  # the three bytes from each place on
    place = np.cumsum([0, *map(len, literals)])[:-1]
    model, state = Model(lanes), Range(lanes)
    code, used = np.zeros(lanes, U), np.full(lanes, 4)
    for k in range(4 if lanes else 0):
        code = (code << U(16)) | words[:, k]
    table, cells = np.zeros((steps + 2, lanes), np.int32), np.zeros((ADAPT, lanes), np.int64)
    contexts, guesses = np.zeros((3, lanes), np.int64), np.zeros((4, lanes), np.int32)
    seen, masks = np.zeros((3, lanes), np.int32), CONTEXTS[:2] - 1
    for step in range(steps):
        if step % ADAPT == 0:
            model.adapt()
            one, two, three = model.starts[model.case : 4 * model.case].reshape(3, -1)
            limits = one | two << 16 | three << 32
        before, last = table[step], table[step + 1]
        np.multiply(last, 37, out=contexts[0])
        contexts[0] += before
        contexts[1] = last
        contexts[:2] &= masks
        contexts[:2] += model.slots[:2]
        model.following.take(contexts[:2], out=seen[:2], mode="clip")
        right = seen[:2] & 3
        row = ((right[0] << 2) + right[1]) * lanes + model.lane
        if step % 2 == 0:
            unit = state.width >> U(2 * SHARE)
            rest = ((code - state.low) // unit).astype(np.int64)
            share = rest >> SHARE
        else:
            share = (rest / size).astype(np.int64)
        # Each field's top bit stays if the share reaches that case's start.
        case = np.bitwise_count(((share * FIELDS | TOPS) - limits.take(row, mode="clip")) & TOPS).astype(np.int64)
        cell = cells[step % ADAPT] = case * model.case + row
        if step % 2 == 0:
            start, size = model.starts.take(cell, mode="clip") << SHARE, model.sizes.take(cell, mode="clip")
            rest -= start
        else:
            start += model.starts.take(cell, mode="clip") * size
            state.narrow(start.astype(U), (size * model.sizes.take(cell, mode="clip")).astype(U), unit)
        literal = plain.take(place, mode="clip") & PLAIN_BITS.take(case, mode="clip")
        place += PLAIN.take(case, mode="clip")
        np.right_shift(seen[:2], 2, out=guesses[:2])
        guesses[2] = model.following.take((literal & 255) + model.slots[2], mode="clip") >> 2
        guesses[3] = literal
        now = table[step + 2] = guesses.take(case * lanes + model.lane, mode="clip")
        # How reliable order 0 has been is never asked for, so what it has seen isn't either.
        np.add(now & 255, model.slots[2], out=contexts[2])
        model.learn(contexts, seen, now << 2)
        if step % ADAPT == ADAPT - 1:
            model.count(cells)
        if step % SETTLE == SETTLE - 1:
            while len(ready := state.settled()):
                code[ready] = (code[ready] << U(16)) | words[ready, np.minimum(used[ready], words.shape[1] - 1)]
                used[ready] += 1
                state.shift(ready)
    return table[2:].T.ravel()[:total]
