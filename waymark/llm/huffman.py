"""Canonical length-limited Huffman codes for integer ids.

Codes are kept left-aligned in ``Code.bits`` bits, so that encoding is a shifted sum and
decoding a table look-up.  A checkpoint holds the bit offset of every ``STEP``-th id; reading
can start at any of them, and the decoder reads from all of them side by side.
"""

from __future__ import annotations

import numpy as np

STEP = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length of each symbol, at most ``limit`` bits, with the least total size
    (package-merge).  ``counts`` are positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.int64)
    packages, levels = np.empty(0, np.int64), []
    for _ in range(limit):
        weights = np.concatenate([coins, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < n)
        packages = weights[rank][: len(rank) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_coin in reversed(levels):
        used = np.count_nonzero(is_coin[:take])
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code given by each symbol's length."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((symbols, lengths))
        self.symbols, lengths = symbols[order], lengths[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        room = 1 << (self.bits - lengths)
        self.length = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        self.code = np.zeros_like(self.length)
        self.length[self.symbols], self.code[self.symbols] = lengths, np.cumsum(room) - room
        self.table = np.repeat(np.arange(len(order)), room)  # next bits -> place in symbols
        self.table = np.append(self.table, np.zeros((1 << self.bits) - len(self.table), np.int64)).astype(np.int32)
        self.table_length = lengths[self.table] if len(order) else self.table
        self.table_symbol = self.symbols[self.table] if len(order) else self.table

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, padded to whole bytes, and the bit offset of every STEP-th id."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = starts >> np.uint64(5)
        shifted = self.code[ids] << (np.uint64(64 - self.bits) - (starts & np.uint64(31)))
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        sums, at = np.add.reduceat(shifted, first), words[first].astype(np.int64)
        out = np.zeros(at[-1] + 2, np.uint64)
        out[at] += sums >> np.uint64(32)
        out[at + 1] += sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[: -(-int(ends[-1]) // 8)], starts[::STEP].astype(np.int64)

    def decode(self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids behind all checkpoints, ``sizes`` of them (at most STEP) behind each."""
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-sizes, kind="stable")  # readers that are done come last
        at, left = checkpoints[order].astype(np.int64), sizes[order]
        out = np.zeros((len(sizes), int(left[0]) if len(left) else 0), np.int32)
        active = len(left)
        for k in range(out.shape[1]):
            while left[active - 1] <= k:
                active -= 1
            now = at[:active]
            bits = (window[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            out[:active, k] = self.table_symbol[bits]
            now += self.table_length[bits]
        back = np.empty_like(out)
        back[order] = out
        return back[np.arange(out.shape[1]) < sizes[:, None]]
