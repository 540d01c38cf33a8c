"""Token ids as patched frame-of-reference blocks.

Ids are cut into blocks of 1024.  From each block its minimum is subtracted, and what
is left is packed with as many bits as a high percentile of the block needs.  The few
values that need more go to an exception list.  An index of block starts lets a reader
decode any stretch without the rest.

Layout, little-endian: magic ``PFR1``; number of ids and of blocks (uint32 each); per
block its minimum (uint32), first exception (uint32), first packed word (uint32) and
width in bits (uint8); the exceptions' places in their blocks (uint16) and their
values less the minimum (uint32); then the packed words (uint32).

A block is packed as 32 lanes of 32 values each: value i of a lane lies at bit
i * width of that lane's words, so all lanes and blocks are packed at once.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"PFR1"
BLOCK = 1024
LANES = 32


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 1024) values below 2**width -> (blocks, width * 32) words."""
    lanes = values.reshape(-1, LANES, LANES)
    words = np.zeros((len(lanes), width, LANES), np.uint32)
    for i in range(LANES):
        word, shift = divmod(i * width, 32)
        words[:, word] |= lanes[:, i] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
    return words.reshape(len(lanes), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(-1, width, LANES)
    values = np.empty((len(words), LANES, LANES), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(LANES):
        word, shift = divmod(i * width, 32)
        value = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            value = value | words[:, word + 1] << np.uint32(32 - shift)
        values[:, i] = value & mask
    return values.reshape(-1, BLOCK)


def _bits(x: np.ndarray) -> np.ndarray:
    """How many bits each value needs."""
    return np.frexp(x.astype(np.float64))[1].astype(np.uint8)


def encode(ids: np.ndarray, percentile: float = 0.98) -> bytes:
    """Ids below 2**32 as one self-contained payload."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return MAGIC + struct.pack("<II", 0, 0)
    grid = np.empty(blocks * BLOCK, np.uint32)
    grid[: len(ids)] = ids
    grid[len(ids) :] = ids[-1]
    grid = grid.reshape(blocks, BLOCK)
    low = grid.min(axis=1)
    grid = grid - low[:, None]
    kth = min(BLOCK - 1, int(percentile * BLOCK))
    width = _bits(np.partition(grid, kth, axis=1)[:, kth])
    most = ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
    block, place = np.nonzero(grid > most[:, None])
    values = grid[block, place]
    grid[block, place] = 0
    first_word = np.cumsum(width.astype(np.int64) * LANES) - width.astype(np.int64) * LANES
    words = np.empty(int(width.astype(np.int64).sum()) * LANES, np.uint32)
    for w in np.unique(width[width > 0]):
        of = np.flatnonzero(width == w)
        words[first_word[of][:, None] + np.arange(int(w) * LANES)] = _pack(grid[of], int(w))
    first_exception = np.searchsorted(block, np.arange(blocks))
    return b"".join([
        MAGIC, struct.pack("<II", len(ids), blocks), low.astype("<u4").tobytes(), first_exception.astype("<u4").tobytes(),
        first_word.astype("<u4").tobytes(), width.tobytes(), struct.pack("<I", len(values)),
        place.astype("<u2").tobytes(), values.astype("<u4").tobytes(), words.astype("<u4").tobytes(),
    ])


def decode(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload, decoding only the blocks they lie in."""
    if payload[:4] != MAGIC:
        raise ValueError("not a payload of packed ids")
    n, blocks = struct.unpack_from("<II", payload, 4)
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint32)
    at = 12
    low, first_exception, first_word = (np.frombuffer(payload, "<u4", blocks, at + 4 * blocks * k) for k in range(3))
    at += 12 * blocks
    width = np.frombuffer(payload, np.uint8, blocks, at)
    (exceptions,) = struct.unpack_from("<I", payload, at + blocks)
    at += blocks + 4
    place = np.frombuffer(payload, "<u2", exceptions, at)
    values = np.frombuffer(payload, "<u4", exceptions, at + 2 * exceptions)
    words = np.frombuffer(payload, "<u4", -1, at + 6 * exceptions)

    a, b = start // BLOCK, -(-stop // BLOCK)
    grid = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b][width[a:b] > 0]):
        of = np.flatnonzero(width[a:b] == w)
        grid[of] = _unpack(words[first_word[a:b][of].astype(np.int64)[:, None] + np.arange(int(w) * LANES)], int(w))
    ends = np.append(first_exception, exceptions).astype(np.int64)
    grid[np.repeat(np.arange(b - a), np.diff(ends[a : b + 1])), place[ends[a] : ends[b]]] = values[ends[a] : ends[b]]
    return (grid + low[a:b, None]).reshape(-1)[start - a * BLOCK : stop - a * BLOCK]
