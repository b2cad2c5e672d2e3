"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of ``BLOCK``. A block stores its minimum and, for each
id, the low bits of the difference from it, as many as 90 % of the block's
differences need. What the others have beyond those bits goes to an exception
list. Each block's place in the packed bytes and in the exception list is
indexed, so any range of ids can be read without the rest.

Layout, little-endian: number of ids (u8), blocks (u4), exceptions (u4); per
block minimum (u4), start in the packed bytes (u8), first exception (u4), width
(u1); per exception place in its block (u1) and high bits (u4); packed bits, one
bit plane of a block after another.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
_HEAD = np.dtype([("ids", "<u8"), ("blocks", "<u4"), ("exceptions", "<u4")])
_INDEX = np.dtype([("low", "<u4"), ("start", "<u8"), ("exception", "<u4"), ("width", "u1")])
_EXCEPTION = np.dtype([("place", "u1"), ("high", "<u4")])


def encode(ids: np.ndarray) -> bytes:
    """The coded form of an array of unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    head = np.zeros(1, _HEAD)
    if not blocks:
        return head.tobytes()
    rows = np.full(blocks * BLOCK, ids[-1], np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(blocks, BLOCK)
    index = np.zeros(blocks, _INDEX)
    index["low"] = rows.min(1)
    rows = rows - index["low"][:, None]
    usual = np.partition(rows, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10]
    width = np.frexp(usual.astype(np.float64))[1].astype(np.int64)  # bits that the number needs
    high = (rows.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    block, place = np.nonzero(high)
    exceptions = np.zeros(len(block), _EXCEPTION)
    exceptions["place"], exceptions["high"] = place, high[block, place]
    index["width"], index["exception"] = width, np.searchsorted(block, np.arange(blocks))
    sizes = width * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    index["start"] = starts
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        of_width = np.flatnonzero(width == w)
        part = rows[of_width]
        planes = np.stack([np.packbits(((part >> np.uint32(j)) & 1).astype(np.uint8), axis=1) for j in range(w)], axis=1)
        packed[starts[of_width][:, None] + np.arange(w * BLOCK // 8)] = planes.reshape(len(of_width), -1)
    head["ids"], head["blocks"], head["exceptions"] = len(ids), blocks, len(exceptions)
    return head.tobytes() + index.tobytes() + exceptions.tobytes() + packed.tobytes()


def decode(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` up to ``stop`` (default: all) of a coded array; only their blocks are unpacked."""
    head = np.frombuffer(data, _HEAD, 1)[0]
    stop = int(head["ids"]) if stop is None else min(stop, int(head["ids"]))
    if start >= stop:
        return np.zeros(0, np.uint32)
    at = _HEAD.itemsize
    index = np.frombuffer(data, _INDEX, int(head["blocks"]), at)
    at += index.nbytes
    exceptions = np.frombuffer(data, _EXCEPTION, int(head["exceptions"]), at)
    packed = np.frombuffer(data, np.uint8, offset=at + exceptions.nbytes)
    first, last = start // BLOCK, (stop - 1) // BLOCK + 1
    patches = slice(int(index["exception"][first]), int(index["exception"][last]) if last < len(index) else len(exceptions))
    owner = np.searchsorted(index["exception"], np.arange(patches.start, patches.stop), side="right") - 1 - first
    index = index[first:last]
    width = index["width"].astype(np.int64)
    rows = np.zeros((len(index), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        of_width = np.flatnonzero(width == w)
        places = index["start"][of_width].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)
        planes = packed[places].reshape(len(of_width), w, BLOCK // 8)
        part = np.zeros((len(of_width), BLOCK), np.uint32)
        for j in range(w):
            part |= np.unpackbits(planes[:, j], axis=1).astype(np.uint32) << np.uint32(j)
        rows[of_width] = part
    patch = exceptions[patches]
    rows[owner, patch["place"]] += patch["high"] << width[owner].astype(np.uint32)
    rows += index["low"][:, None]
    return rows.reshape(-1)[start - first * BLOCK : stop - first * BLOCK]
