"""Entropy-coded token segments: a static range asymmetric numeral system.

A segment holds the ids of many documents as one byte string::

    magic "TSEG", then as little-endian unsigned integers:
    number of ids (64 bits), blocks, symbols, bytes of the packed table (32 each)
    packed table: deflated symbols (32) and their frequencies (32)
    checkpoints, one for each block: ids, lanes, words, crc32 of the ids (32 each)
    blocks: the state of each lane (64), then the words (32)

All blocks share the table of frequencies, whose sum is 2**20.  Within a
block, id number i belongs to lane i modulo the number of lanes, and the
words of all lanes are interleaved in the order in which decoding needs them.
A checkpoint gives all that is needed to decode its block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np

MAGIC = b"TSEG"
BLOCK_IDS = 1 << 20
_LANES = 2048
_BITS = np.uint64(20)
_SUM = 1 << 20
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEAD = np.dtype([("ids", "<u8"), ("blocks", "<u4"), ("symbols", "<u4"), ("table", "<u4")])
_CHECKPOINT = np.dtype([("ids", "<u4"), ("lanes", "<u4"), ("words", "<u4"), ("crc32", "<u4")])


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > _SUM // 2:
        raise ValueError("too many different ids for one segment")
    frequencies = 1 + counts[symbols] * (_SUM - len(symbols)) // len(ids)
    frequencies[counts[symbols].argmax()] += _SUM - frequencies.sum()
    return symbols, frequencies


def _starts(frequencies: np.ndarray) -> np.ndarray:
    return np.cumsum(frequencies) - frequencies


def _encode_block(places: np.ndarray, frequencies: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final lane states and words; ``places`` are rows of the table."""
    lanes = max(1, min(_LANES, len(places) // 64))
    state = np.full(lanes, _LOWEST, np.uint64)
    words = []
    for first in range((len(places) - 1) // lanes * lanes, -1, -lanes):
        own = places[first : first + lanes]
        frequency, x = frequencies[own], state[: len(own)]
        full = x >= frequency << np.uint64(43)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient = x // frequency
        state[: len(own)] = (quotient << _BITS) + (x - quotient * frequency) + starts[own]
    return state, np.concatenate(words[::-1])


def encode_segment(ids: np.ndarray) -> bytes:
    """``ids``: unsigned integers, possibly none."""
    if not len(ids):
        return MAGIC + np.zeros(1, _HEAD).tobytes()
    symbols, frequencies = _frequencies(ids)
    place = np.zeros(symbols[-1] + 1, np.int32)
    place[symbols] = np.arange(len(symbols))
    table = zlib.compress(symbols.astype("<u4").tobytes() + frequencies.astype("<u4").tobytes())
    frequencies, starts = frequencies.astype(np.uint64), _starts(frequencies).astype(np.uint64)
    checkpoints, blocks = [], []
    for first in range(0, len(ids), BLOCK_IDS):
        own = ids[first : first + BLOCK_IDS]
        state, words = _encode_block(place[own], frequencies, starts)
        checkpoints.append((len(own), len(state), len(words), zlib.crc32(own.astype("<u4"))))
        blocks += [state.astype("<u8").tobytes(), words.tobytes()]
    head = np.array([(len(ids), len(checkpoints), len(symbols), len(table))], _HEAD)
    return b"".join([MAGIC, head.tobytes(), table, np.array(checkpoints, _CHECKPOINT).tobytes(), *blocks])


def decode_segment(data: bytes, blocks: Iterable[int] | None = None) -> np.ndarray:
    """All ids of a segment, or those of some blocks, as 32-bit integers.
    Raises ValueError if a block doesn't match its checksum."""
    if data[:4] != MAGIC:
        raise ValueError("not a token segment")
    head = np.frombuffer(data, _HEAD, 1, 4)[0]
    if not head["ids"]:
        return np.zeros(0, "<u4")
    at = 4 + _HEAD.itemsize
    symbols, frequencies = np.frombuffer(zlib.decompress(data[at : at + head["table"]]), "<u4").reshape(2, -1)
    at += int(head["table"])
    checkpoints = np.frombuffer(data, _CHECKPOINT, head["blocks"], at)
    at += checkpoints.nbytes
    sizes = 8 * checkpoints["lanes"].astype(int) + 4 * checkpoints["words"].astype(int)
    begins = at + np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies)
    starts, frequencies = _starts(frequencies.astype(np.uint64)), frequencies.astype(np.uint64)
    found = [np.zeros(0, "<u4")]
    for number in range(len(checkpoints)) if blocks is None else blocks:
        point = checkpoints[number]
        ids = symbols[_decode_block(data, int(begins[number]), point, row, frequencies, starts)]
        if zlib.crc32(ids) != point["crc32"]:
            raise ValueError(f"block {number} is damaged")
        found.append(ids)
    return np.concatenate(found)


def _decode_block(
    data: bytes, at: int, point: np.void, row: np.ndarray, frequencies: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    count, lanes = int(point["ids"]), int(point["lanes"])
    state = np.frombuffer(data, "<u8", lanes, at).copy()
    words = np.frombuffer(data, "<u4", point["words"], at + 8 * lanes).astype(np.uint64)
    found, used = np.empty(count, np.int32), 0
    for first in range(0, count, lanes):
        x = state[: count - first]
        slot = x & np.uint64(_SUM - 1)
        own = row[slot]
        found[first : first + lanes] = own
        x = frequencies[own] * (x >> _BITS) + slot - starts[own]
        low = np.flatnonzero(x < _LOWEST)
        x[low] = x[low] << _WORD | words[used : used + len(low)]
        used += len(low)
        state[: len(x)] = x
    return found
