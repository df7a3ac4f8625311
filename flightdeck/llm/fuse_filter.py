"""Static 3-wise binary fuse filters: about nine bits a key, no false negatives, and one false
positive in 256."""

from __future__ import annotations

import numpy as np

from flightdeck.llm.words import mix


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in consecutive segments for each key, and the key's one-byte fingerprint."""
    drawn = mix(keys + mix(np.array([seed], dtype=np.uint64)))
    first = (drawn >> np.uint64(32)) % np.uint64(segments - 2)
    slots = np.empty((len(keys), 3), dtype=np.int64)
    for k in range(3):
        within = mix(drawn + np.uint64(k + 1)) % np.uint64(segment)
        slots[:, k] = (first + np.uint64(k)) * np.uint64(segment) + within
    return slots, (drawn & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """(seed, segment length, table) of a filter of distinct 64-bit keys."""
    segment = 1 << max(int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25), 2)
    room = int(len(keys) * max(1.13, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 3)))) + segment
    segments = max(-(-room // segment), 3)
    seed = 0
    while True:
        slots, prints = _slots(keys, seed, segment, segments)
        uses = np.bincount(slots.reshape(-1), minlength=segment * segments)
        users = np.zeros(len(uses), dtype=np.int64)
        np.bitwise_xor.at(users, slots.reshape(-1), np.repeat(np.arange(len(keys)), 3))
        layers, left = [], len(keys)
        while left:
            alone = np.flatnonzero(uses == 1)
            if len(alone) == 0:
                break
            peeled, where = np.unique(users[alone], return_index=True)
            layers.append((peeled, alone[where]))
            gone = slots[peeled].reshape(-1)
            np.subtract.at(uses, gone, 1)
            np.bitwise_xor.at(users, gone, np.repeat(peeled, 3))
            left -= len(peeled)
        if not left:
            break
        seed += 1
    table = np.zeros(segment * segments, dtype=np.uint8)
    for peeled, own in reversed(layers):
        table[own] = 0
        table[own] = prints[peeled] ^ np.bitwise_xor.reduce(table[slots[peeled]], axis=1)
    return seed, segment, table.tobytes()


def contains(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Whether each key may be in the filter; never false for a key that is."""
    cells = np.frombuffer(table, dtype=np.uint8)
    slots, prints = _slots(keys, seed, segment, len(cells) // segment)
    return np.bitwise_xor.reduce(cells[slots], axis=1) == prints
