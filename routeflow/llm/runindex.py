"""A run-length index over short texts: repeats of a text within itself.

The Burrows-Wheeler transform of repetitive texts has few runs. How far a
position's text matches its neighbours in suffix order is measured only at the
ends of runs; within a run it is one less than at the position before, so the
statistics of all positions stream from the sampled run ends.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling; every text of ``symbols``
    ends with a symbol of its own, so ranks become distinct."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        step = np.empty(n, np.int64)
        step[0] = 0
        step[1:] = key[order[1:]] != key[order[:-1]]
        np.cumsum(step, out=step)
        rank[order] = step
        if step[-1] == n - 1:
            return order
        width *= 2


def common_length(words: np.ndarray, room: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the texts at ``a`` and ``b`` share; ``words`` holds the eight
    bytes from each position, ``room`` the bytes up to the end of its text."""
    most = np.minimum(room[a], room[b])
    out, live = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(live := live[out[live] < most[live]]):
        differ = words[a[live] + out[live]] ^ words[b[live] + out[live]]
        lowest = differ & (~differ + np.uint64(1))
        out[live] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
        live = live[differ == 0]
    return np.minimum(out, most)


def repeated_starts(texts: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes start that also start elsewhere in the
    texts of the same group: number of the text, first start, end of starts."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + bytes(16), np.uint8)
    n, ends = int(sizes.sum()) + len(texts), np.cumsum(sizes + 1) - 1
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    here = np.arange(n)
    room = ends[owner] - here
    symbols = groups[owner].astype(np.int64) * 256 + data[:n]
    symbols[ends] = (int(groups.max()) + 1) * 256 + np.arange(len(texts))
    order = suffix_order(symbols)
    before = symbols[order - 1]  # the transform
    cut = np.flatnonzero(before[1:] != before[:-1])  # a run ends here, the next one starts after it
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    shared = common_length(words, room, order[cut], order[cut + 1])
    shared[groups[owner[order[cut]]] != groups[owner[order[cut + 1]]]] = 0
    found = np.zeros(n + 2, bool)
    for sampled, lone in ((order[cut + 1], order[0]), (order[cut], order[-1])):
        value = np.full(n, -1, np.int64)
        value[sampled], value[lone] = shared, 0
        last = np.maximum.accumulate(np.where(value >= 0, here, 0))
        found[1:-1] |= value[last] - (here - last) >= length
    edges = np.flatnonzero(found[1:] != found[:-1])
    first, end = edges[::2], edges[1::2]
    text = owner[first]
    return text, first - (ends - sizes)[text], end - (ends - sizes)[text]
