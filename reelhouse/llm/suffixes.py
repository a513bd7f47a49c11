"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours in them.

A suffix is small when it sorts before the suffix that starts one byte later.
Only small suffixes are sorted by their content.  Every other suffix follows
from its successor: a scan over the buckets of leading bytes, from the lowest to
the highest, puts the predecessors of each bucket's suffixes in their place, a
whole bucket at a time.
"""

from __future__ import annotations

import numpy as np


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its successor; the last one does not."""
    step = np.append(np.sign(np.diff(text.astype(np.int16))), -1)
    places = np.where(step != 0, np.arange(len(step)), len(step))
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` in the order of their first ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    if not len(text):
        return np.empty(0, np.int64)
    small = small_suffixes(text)
    direct: list[list[np.ndarray]] = [[] for _ in range(256)]
    starts = np.flatnonzero(small)
    lead = text[starts].astype(np.uint16) << 8 | text[starts + 1]
    starts = starts[np.argsort(lead, kind="stable")]
    for group in np.split(starts, np.flatnonzero(np.diff(np.sort(lead))) + 1):
        if len(group):
            ordered = sorted(group.tolist(), key=lambda i: data[i : i + depth])
            direct[data[ordered[0]]].append(np.array(ordered, np.int64))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place_predecessors(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        """Puts the other suffixes just before these into later buckets; returns those of this bucket."""
        before = suffixes[suffixes > 0] - 1
        before = before[~small[before]]
        lead = text[before]
        order = np.argsort(lead, kind="stable")
        ranked = lead[order]
        for part in np.split(order, np.flatnonzero(np.diff(ranked)) + 1):
            if len(part) and lead[part[0]] != bucket:
                induced[lead[part[0]]].append(before[part])
        return before[lead == bucket]

    induced[text[-1]].append(np.array([len(text) - 1]))
    result = []
    for bucket in range(256):
        wave = np.concatenate(induced[bucket]) if induced[bucket] else np.empty(0, np.int64)
        while len(wave):
            result.append(wave)
            wave = place_predecessors(wave, bucket)
        if direct[bucket]:
            result.append(np.concatenate(direct[bucket]))
            place_predecessors(result[-1], bucket)
    return np.concatenate(result)


def repeated_starts(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also follow another of them, in ascending order.

    Each start must have ``length`` bytes after it.
    """
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data, length)
    order = order[wanted[order]]
    text = np.frombuffer(data, np.uint8)
    above, below = order[:-1], order[1:]
    for at in range(length):  # the pairs whose common prefix is longer than ``at``
        equal = text[above + at] == text[below + at]
        above, below = above[equal], below[equal]
        if not len(above):
            break
    return np.unique(np.concatenate((above, below)))
