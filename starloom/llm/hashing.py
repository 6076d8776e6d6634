"""64-bit hashes of words and shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed in groups of about this many bytes, so that memory does not follow the batch size.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the polynomial base and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, GROUP_BYTES + (1 << 17))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


POWERS = Powers()


def groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about `GROUP_BYTES`; a longer text forms a group with those before it."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes in each range, A-Z read as a-z."""
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[_LOWER[data]] * up[: len(data)], out=sums[1:], dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of other bytes than ASCII blanks, A-Z read as a-z) and the words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blank = _BLANKS[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = range_hashes(data, starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """For each text the sorted, distinct hashes of its runs of `size` words; all its words, if fewer, are one run."""
    words, counts = word_hashes(texts)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs += words[i : i + n] * factors[i]
    runs = mixed(runs)
    sets, start = [], 0
    for count in counts.tolist():
        if count >= size:
            sets.append(np.unique(runs[start : start + count - size + 1]))
        else:
            sets.append(mixed((words[start : start + count] * factors[:count]).sum(keepdims=True) + np.uint64(count))[: min(count, 1)])
        start += count
    return sets
