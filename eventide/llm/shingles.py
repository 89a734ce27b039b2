"""Sets of word shingles as 64-bit hashes, computed for many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes of text handled at a time; a longer text is handled alone.
BYTES_AT_ONCE = 4_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A number per byte, the same for A-Z as for a-z."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mixed(codes + np.uint64(1))


_VALUES = _byte_values()
_IS_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in a row, and the number of words of each text.

    Words are runs without ASCII white space; A-Z count as a-z.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    white = _IS_WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), _PRIME)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * powers)])
    back = np.full(len(data), _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words has its whole sequence as its only shingle; a text without
    words has none.
    """
    hashes, counts = word_hashes(texts)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        rolled = mixed(rolled * np.uint64(31) + hashes[i : i + len(rolled)])
    begin = 0
    for count in counts:
        if count >= words:
            yield np.unique(rolled[begin : begin + count - words + 1])
        else:
            whole = np.full(min(count, 1), count, np.uint64)
            for i in range(count):
                whole = mixed(whole * np.uint64(31) + hashes[begin + i])
            yield whole
        begin += count


def in_slices(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    """``texts`` encoded, a null as empty, in runs of about ``BYTES_AT_ONCE``."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held
