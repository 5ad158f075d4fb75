"""Suffixes of byte strings, ordered by most-significant-digit passes to a fixed depth.

A suffix is looked at only through its first ``length`` bytes, its window.
Windows are told apart digit by digit, a digit being eight bytes, and a window
that no other one equals so far drops out.

Before any ordering, each window gets an anchor: the run of ``DIGIT`` bytes in
it with the least hash.  Equal windows have equal anchors, and neighbouring
windows mostly share one, so a text has few anchors for its bytes.
"""

import numpy as np

DIGIT = 24
SLICE = 1 << 18
_MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def digits(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    found = data.astype(np.uint64)
    for span in (1, 2, 4):
        found = (found[:-span] << np.uint64(8 * span)) | found[span:]
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first start, number of windows, text number and anchor hash.

    ``data`` holds texts one after the other, text i up to ``ends[i]``; no
    window reaches into the next text.
    """
    width, parts = length - DIGIT + 1, []
    for start in range(0, len(data) - length + 1, SLICE):
        piece = data[start : start + SLICE + length - 1]
        words = digits(piece)
        count = len(piece) - DIGIT + 1
        hashes = words[:count] * np.uint64(_MIXERS[0])
        for at, mixer in zip((8, 16), _MIXERS[1:]):
            hashes = ((hashes ^ (hashes >> np.uint64(32))) + words[at : at + count]) * np.uint64(mixer)
        anchors = _least(hashes ^ (hashes >> np.uint64(32)), width)
        cuts = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, start + len(piece))] - start
        text = np.cumsum(np.bincount(cuts, minlength=len(piece))) + np.searchsorted(ends, start, "right")
        inside = text[: len(anchors)] == text[length - 1 :]
        fresh = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (text[1 : len(anchors)] != text[: len(anchors) - 1]))
        first = np.nonzero(fresh)[0]
        sizes = np.diff(np.append(first, len(anchors)))
        first, sizes = first[inside[first]], sizes[inside[first]]
        # Only repeating bytes make longer runs; equal pieces of them are looked at once.
        pieces = -(-sizes // width)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, sizes = np.repeat(first, pieces) + nth * width, np.minimum(np.repeat(sizes, pieces) - nth * width, width)
        parts.append((first + start, sizes, text[first], anchors[first]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def least_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For the window at each of ``starts``, the least of ``owners`` among all equal windows."""
    least, words = owners.copy(), digits(data)
    live, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in (*range(0, length - 8, 8), length - 8):
        digit = words[starts[live] + at]
        order = np.lexsort((digit, group)) if at else np.argsort(digit)
        live, digit, group = live[order], digit[order], group[order]
        first = np.append(True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1]))[: len(live)]
        alone = first & np.append(first[1:], True)[: len(live)]
        group = np.cumsum(first)[~alone]
        live = live[~alone]
    if len(live):
        edges = np.nonzero(np.append(True, group[1:] != group[:-1]))[0]
        least[live] = np.repeat(np.minimum.reduceat(owners[live], edges), np.diff(np.append(edges, len(live))))
    return least
