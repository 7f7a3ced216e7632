"""Edit distances of many pairs of texts at once, by work that grows with the edits and not with the lengths."""

from __future__ import annotations

import numpy as np

#: Characters compared at once while two texts go on equal.
_WIDTHS = (1, 8, 64, 512, 4096)


def _characters(texts: list[str], end: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by ``end``, with the start and length of each text."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer((end.join(texts) + end * (_WIDTHS[-1] + 1)).encode("utf-32-le"), np.uint32)
    return data, np.cumsum(size + 1) - size - 1, size


def _equal_run(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray) -> np.ndarray:
    """How many characters are equal from each pair of places on."""
    run = np.zeros(len(at_x), np.int64)
    going, step = np.arange(len(at_x)), 0
    while len(going):
        width = _WIDTHS[min(step, len(_WIDTHS) - 1)]
        following = []
        for some in np.array_split(going, -(-len(going) * width // (1 << 20))):
            ahead = run[some, None] + np.arange(width)
            differs = x[at_x[some, None] + ahead] != y[at_y[some, None] + ahead]
            whole = ~differs.any(axis=1)
            run[some] += np.where(whole, width, differs.argmax(axis=1))
            following.append(some[whole])
        going, step = np.concatenate(following), step + 1
    return run


def within_edits(left: list[str], right: list[str], most: np.ndarray) -> np.ndarray:
    """Whether each pair of texts is at most ``most`` edits apart; texts must not hold line feeds or carriage returns.

    For one more edit at a time, the furthest place reached is kept for every shift between the two texts.
    Pairs leave when their ends are reached or their edits are used up.
    """
    x, start_x, size_x = _characters(left, "\n")
    y, start_y, size_y = _characters(right, "\r")
    near = np.zeros(len(left), bool)
    pair = np.flatnonzero(np.abs(size_y - size_x) <= most)
    reached = np.full((len(pair), 1), -1, np.int64)
    edits = 0
    while len(pair):
        shift = np.arange(-edits, edits + 1)
        n, m = size_x[pair, None], size_y[pair, None]
        if edits:
            # Replace a character, skip one on the right, or skip one on the left.
            wide = np.full((len(pair), 2 * edits + 3), -2, np.int64)
            wide[:, 2:-2] = reached
            reached = np.maximum(np.maximum(wide[:, 1:-1] + 1, wide[:, :-2]), wide[:, 2:] + 1)
        else:
            reached = np.zeros((len(pair), 1), np.int64)
        reached = np.minimum(reached, np.minimum(n, m - shift))
        useful = (reached >= 0) & (reached + shift >= 0) & (np.abs(m - n - shift) + edits <= most[pair, None])
        reached[~useful] = -2
        row, column = np.nonzero(useful)
        at = reached[row, column]
        reached[row, column] = at + _equal_run(x, y, start_x[pair[row]] + at, start_y[pair[row]] + at + shift[column])
        done = ((reached == n) & (shift == m - n)).any(axis=1)
        near[pair[done]] = True
        edits += 1
        stay = ~done & (most[pair] >= edits)
        pair, reached = pair[stay], reached[stay]
    return near
