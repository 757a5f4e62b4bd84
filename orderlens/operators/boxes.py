"""Points in nested boxes: a tree of median cuts, and nearest neighbours that skip far boxes."""

from __future__ import annotations

import numpy as np

#: Points that are compared one by one.
SMALL = 64


def cut_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each cut, root first, the children of cut i at 2i + 1 and 2i + 2.

    Each cut halves its points along their widest dimension.
    """
    dims, cuts, parts = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1), [points]
    for i in range(2 ** depth - 1):
        own = parts[i]
        if len(own):
            dims[i] = np.ptp(own, axis=0).argmax()
            x = own[:, dims[i]]
            cuts[i] = np.median(x)
            if cuts[i] == x.min() < x.max():  # over half of the points share the least value
                cuts[i] = x[x > x.min()].min()
            parts += [own[x < cuts[i]], own[x >= cuts[i]]]
        else:
            parts += [own, own]
        parts[i] = None
    return dims, cuts


def place(tree: tuple[np.ndarray, np.ndarray], points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into, numbered from 0."""
    dims, cuts = tree
    at, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    for _ in range((len(cuts) + 1).bit_length() - 1):
        at = 2 * at + 1 + (points[rows, dims[at]] >= cuts[at])
    return at - len(cuts)


def gaps(points: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Distance from points to boxes, a hair less so that rounding never hides a box."""
    return np.sqrt((np.maximum(np.maximum(lo - points, points - hi), 0.0) ** 2).sum(axis=-1)) * (1 - 1e-12)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances between the rows of a and b, summed in the order of the dimensions."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return np.sqrt(total)


def nearest(points: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and distances of the k nearest points of each asked one; ties go to the smaller number.

    Missing neighbours have distance infinity.  Each asked point first looks into its own leaf,
    then into every box nearer than its k-th best so far.
    """
    depth = (len(points) // SMALL).bit_length()
    tree = cut_tree(points, depth)
    leaf = place(tree, points)
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(2 ** depth + 1))
    first = len(tree[1])
    lo, hi = np.full((2 * first + 1, points.shape[1]), np.inf), np.full((2 * first + 1, points.shape[1]), -np.inf)
    for i in range(2 * first, -1, -1):
        if i >= first:
            own = points[order[starts[i - first]:starts[i - first + 1]]]
            if len(own):
                lo[i], hi[i] = own.min(axis=0), own.max(axis=0)
        else:
            lo[i], hi[i] = np.minimum(lo[2 * i + 1], lo[2 * i + 2]), np.maximum(hi[2 * i + 1], hi[2 * i + 2])
    best, far = np.full((len(asked), k), len(points)), np.full((len(asked), k), np.inf)

    def look(rows, box):
        own = order[starts[box]:starts[box + 1]]
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            d = np.concatenate([far[part], distances(asked[part], points[own])], axis=1)
            n = np.concatenate([best[part], np.broadcast_to(own, (len(part), len(own)))], axis=1)
            keep = np.lexsort((n, d))[:, :k]
            far[part], best[part] = np.take_along_axis(d, keep, axis=1), np.take_along_axis(n, keep, axis=1)

    home = place(tree, asked)
    by_home = np.argsort(home, kind="stable")
    for rows in np.split(by_home, np.flatnonzero(np.diff(home[by_home])) + 1):
        if len(rows):
            look(rows, home[rows[0]])
    open_boxes = [(0, np.arange(len(asked)))]
    while open_boxes:
        i, rows = open_boxes.pop()
        rows = rows[gaps(asked[rows], lo[i], hi[i]) <= far[rows, -1]]
        if i >= first:
            rows = rows[home[rows] != i - first]
            if len(rows) and starts[i - first] < starts[i - first + 1]:
                look(rows, i - first)
        elif len(rows):
            open_boxes += [(2 * i + 2, rows), (2 * i + 1, rows)]
    return best, far
