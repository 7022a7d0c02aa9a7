"""NumPy kernels that run on executors.

This module is pickled by value, so executors need NumPy and Arrow but do not need this package installed.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges that are out of order by less than this many degrees (about 10 nanometres) are not treated as intersecting.
_ROUNDING_TOLERANCE = 1e-13


def component_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node in the component of each node ``0 .. num_nodes - 1``, given edges ``(src[i], dst[i])``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid, breaking ties by lowest index."""
    return np.argmin(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids], axis=0
    )


def _slab_crossings(
    edges: np.ndarray, slab_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the edge index, slab index, bottom x and top x of each edge-slab crossing, west to east within each slab.

    ``slab_bounds`` is a sorted complex array, with the pair index as the real part and y as the imaginary part.
    """
    pair_idx, _, x1, y1, x2, y2, y_min, y_max = edges.T
    start, end = (
        np.searchsorted(slab_bounds, pair_idx + 1j * y) for y in (y_min, y_max)
    )
    edge_idx = np.repeat(np.arange(len(edges)), end - start)
    slab_idx = np.arange(len(edge_idx)) + np.repeat(
        end - np.cumsum(end - start), end - start
    )
    slope = ((x2 - x1) / (y2 - y1))[edge_idx]
    x_bottom, x_top = (
        x1[edge_idx] + slope * (slab_bounds.imag[slab_idx + offset] - y1[edge_idx])
        for offset in (0, 1)
    )
    order = np.lexsort([x_bottom + x_top, slab_idx])
    return edge_idx[order], slab_idx[order], x_bottom[order], x_top[order]


def _crossing_directions(group_keys: np.ndarray) -> np.ndarray:
    """Return 1 where a crossing enters its polygon and -1 where it exits, alternating per (slab, polygon) key.

    Rounding can leave an unpaired crossing in a very thin slab. It gets 0 so that it does not corrupt later slabs.
    """
    order = np.argsort(group_keys, kind="stable")
    start, end = (
        np.searchsorted(group_keys[order], group_keys, side)
        for side in ("left", "right")
    )
    rank = np.argsort(order)
    return np.where((rank - start) % 2, -1, rank + 1 < end)


def compute_overlap_fractions(edges: np.ndarray, num_pairs: int) -> np.ndarray:
    """For a batch of geometry pairs, compute the exact fraction of the first geometry's area inside the second.

    Each row of ``edges`` holds the pair index, the polygon index (negative for the second geometry), ``x1, y1, x2,
    y2`` and the y range to clip the edge to. The plane is split into slabs at every y where an edge ends or
    two edges intersect. Widths vary linearly within a slab, so its area follows from the width at mid-height.
    """
    subject_edges = edges[edges[:, 1] >= 0]
    subject_y_min = np.full(num_pairs, np.inf)
    subject_y_max = np.full(num_pairs, -np.inf)
    np.minimum.at(subject_y_min, subject_edges[:, 0].astype(int), subject_edges[:, 3])
    np.maximum.at(subject_y_max, subject_edges[:, 0].astype(int), subject_edges[:, 5])
    pair_idx = edges[:, 0].astype(int)
    y_min = np.max([edges[:, 6], edges[:, 3], subject_y_min[pair_idx]], axis=0)
    y_max = np.min([edges[:, 7], edges[:, 5], subject_y_max[pair_idx]], axis=0)
    edges = np.column_stack([edges[:, :6], y_min, y_max])[y_min < y_max]

    slab_bounds = np.unique(edges[:, :1] + 1j * edges[:, 6:])
    while True:
        edge_idx, slab_idx, x_bottom, x_top = _slab_crossings(edges, slab_bounds)
        dx_bottom = np.diff(x_bottom)
        dx_top = np.diff(x_top)
        crossed = np.flatnonzero(
            (np.diff(slab_idx) == 0)
            & (np.minimum(dx_bottom, dx_top) < -_ROUNDING_TOLERANCE)
            & (dx_bottom * dx_top < 0)
        )
        bottom = slab_bounds[slab_idx[crossed]]
        top = slab_bounds[slab_idx[crossed] + 1]
        refined = np.union1d(
            slab_bounds,
            bottom
            + (top - bottom) * dx_bottom[crossed] / (dx_bottom - dx_top)[crossed],
        )
        if len(refined) == len(slab_bounds):
            break
        slab_bounds = refined

    polygon_idx = edges[edge_idx, 1]
    directions = _crossing_directions(slab_idx + 1j * polygon_idx)
    in_first, in_second = (
        np.cumsum(directions * mask)[:-1] > 0
        for mask in (polygon_idx >= 0, polygon_idx < 0)
    )
    areas = (
        (dx_bottom + dx_top) / 2 * np.diff(slab_bounds.imag)[slab_idx[:-1]] * in_first
    )
    total, overlap = (
        np.bincount(edges[edge_idx[:-1], 0].astype(int), weights, num_pairs)
        for weights in (areas, areas * in_second)
    )
    return np.minimum(
        np.divide(overlap, total, out=np.zeros(num_pairs), where=total > 0), 1.0
    )
