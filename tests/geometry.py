"""Brute-force area estimation by point sampling."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tests.support import Ring

Geometry = Sequence[Sequence[Ring]]

# Two consecutive Fibonacci numbers define a lattice that samples the unit square very evenly.
_POINTS, _STEP = 46_368, 28_657
_SAMPLE_LATTICE = (
    np.array([np.arange(_POINTS), np.arange(_POINTS) * _STEP % _POINTS]).T + 0.5
) / _POINTS


def _contains_points(geometry: Geometry, points: np.ndarray) -> np.ndarray:
    x, y = points.T
    min_y, max_y = y.min(), y.max()
    is_inside = np.zeros(len(points), bool)
    for rings in geometry:
        odd_crossings = np.zeros(len(points), bool)
        for (x1, y1), (x2, y2) in (edge for ring in rings for edge in pairwise(ring)):
            if y1 != y2 and min(y1, y2) <= max_y and max(y1, y2) >= min_y:
                odd_crossings ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
                )
        is_inside |= odd_crossings
    return is_inside


def bounds(geometry: Geometry) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum corners of the bounding box."""
    vertices = np.array(
        [vertex for rings in geometry for ring in rings for vertex in ring]
    )
    return vertices.min(axis=0), vertices.max(axis=0)


def estimate_overlap_shares(
    subject: Geometry, overlays: Sequence[Geometry]
) -> list[float]:
    """Estimate the fraction of the area of ``subject`` that lies within each geometry in ``overlays``."""
    bbox_min, bbox_max = bounds(subject)
    points = bbox_min + _SAMPLE_LATTICE * (bbox_max - bbox_min)
    points = points[_contains_points(subject, points)]
    return [_contains_points(geometry, points).mean() for geometry in overlays]
