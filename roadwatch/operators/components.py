"""Connected regions of marked cells on a (minute, segment) grid.

Cells touch when they differ by at most one in both minute and segment.
Each (highway, direction) grid is labelled by one task with a union-find
over its marked cells.  The grid's size is fixed by the observation span and
the road, not by the amount of data: at most (minutes in the span) x (100
segments) cells, so a group always fits in one task however large the
input grows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_regions(minutes: np.ndarray, segs: np.ndarray) -> np.ndarray:
    """Region id (index of its smallest cell by (minute, seg)) per cell."""
    n = len(minutes)
    order = np.lexsort((segs, minutes))
    parent = np.arange(n)

    def find(i):
        root = i
        while parent[root] != root:
            root = parent[root]
        while parent[i] != root:
            parent[i], i = root, parent[i]
        return root

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            # Keep the smaller (minute, seg) position as the root.
            if rank_of[ra] < rank_of[rb]:
                parent[rb] = ra
            else:
                parent[ra] = rb

    rank_of = np.empty(n, dtype=np.int64)
    rank_of[order] = np.arange(n)
    index = {(int(minutes[i]), int(segs[i])): i for i in range(n)}
    for i in range(n):
        m, s = int(minutes[i]), int(segs[i])
        for dm, ds in ((-1, -1), (-1, 0), (-1, 1), (0, -1)):
            j = index.get((m + dm, s + ds))
            if j is not None:
                union(i, j)
    return np.array([find(i) for i in range(n)])


def regions_of_group(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: one row per connected region of a group's cells."""
    xway, direction = key
    cells = cells.sort_values(["minute", "seg"], kind="stable")
    cells = cells.assign(region=label_regions(cells["minute"].to_numpy(),
                                              cells["seg"].to_numpy()))
    by_region = cells.groupby("region", sort=False)
    # Rows are sorted by (minute, seg), so a region's first row is its anchor.
    out = pd.DataFrame({
        "anchor_minute": by_region["minute"].first(),
        "anchor_seg": by_region["seg"].first(),
        "n_cells": by_region.size(),
        "first_minute": by_region["minute"].min(),
        "last_minute": by_region["minute"].max(),
        "min_seg": by_region["seg"].min(),
        "max_seg": by_region["seg"].max(),
        "n_reports": by_region["n"].sum(),
    }).reset_index(drop=True)
    out.insert(0, "dir", direction)
    out.insert(0, "xway", xway)
    return out
