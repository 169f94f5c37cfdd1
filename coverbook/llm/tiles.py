"""Per-task computation of one tile of the product of a sparse incidence matrix and its transpose."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverbook.llm.arrays import segment_offsets, segment_ids, segment_positions

# Use dense multiplication for columns that fill more than this fraction of the tile (the dense/sparse cost per cell).
_DENSITY_THRESHOLD = 1 / 256
_STEP_CELLS = 2**21


@dataclass(frozen=True)
class _Entries:
    """The nonzero entries of a binary matrix in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    def within(self, column_mask: np.ndarray) -> "_Entries":
        """Select and reindex the columns in `column_mask`."""
        entry_mask = column_mask[self.columns]
        return _Entries(
            self.height,
            self.rows[entry_mask],
            segment_offsets(column_mask)[self.columns[entry_mask]],
        )

    def dense(self, start: int, width: int) -> np.ndarray:
        entry_mask = (self.columns >= start) & (self.columns < start + width)
        matrix = np.zeros((self.height, width), np.float32)
        matrix[self.rows[entry_mask], self.columns[entry_mask] - start] = 1
        return matrix


def compute_intersection_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two columns of sets."""
    members = [np.asarray(pc.list_flatten(sets)) for sets in (left_sets, right_sets)]
    distinct, member_ids = np.unique(np.concatenate(members), return_inverse=True)
    left, right = (
        _Entries(
            len(sets), segment_ids(np.asarray(pc.list_value_length(sets))), columns
        )
        for sets, columns in zip(
            (left_sets, right_sets), np.split(member_ids, [len(members[0])])
        )
    )
    pair_counts = np.bincount(left.columns, minlength=len(distinct)) * np.bincount(
        right.columns, minlength=len(distinct)
    )
    overlaps = np.zeros((left.height, right.height), np.int64)
    is_dense = pair_counts > overlaps.size * _DENSITY_THRESHOLD
    is_sparse = (pair_counts > 0) & ~is_dense
    _add_dense_overlaps(
        overlaps, left.within(is_dense), right.within(is_dense), int(is_dense.sum())
    )
    _add_sparse_overlaps(overlaps, left.within(is_sparse), right.within(is_sparse))
    return overlaps


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def _add_dense_overlaps(
    overlaps: np.ndarray, left: _Entries, right: _Entries, column_count: int
) -> None:
    step = max(_STEP_CELLS // (left.height + right.height), 1)
    for start in range(0, column_count, step):
        width = min(step, column_count - start)
        overlaps += (left.dense(start, width) @ right.dense(start, width).T).astype(
            np.int64
        )


def _add_sparse_overlaps(overlaps: np.ndarray, left: _Entries, right: _Entries) -> None:
    """Increment `overlaps` in place for each pair of left and right entries that share a column."""
    right_counts = np.bincount(right.columns)
    offsets = segment_offsets(right_counts)
    rows_by_column = right.rows[np.argsort(right.columns)]
    fanouts = right_counts[left.columns]
    split_points = np.searchsorted(
        np.cumsum(fanouts), np.arange(_STEP_CELLS, fanouts.sum(), _STEP_CELLS)
    )
    for rows, columns, fanout in zip(
        *(
            np.split(values, split_points)
            for values in (left.rows, left.columns, fanouts)
        )
    ):
        right_rows = rows_by_column[
            np.repeat(offsets[columns], fanout) + segment_positions(fanout)
        ]
        np.add.at(
            overlaps.reshape(-1), np.repeat(rows, fanout) * right.height + right_rows, 1
        )
