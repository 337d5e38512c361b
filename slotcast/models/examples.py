"""Training examples for a single model and the histograms used to grow its trees.

Missing feature values sort below every number, so trees can distinguish them from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from slotcast.config import Boosting
from slotcast.schemas import LABEL

# Per-model memory budget for caching the row partitions produced by splits.
DIVISION_BYTES = 16 << 20


def value_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the columns to a float matrix, replacing nulls with negative infinity."""
    filled = (
        rows[name].cast(pa.float64(), safe=False).fill_null(-np.inf) for name in columns
    )
    return np.column_stack([column.to_numpy() for column in filled])


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


class Bins:
    """Histogram bins, indexed consecutively across all features.

    Splitting at a bin sends the rows above its ``threshold`` to the right child.
    """

    def __init__(self, upper_bounds: Sequence[Sequence[float]]) -> None:
        sizes = [len(bounds) for bounds in upper_bounds]
        self.count = sum(sizes)
        self.threshold = np.concatenate(upper_bounds)
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.last = np.cumsum(sizes) - 1
        self.first = self.last - sizes + 1

    def locate(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of every value in a rows-by-features matrix."""
        return np.column_stack(
            [
                first + np.searchsorted(self.threshold[first:last], column)
                for first, last, column in zip(self.first, self.last, values.T)
            ]
        )


class Histogram:
    """Buffer of per-bin sums for ``n_leaves`` leaves, reused across a model's trees.

    A weighted residual and its weight are packed into one complex number to sum both in one pass.
    """

    def __init__(self, bins: Bins, n_leaves: int) -> None:
        self._sums = np.zeros((n_leaves, bins.count), complex)
        self._parts = self._sums.view(float).reshape(n_leaves, -1, 2).transpose(0, 2, 1)
        self._totals = np.zeros(n_leaves, complex)
        first_feature = self._sums[:, : bins.last[0] + 1]
        self._sources = (first_feature.real, self._totals.real), (
            first_feature.imag,
            self._totals.imag,
        )
        self.cells = self._sums.ravel()
        self._bytes = self.cells.view(np.uint8)
        leaf_offsets = np.arange(0, self.cells.size, bins.count)
        self._restarts = np.add.outer(leaf_offsets, bins.first[1:]).ravel()
        self._restarted_leaf = self._restarts // bins.count

    def clear(self) -> None:
        """Zero all ``cells`` through a byte view, which is faster than filling complex values."""
        self._bytes.fill(0)

    def accumulate(self) -> np.ndarray:
        """Convert ``cells`` in place to cumulative residual and weight sums per leaf and feature.

        Each feature's bins sum to the leaf total, so subtracting that total at a feature's first
        bin resets the cumulative sum there.
        """
        for component, total in self._sources:
            np.add.reduce(component, axis=1, out=total)
        self.cells[self._restarts] -= self._totals[self._restarted_leaf]
        np.add.accumulate(self._sums, axis=1, out=self._sums)
        return self._parts


class LevelHistogram:
    """Cumulative residual and weight sums per leaf and bin at one depth of the current tree.

    All levels are prefixes of the same buffer, in leaf-major order. The ``left`` half of a level
    therefore aliases its parent level, and each half is contiguous.
    """

    def __init__(self, bins: Bins, sums: np.ndarray) -> None:
        self.sums = sums
        self.left, self.right = np.split(sums, [len(sums) // 2])
        self.histogram = Histogram(bins, len(self.right))
        self._counts = sums[:, 1, -1]
        self._lines = sums.reshape(-1, bins.count)
        self._line_nos = np.arange(len(self._lines)).reshape(-1, 2).T.copy()

    def occupied(self) -> np.ndarray:
        """Return a copy of the residual sums and row counts for the non-empty leaves."""
        return self._lines.take(self._line_nos.compress(self._counts, axis=1), axis=0)


class Division:
    """A split's right-child mask, plus the training ``rows`` and ``bins`` of its smaller side."""

    def __init__(self, right_mask: np.ndarray, train_bins: np.ndarray) -> None:
        train_right_mask = right_mask[: len(train_bins)]
        self.went_right = right_mask.astype(train_bins.dtype)
        self.right_is_smaller = 2 * np.count_nonzero(train_right_mask) < len(
            train_right_mask
        )
        (self.rows,) = (
            train_right_mask if self.right_is_smaller else ~train_right_mask
        ).nonzero()
        self.bins = train_bins.take(self.rows, axis=0).ravel()
        self.nbytes = self.went_right.nbytes + self.rows.nbytes + self.bins.nbytes


class TrainingExamples:
    """One model's binned rows and their current residuals.

    Rows are sorted so the model does not depend on shuffle order. All sums use the sorted order,
    since another order would change floating-point rounding and could flip near ties.
    """

    def __init__(self, rows: pa.Table, config: Boosting) -> None:
        matrix = value_matrix(rows, [*config.features, "weight", LABEL, "held_out"])
        matrix = matrix[np.lexsort(matrix.T)]
        values, (self._weight, label, held_out) = (
            matrix[:, :-3],
            matrix[:, -3:].T.copy(),
        )
        self._fitted = slice(np.count_nonzero(held_out == 0))
        subsets = self._fitted, slice(self._fitted.stop, None)
        self._subsets = [(subset, self._weight[subset].sum()) for subset in subsets]

        self.bins = Bins(
            [
                _bin_upper_bounds(column, config.max_bins)
                for column in values[self._fitted].T
            ]
        )
        self.mean_label = np.average(
            label[self._fitted], weights=self._weight[self._fitted]
        )
        self._residual = label - self.mean_label
        self._amounts = 1j * self._weight

        bins_by_row = self.bins.locate(values)
        self._n_features = len(config.features)
        self._cell_type = (
            np.uint16 if self.bins.count << config.depth <= 1 << 16 else np.intp
        )
        self._bins_by_feature = bins_by_row.T.astype(
            np.min_scalar_type(self.bins.count), "C"
        )
        self._fitted_bins = bins_by_row[self._fitted].astype(self._cell_type)
        self._root_cells = bins_by_row[self._fitted].ravel()
        self._root_counts = self._per_bin(self._weight)
        self._levels = [LevelHistogram(self.bins, np.empty((1, 2, self.bins.count)))]
        self._divisions: dict[int, Division] = {}
        self._room = DIVISION_BYTES

    def start_tree(self) -> None:
        """Assign all rows to the root. A row's leaf is stored as that leaf's histogram offset."""
        self._first_cell = np.zeros(len(self._weight), self._cell_type)
        self._depth = 0
        self._amounts.real = self._weight * self._residual

    def split(self, bin_idx: int) -> None:
        """Split every leaf, moving rows above ``bin_idx`` to the new upper half of the leaves."""
        self._division = self._divisions.get(bin_idx) or self._divide(bin_idx)
        self._parent_cells = self._first_cell[self._division.rows]
        self._first_cell += self._division.went_right * (self.bins.count << self._depth)
        self._depth += 1

    def left_sums(self) -> np.ndarray:
        """Compute cumulative residual sums and counts of the training rows per leaf and bin.

        Call once per level. Only the smaller side of the last split is summed; the other is derived
        by histogram subtraction. The next call overwrites the result.
        """
        if self._depth == len(self._levels):
            self._deepen()
        level = self._levels[self._depth]
        if not self._depth:
            root = level.histogram
            root.cells.real, root.cells.imag = (
                self._per_bin(self._amounts.real),
                self._root_counts,
            )
            level.sums[...] = root.accumulate()
        elif self._division.right_is_smaller:
            level.right[...] = self._add_up(self._division, level.histogram)
            level.left -= level.right
        else:
            level.right[...] = level.left
            level.left[...] = self._add_up(self._division, level.histogram)
            level.right -= level.left
        return level.sums.swapaxes(0, 1)

    def occupied_sums(self) -> np.ndarray:
        """Return a copy of the last ``left_sums``, excluding leaves with no training rows."""
        return self._levels[self._depth].occupied()

    def finish_tree(self, leaves: np.ndarray) -> tuple[float, float | None]:
        """Subtract leaf values from the residuals; return training and held-out (if any) RMSE."""
        self._residual -= leaves.take(self._first_cell // self.bins.count)
        squared_errors = self._weight * self._residual**2
        return tuple(
            np.sqrt(squared_errors[rows].sum() / n) if n else None
            for rows, n in self._subsets
        )

    def _deepen(self) -> None:
        """Grow the shared histogram buffer to hold one more tree level."""
        sums = np.concatenate([self._levels[-1].sums] * 2)
        self._levels = [
            LevelHistogram(self.bins, sums[: 1 << depth])
            for depth in range(self._depth + 1)
        ]

    def _divide(self, bin_idx: int) -> Division:
        """Partition rows at a bin. Splits often recur, so cache the result if the budget allows."""
        right_mask = self._bins_by_feature[self.bins.feature[bin_idx]] > bin_idx
        division = Division(right_mask, self._fitted_bins)
        if division.nbytes <= self._room:
            self._room -= division.nbytes
            self._divisions[bin_idx] = division
        return division

    def _per_bin(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.bins.count)
        np.add.at(sums, self._root_cells, values[self._fitted].repeat(self._n_features))
        return sums

    def _add_up(self, division: Division, histogram: Histogram) -> np.ndarray:
        """Build the smaller side's cumulative histogram. Cells index the bins across all leaves."""
        cells = self._parent_cells.repeat(self._n_features)
        cells += division.bins
        packed_stats = self._amounts[division.rows].repeat(self._n_features)
        histogram.clear()
        np.add.at(histogram.cells, cells.astype(np.intp), packed_stats)
        return histogram.accumulate()


def _bin_upper_bounds(column: np.ndarray, max_bins: int) -> Sequence[float]:
    distinct = np.unique(column)
    if len(distinct) <= max_bins:
        return distinct
    return [chunk[-1] for chunk in np.array_split(distinct, max_bins)]
