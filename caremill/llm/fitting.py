"""Shared utilities for fitting small models: a sparse matrix, the sigmoid function and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremill.llm.arrays import flag_run_starts, to_list_array, find_runs


class SparseRows(NamedTuple):
    """A sparse matrix with ``size`` rows in coordinate (COO) format, sorted by row and column."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    FIELDS = "columns array<int>, values array<float>"

    @classmethod
    def counting(cls, size: int, rows: np.ndarray, columns: np.ndarray) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_keys = np.sort(rows << 32 | columns)
        run_starts, counts = find_runs(flag_run_starts(packed_keys))
        return cls(
            size,
            packed_keys[run_starts] >> 32,
            packed_keys[run_starts] & 0xFFFFFFFF,
            counts,
        )

    @classmethod
    def from_lists(cls, table: pa.Table) -> SparseRows:
        """Rebuild a matrix from the list columns produced by ``to_lists``."""
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
        )
        columns, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
        )
        return cls(len(table), rows, columns.astype(np.int64), values)

    def to_lists(self) -> dict[str, pa.Array]:
        """Serialise the rows for Spark as Arrow list arrays, one per column in ``FIELDS``."""
        sizes = np.bincount(self.rows, minlength=self.size)
        return {
            "columns": to_list_array(sizes, self.columns),
            "values": to_list_array(sizes, self.values.astype(np.float32)),
        }

    def where(self, selection: np.ndarray) -> SparseRows:
        """Select entries by boolean mask or index array, preserving the row count."""
        return SparseRows(
            self.size,
            self.rows[selection],
            self.columns[selection],
            self.values[selection],
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the given per-entry weights by row."""
        return np.bincount(self.rows, weights, self.size)

    def to_unit_length(self, weights: np.ndarray) -> SparseRows:
        """Return a matrix with the given per-entry weights as values, L2-normalised by row."""
        return self._replace(
            values=weights / np.sqrt(self.row_sums(weights**2))[self.rows]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth objective, which returns its value and gradient, using L-BFGS with backtracking line search."""
    x = x0
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction = -_newton_step(gradient, history)
        slope = gradient @ direction
        if slope > -1e-10:
            break
        for step_size in 0.5 ** np.arange(30):
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value <= value + 1e-4 * step_size * slope:
                break
        delta_x = step_size * direction
        delta_grad = next_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        x = x + delta_x
        value = next_value
        gradient = next_gradient
    return x


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
