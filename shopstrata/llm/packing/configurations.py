"""Optimize how often each packing configuration is used, given a small number of distinct sizes.

Solves the configuration linear program by column generation (Gilmore and Gomory, 1961): the simplex
basis gives a dual price per size, and a knapsack finds configurations with negative reduced cost.
"""

import numpy as np

# Stop once the sequence count is within this relative gap of the optimum.
TOLERANCE = 2e-4
# Maximum pricing iterations. Every basis is feasible, so stopping early only affects optimality.
MAX_SEARCHES = 300

_EPSILON = 1e-9


def optimize_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts per size) and the fractional usage count of each."""
    # Perturb the demands to prevent the simplex from cycling between degenerate bases.
    perturbed_demands = (
        demands
        / demands.sum()
        * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    basis = _Basis(capacity // sizes, perturbed_demands)
    lower_bound = _matvec(perturbed_demands, sizes) / capacity
    for _ in range(MAX_SEARCHES):
        prices = np.maximum(basis.prices(), 0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(
            lower_bound,
            _matvec(perturbed_demands, prices) / _matvec(candidates, prices).max(),
        )
        if basis.uses.sum() <= lower_bound * (1 + TOLERANCE) or not basis.improve(
            candidates
        ):
            break
    return basis.configurations, np.maximum(basis.uses, 0) * demands.sum()


class _Basis:
    """A simplex basis: as many configurations as sizes, with usage counts that meet the demand."""

    def __init__(self, copies: np.ndarray, demands: np.ndarray):
        """Initialize with configurations that each contain a single size."""
        self.configurations = np.diag(copies)
        self.uses = demands / copies
        self._inverse = np.diag(1 / copies)

    def prices(self) -> np.ndarray:
        """Return the dual price per size, such that each basic configuration totals 1."""
        return self._inverse.sum(axis=1)

    def improve(self, candidates: np.ndarray) -> bool:
        """Pivot in candidates while they reduce the sequence count, and return whether any did."""
        gains = _matvec(candidates, self.prices()) - 1
        for num_pivots in range(len(gains)):
            best = gains.argmax()
            if gains[best] <= _EPSILON:
                return num_pivots > 0
            repriced, price_deltas = self._exchange(candidates[best])
            gains -= gains[best] * _matvec(candidates[:, repriced], price_deltas)
        return True

    def _exchange(self, entering: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pivot once. Return the repriced size indices and their price decrease per unit gain."""
        nonzero = np.flatnonzero(entering)
        direction = _matvec(self._inverse[nonzero].T, entering[nonzero])
        decreasing = np.flatnonzero(direction > 1e-7)
        leaving = decreasing[(self.uses[decreasing] / direction[decreasing]).argmin()]
        repriced = np.flatnonzero(np.abs(self._inverse[:, leaving]) > 1e-13)
        price_deltas = self._inverse[repriced, leaving] / direction[leaving]
        step = self.uses[leaving] / direction[leaving]
        direction[leaving] -= 1
        self.uses -= step * direction
        self._inverse[repriced] -= np.outer(price_deltas, direction)
        self.configurations[leaving] = entering
        return repriced, price_deltas


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute `matrix @ vector` without BLAS threads, which stall on small inputs under load."""
    return np.einsum("...i,i", matrix, vector)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-priced configuration that contains it."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        # Binary splitting: trying 1, 2, 4, ... copies in turn covers every possible count.
        size, price = int(sizes[item]), prices[item]
        while size <= capacity:
            new_values = best_values[:-size] + price
            improved = np.flatnonzero(new_values > best_values[size:] + _EPSILON)
            best_values[improved + size], last_item[improved + size] = (
                new_values[improved],
                item,
            )
            size, price = 2 * size, 2 * price
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[rows]]
        configurations[rows, items] += 1
        free_space[rows] -= sizes[items]
    return configurations
