"""Long-only minimum-variance weights for each portfolio's existing holdings.

With S the covariance matrix plus a ridge term, minimising ``w'Sw`` over weights that sum to 1 reduces to minimising
``y'Sy / 2 - sum(y)`` over ``y >= 0``: the weights are ``y / sum(y)`` and the minimum variance is ``1 / sum(y)``.

The primal problem has one variable per holding. For a portfolio with more holdings than scenarios, the dual is solved
instead, which has one variable per scenario and only needs sums over the holdings. Those sums can be aggregated
across tasks, so there is no limit on portfolio size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, concat, lit

from foliowalk.operators.baskets import Columns, BasketBatch, map_shared
from foliowalk.operators.skew import join_lookup
from foliowalk.operators.vectors import to_lists
from foliowalk.risk.scenarios import ScenarioBook
from foliowalk.storage.workspace import literal_table, materialize

_SCHEMA = "portfolio_id bigint, ticker string, weight double, min_variance double"
_STATE_SCHEMA = "portfolio_id bigint, shared array<double>"
_TOLERANCE = 1e-9
_MAX_FULL_SWAPS = 5
_STEP_SIZES = np.append(1.0, 2 ** np.arange(3, -24, -0.25))
_MAX_STEPS = 1000


def min_variance_weights(book: ScenarioBook, ridge: float = 1e-6) -> DataFrame:
    """Return each exposure's ``weight`` and its portfolio's ``min_variance``; empty with fewer than two scenarios."""
    if book.n_scenarios < 2:
        return literal_table(book.amounts.sparkSession, [], _SCHEMA)
    solver = _DualNewtonSolver(book.n_scenarios, ridge)

    def solve_batch(batch: BasketBatch) -> Columns:
        returns = _scaled_centered_returns(batch)
        if returns.shape[1] > solver.n:
            raw_weights = solver.solve(returns)
        else:
            raw_weights = _solve_by_pivoting(
                returns @ returns.mT + ridge * np.eye(returns.shape[1])
            )
        return _normalize_weights(
            batch, raw_weights, raw_weights.sum(axis=1, keepdims=True)
        )

    weights = book.map(book.whole, solve_batch, _SCHEMA)
    return (
        weights
        if book.pieces is None
        else weights.union(_solve_distributed(book, solver))
    )


def _scaled_centered_returns(batch: BasketBatch) -> np.ndarray:
    """Center and scale the returns so that their dot products are sample covariances."""
    return (batch.vectors - batch.vectors.mean(axis=2, keepdims=True)) / np.sqrt(
        batch.vectors.shape[2] - 1
    )


def _normalize_weights(
    batch: BasketBatch, raw_weights: np.ndarray, total: np.ndarray
) -> Columns:
    return batch.per_holding(weight=raw_weights / total, min_variance=1 / total)


def _convergence_error() -> ArithmeticError:
    return ArithmeticError(
        f"the least-variance weights did not settle within {_MAX_STEPS} steps"
    )


def _solve_by_pivoting(covariances: np.ndarray) -> np.ndarray:
    """Solve a batch of problems by block principal pivoting (Judice and Pires, 1994).

    Each iteration solves for the holdings in the free set, then swaps the infeasible variables. When full swaps stop
    reducing the infeasible count, only the last infeasible variable is swapped, which guarantees termination.
    """
    n_problems, size, _ = covariances.shape
    raw_weights = np.zeros((n_problems, size))
    free_set = np.ones((n_problems, size), bool)
    min_infeasible = np.full(n_problems, size + 1)
    swaps_left = np.zeros(n_problems, int)
    unsolved = np.arange(n_problems)
    for _ in range(_MAX_STEPS * size):
        matrix = covariances[unsolved]
        is_free = free_set[unsolved]
        system = np.where(
            is_free[:, :, None] & is_free[:, None, :], matrix, np.eye(size)
        )
        solution = np.linalg.solve(system, is_free[:, :, None].astype(float))
        raw_weights[unsolved] = solution[:, :, 0]
        is_infeasible = np.where(
            is_free,
            solution[:, :, 0] < 0,
            (matrix @ solution)[:, :, 0] < 1 - _TOLERANCE,
        )

        n_infeasible = is_infeasible.sum(axis=1)
        swaps_left[unsolved] = np.where(
            n_infeasible < min_infeasible[unsolved],
            _MAX_FULL_SWAPS,
            swaps_left[unsolved] - 1,
        )
        min_infeasible[unsolved] = np.minimum(min_infeasible[unsolved], n_infeasible)
        is_last = np.cumsum(is_infeasible, axis=1) == n_infeasible[:, None]
        free_set[unsolved] ^= is_infeasible & (
            is_last | (swaps_left[unsolved, None] > 0)
        )
        unsolved = unsolved[n_infeasible > 0]
        if not len(unsolved):
            return raw_weights
    raise _convergence_error()


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("bhs,bs->bh", matrices, vectors)


class _DualNewtonSolver(NamedTuple):
    """Newton's method for a batch of dual problems.

    With x a holding's scaled, centered returns, each problem minimises ``ridge * |u|^2 + sum(max(0, 1 - x'u)^2)`` over
    points u of length ``n``. Each iteration needs two sums over the holdings: :meth:`curvature` for the Newton
    direction and :meth:`penalties` for the line search.
    """

    n: int
    ridge: float

    def amounts(self, returns: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Recover the unnormalized primal weights y from a dual point."""
        return np.maximum(1 - _batch_matvec(returns, point), 0) / self.ridge

    def curvature(self, returns: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Compute the flattened Gram matrix and sums of the returns of holdings with positive weight at ``point``."""
        active = returns * (_batch_matvec(returns, point) < 1)[:, :, None]
        return np.column_stack(
            [(active.mT @ active).reshape(len(point), -1), active.sum(axis=1)]
        )

    def direction(self, point: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Return the Newton direction: the step to the optimum for the current set of active holdings."""
        hessian = curvature[:, : -self.n].reshape(
            -1, self.n, self.n
        ) + self.ridge * np.eye(self.n)
        return np.linalg.solve(hessian, curvature[:, -self.n :, None])[:, :, 0] - point

    def penalties(
        self, returns: np.ndarray, point: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        """Return the squared hinge loss, summed over holdings, at each candidate step size."""
        slack = (
            1
            - _batch_matvec(returns, point)[:, :, None]
            - _batch_matvec(returns, direction)[:, :, None] * _STEP_SIZES
        )
        return (np.maximum(slack, 0) ** 2).sum(axis=1)

    def advance(
        self, point: np.ndarray, direction: np.ndarray, penalties: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Take the best line-search step and return the new point with a convergence flag."""
        candidates = point[:, None, :] + _STEP_SIZES[:, None] * direction[:, None, :]
        objective = self.ridge * (candidates**2).sum(axis=2) + penalties
        # Ties within rounding error go to the full step, listed first. The last step is near zero and signals convergence.
        is_best = objective <= objective.min(axis=1, keepdims=True) * (1 + 1e-13)
        return candidates[np.arange(len(point)), is_best.argmax(axis=1)], is_best[:, -1]

    def solve(self, returns: np.ndarray) -> np.ndarray:
        """Solve for the unnormalized weights y of portfolios whose holdings are all in memory."""
        point = np.zeros((len(returns), self.n))
        for _ in range(_MAX_STEPS):
            direction = self.direction(point, self.curvature(returns, point))
            point, converged = self.advance(
                point, direction, self.penalties(returns, point, direction)
            )
            if converged.all():
                return self.amounts(returns, point)
        raise _convergence_error()


def _solve_distributed(book: ScenarioBook, solver: _DualNewtonSolver) -> DataFrame:
    """Solve portfolios that span multiple baskets. Spark aggregates the sums, and ``shared`` holds each dual point."""
    n = solver.n

    def join_state(state: DataFrame) -> DataFrame:
        return join_lookup(
            book.pieces, state.select("portfolio_id", "shared"), "portfolio_id", "inner"
        )

    def append_sums(
        state: DataFrame, partial_agg: Callable[[BasketBatch], np.ndarray]
    ) -> DataFrame:
        """Sum ``partial_agg`` over each portfolio's baskets and append the result to its state vector."""
        sums = book.add_up(join_state(state), partial_agg).withColumnRenamed(
            "shared", "sums"
        )
        return state.join(sums, "portfolio_id").select(
            "portfolio_id", concat("shared", "sums").alias("shared")
        )

    def compute_direction(state_vectors: np.ndarray) -> Columns:
        point, curvature = np.split(state_vectors, [n], axis=1)
        return {
            "shared": to_lists(
                np.column_stack([point, solver.direction(point, curvature)])
            )
        }

    def take_step(state_vectors: np.ndarray) -> Columns:
        point, converged = solver.advance(*np.split(state_vectors, [n, 2 * n], axis=1))
        return {"shared": to_lists(point), "done": converged}

    def get_raw_weights(batch: BasketBatch) -> np.ndarray:
        return solver.amounts(_scaled_centered_returns(batch), batch.shared[:, :n])

    initial_state = {"shared": array_repeat(lit(0.0), n), "done": lit(False)}
    state = materialize(
        book.pieces.select("portfolio_id").distinct().withColumns(initial_state)
    )
    for _ in range(_MAX_STEPS):
        unsolved = state.filter(~col("done"))
        if unsolved.isEmpty():
            solved = join_state(
                append_sums(
                    state,
                    lambda batch: get_raw_weights(batch).sum(axis=1, keepdims=True),
                )
            )
            return book.map(
                solved,
                lambda batch: _normalize_weights(
                    batch, get_raw_weights(batch), batch.shared[:, n:]
                ),
                _SCHEMA,
            )
        with_curvature = append_sums(
            unsolved,
            lambda batch: solver.curvature(
                _scaled_centered_returns(batch), batch.shared
            ),
        )
        with_direction = materialize(
            map_shared(with_curvature, compute_direction, _STATE_SCHEMA)
        )
        with_penalties = append_sums(
            with_direction,
            lambda batch: solver.penalties(
                _scaled_centered_returns(batch), *np.split(batch.shared, 2, axis=1)
            ),
        )
        state = materialize(
            map_shared(
                with_penalties, take_step, f"{_STATE_SCHEMA}, done boolean"
            ).union(state.filter("done"))
        )
    raise _convergence_error()
