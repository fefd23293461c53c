"""Multiplicative rating factors, balanced by the method of marginal totals.

Fitted claims are the product of premium, a group factor and a line-year factor. Given the line-year
factors, each group factor has a closed form, so only the line-year factors are optimised, using
Newton's method. The Hessian is never formed: group data stays on the executors, which compute
Hessian-vector products for a block of directions in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics.book import group_years
from lossbook.functions.amounts import ratio
from lossbook.session import materialize

# Stop once a step's relative change to every fitted value is within this tolerance. Convergence is
# quadratic, so the remaining error is roughly the square of the tolerance.
CONVERGENCE_TOLERANCE = 0.01
DIRECTIONS_PER_PASS = 256

_LINE_YEAR = ["lob", "expyr"]
_MAX_ITERATIONS = 500
_MAX_LOG_STEP = 2.0
_EPSILON = 1e-12
_GROUPS_PER_PRODUCT = 1_000


def group_relativities(
    experience: DataFrame, directions_per_pass: int = DIRECTIONS_PER_PASS
) -> DataFrame:
    """Fit rating factors so that fitted and actual claim totals match for every group and line-year.

    Only cells with positive premium and claims are used. The fit converges in a few iterations even
    when lines share few groups. ``directions_per_pass`` trades memory for fewer passes and does not
    affect the result.
    """
    cells = materialize(
        group_years(experience).filter("earnedprem > 0 AND incclaims > 0")
    )
    factors = cells.groupBy(*_LINE_YEAR).agg(
        ratio("sum(incclaims)", "sum(earnedprem)").alias("line_year_factor"),
        F.expr("double(sum(incclaims)) AS claims"),
    )
    if line_years := factors.toArrow():
        factors = _fit_line_year_factors(cells, line_years, directions_per_pass)
    group_window = "OVER (PARTITION BY grpnum)"
    return cells.join(factors, _LINE_YEAR).selectExpr(
        *cells.columns,
        f"double(sum(incclaims) {group_window}) / sum(earnedprem * line_year_factor) {group_window} AS group_factor",
        "line_year_factor",
        "earnedprem * group_factor * line_year_factor AS fitted_claims",
    )


def _fit_line_year_factors(
    cells: DataFrame, line_years: pa.Table, directions_per_pass: int
) -> DataFrame:
    """Minimise the Poisson deviance over the logarithms of the line-year factors."""
    spark = cells.sparkSession
    keys = line_years.select(_LINE_YEAR)
    indexed_keys = spark.createDataFrame(
        keys.append_column("index", pa.array(range(len(keys))))
    )
    groups = materialize(
        cells.join(indexed_keys, _LINE_YEAR)
        .groupBy("grpnum")
        .agg(
            F.expr("double(sum(incclaims)) AS claims"),
            F.expr(
                "collect_list(struct(index, double(earnedprem) AS premium)) AS cells"
            ),
        )
        .select("claims", "cells.index", "cells.premium")
    )
    actual = line_years["claims"].to_numpy()
    scale = np.sqrt(actual)[:, None]
    probes = np.random.default_rng(0).normal(
        size=(len(actual), min(len(actual), directions_per_pass))
    )
    probes = np.linalg.qr(probes)[0] / scale

    log_factors = np.log(line_years["line_year_factor"].to_numpy())
    step = np.zeros_like(log_factors)
    best_cost = math.inf
    for _ in range(_MAX_ITERATIONS):
        trial = log_factors + step
        cost, fitted, hessian_products = _evaluate_objective(
            groups, np.exp(trial), probes
        )
        cost -= actual @ trial
        # Only backtrack on large steps: a small one cannot overshoot, and floating-point noise may hide its gain.
        if cost > best_cost and np.abs(step).max() > 0.1:
            step /= 2
            continue
        log_factors, best_cost = trial, cost
        step = _solve_block_krylov(
            lambda directions: _evaluate_objective(
                groups, np.exp(log_factors), directions / scale
            )[2]
            / scale,
            (actual - fitted)[:, None] / scale,
            hessian_products / scale,
        )
        step = (step / scale).ravel()
        # A cell's log fitted claims change by its line-year's step minus a weighted mean step, so the range bounds it.
        if np.ptp(step) <= CONVERGENCE_TOLERANCE:
            return spark.createDataFrame(
                keys.append_column(
                    "line_year_factor", pa.array(np.exp(log_factors + step))
                )
            )
        step /= max(1.0, np.abs(step).max() / _MAX_LOG_STEP)
    raise RuntimeError(
        f"The rating factors did not balance in {_MAX_ITERATIONS} steps."
    )


def _solve_block_krylov(
    matmul: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    initial_block: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric system in a block Krylov subspace, expanding it until the residual is negligible.

    The matrix is singular because group and line-year factors can be rescaled against each other.
    All search directions lie in its range, so the solution has no null-space component.
    """
    basis = products = np.zeros((len(rhs), 0))
    solution = np.zeros_like(rhs)
    candidates = initial_block
    while (directions := _orthonormalize(candidates, basis)).size:
        candidates = matmul(directions)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, candidates])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvecs = eigvecs[:, eigvals > _EPSILON]
        eigvals = eigvals[eigvals > _EPSILON, None]
        weights = eigvecs @ (eigvecs.T @ (basis.T @ rhs) / eigvals)
        solution = basis @ weights
        residual = rhs - products @ weights
        if np.linalg.norm(residual) <= 1e-9 * max(np.linalg.norm(rhs), 1):
            break
        candidates = np.hstack([candidates, residual / np.linalg.norm(residual)])
    return solution


def _orthonormalize(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``candidates`` against ``basis``. A second pass removes rounding error."""
    for threshold in (_EPSILON, 0.5):
        directions, singular_values, _ = np.linalg.svd(
            candidates - basis @ (basis.T @ candidates), full_matrices=False
        )
        candidates = directions[:, singular_values > threshold]
    return candidates


def _evaluate_objective(
    groups: DataFrame, factors: np.ndarray, directions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the groups' cost term, the fitted claims and the Hessian times ``directions`` in one pass.

    The Hessian is the sum over groups of ``claims * (diag(s) - outer(s, s))``, where ``s`` holds each
    line-year's share of the group's fitted claims.
    """
    vectors = np.hstack([np.ones((len(factors), 1)), directions])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cost, sums = 0.0, np.zeros_like(vectors)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_GROUPS_PER_PRODUCT):
                claims = chunk["claims"].to_numpy()
                factor_idx = chunk["index"].flatten().to_numpy()
                row_idx = np.repeat(
                    np.arange(len(chunk)), chunk["index"].value_lengths().to_numpy()
                )
                unique_idx, col_idx = np.unique(factor_idx, return_inverse=True)
                rated_premium = np.zeros((len(chunk), len(unique_idx)))
                rated_premium[row_idx, col_idx] = (
                    chunk["premium"].flatten().to_numpy() * factors[factor_idx]
                )
                exposure = rated_premium.sum(axis=1)
                weighted = rated_premium * (np.sqrt(claims) / exposure)[:, None]
                sums[unique_idx] += weighted.T @ (weighted @ vectors[unique_idx])
                cost += claims @ np.log(exposure)
        values = np.append(sums, cost)
        yield pa.record_batch(
            {"entry": np.flatnonzero(values), "value": values[values != 0]}
        )

    partial_sums = groups.mapInArrow(compute_partial_sums, "entry bigint, value double")
    merged = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(vectors.size + 1)
    total[merged["entry"].to_numpy()] = merged["value"].to_numpy()
    fitted, outer_terms = np.split(total[:-1].reshape(vectors.shape), [1], axis=1)
    return total[-1], fitted.ravel(), fitted * directions - outer_terms
