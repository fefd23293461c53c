"""Per-group robust Mahalanobis distances based on minimum covariance determinant (MCD) estimates.

The MCD estimate is the mean and covariance of the most tightly clustered majority of a group's rows. It is computed
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each row's distance from the current
estimate, then refit on the nearest rows. Each step reduces the determinant. The algorithm runs from two
deterministic initial estimates, and the better result is then refitted on all rows it classifies as inliers.

Each step processes all groups at once using only DataFrame operations. Rows are pre-aggregated into distance bins
before the shuffle, so selecting the nearest rows never requires sorting a group, regardless of its size.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.session import materialize, materialize_and_measure, temporary_tables

_BINS_PER_DOUBLING = 16
_INLIER_QUANTILE = 0.975


@dataclass(frozen=True)
class CovarianceSettings:
    """Settings for MCD estimation.

    ``support`` is the fraction of a group used to fit the MCD; the remaining rows can be arbitrary outliers. Each
    group's estimate is shrunk toward the global estimate, with equal weights at ``half_trust_rows`` rows. Shrinkage
    decays with the square of the group size, so it stabilizes tiny groups without biasing larger ones. Iteration
    stops once a step reduces the log determinant by less than ``tolerance``.
    """

    support: float = 0.7
    half_trust_rows: int = 10
    tolerance: float = 0.01

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or self.tolerance <= 0:
            raise ValueError(
                "The support must be from 0.5 to below 1, and the tolerance positive."
            )


def add_robust_distances(
    df: DataFrame,
    group_key: Column,
    features: Sequence[Column],
    settings: CovarianceSettings = CovarianceSettings(),
) -> DataFrame:
    """Add each row's squared Mahalanobis ``distance`` from its group, or null if any feature is null.

    ``group_key`` is a non-empty array of strings. Scale each feature so that one unit is the smallest meaningful
    difference: 1 is added to its variance to keep the covariance invertible when a feature is nearly constant.
    """
    space = _FeatureSpace(len(features))
    feature_cols = [
        feature.cast("double").alias(name)
        for feature, name in zip(features, space.coordinates)
    ]
    features_df = df.select(
        F.struct("*").alias("row"), group_key.alias("group"), *feature_cols
    )
    with temporary_tables(df.sparkSession) as persist_result:
        # The empty group key identifies the global group, which contains all rows.
        points = (
            features_df.drop("row")
            .dropna()
            .withColumn("group", F.expr("explode(array(group, slice(group, 1, 0)))"))
        )
        raw_estimates = _run_concentration_steps(points, space, settings)
        estimates = persist_result(
            space.factorized(
                _shrink_estimates(
                    _reweight_estimates(points, raw_estimates, space, settings),
                    space,
                    settings,
                )
            )
        )
    return space.measured(_join_estimates(features_df, estimates, "left")).select(
        "row.*", "distance"
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape = dof / 2
    half_value = max(value, 1e-300) / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(1_000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) to six decimal places."""
    return (
        bisect_left(
            range(10**9), probability, key=lambda step: chi_square_cdf(step / 1e6, dof)
        )
        / 1e6
    )


class _FeatureSpace:
    """Linear algebra on columns prefixed ``x`` (point), ``m`` (mean), ``c`` (covariance) or ``l`` (Cholesky factor)."""

    def __init__(self, num_features: int):
        self.axes = range(num_features)
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.coordinates = [f"x{i}" for i in self.axes]
        self.means, self.covariances = [f"m{i}" for i in self.axes], [
            f"c{i}_{j}" for i, j in self.pairs
        ]
        self.moments = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self.axes}
        self.moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}

    def moment_sums(self) -> list[Column]:
        return [F.expr(f"sum({term}) AS {name}") for name, term in self.moments.items()]

    def estimated(self, sums: DataFrame, *keys: str) -> DataFrame:
        means = [f"s{i} / n AS m{i}" for i in self.axes]
        covariances = [
            f"s{i}_{j} / n - s{i} / n * s{j} / n AS c{i}_{j}" for i, j in self.pairs
        ]
        return sums.selectExpr(*keys, "n", *means, *covariances)

    def widened(self, estimates: DataFrame, fraction: float) -> DataFrame:
        """Apply the consistency correction for fitting on only the central ``fraction`` of a normal distribution."""
        factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, len(self.axes)), len(self.axes) + 2
        )
        return estimates.withColumns(
            {name: F.col(name) * factor for name in self.covariances}
        )

    def factorized(self, estimates: DataFrame) -> DataFrame:
        for j in self.axes:
            residuals = {
                i: " - ".join(
                    [f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
                )
                for i in self.axes[j:]
            }
            estimates = estimates.selectExpr(
                "*", f"sqrt(greatest({residuals.pop(j)}, 0D) + 1) AS l{j}_{j}"
            )
            estimates = estimates.selectExpr(
                "*",
                *(
                    f"({residual}) / l{j}_{j} AS l{i}_{j}"
                    for i, residual in residuals.items()
                ),
            )
        return estimates.selectExpr(
            "*",
            " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes) + " AS log_determinant",
        )

    def measured(self, points_with_estimates: DataFrame) -> DataFrame:
        df = points_with_estimates
        for i in self.axes:
            residual = " - ".join(
                [f"x{i} - m{i}", *(f"l{i}_{k} * z{k}" for k in range(i))]
            )
            df = df.selectExpr("*", f"({residual}) / l{i}_{i} AS z{i}")
        return df.selectExpr(
            "*", " + ".join(f"z{i} * z{i}" for i in self.axes) + " AS distance"
        )


def _join_estimates(
    points: DataFrame, estimates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each point to its group's estimates.

    Spark broadcasts materialized estimates when they are small, and otherwise splits skewed partitions. It skips the
    skew join optimization if the next aggregation can reuse the partitioning, so the join key is the group as JSON.
    """
    points, estimates = (
        df.withColumn("group_text", F.to_json("group")) for df in (points, estimates)
    )
    return points.drop("group").join(estimates, "group_text", how)


def _starts(points: DataFrame, space: _FeatureSpace) -> DataFrame:
    """Build two initial estimates: a classical one, and a median-centered sphere that is robust to outlier clusters."""
    classical = space.estimated(
        points.groupBy("group").agg(*space.moment_sums()), "group"
    ).drop("n")
    values = points.selectExpr(
        "group", f"posexplode(array({', '.join(space.coordinates)})) AS (axis, value)"
    )
    value_counts = values.groupBy(
        "group", "axis", F.rint("value").alias("value")
    ).count()
    medians = [
        F.expr(f"percentile(value, 0.5, count) FILTER (WHERE axis = {i}) AS m{i}")
        for i in space.axes
    ]
    spherical = (
        value_counts.groupBy("group")
        .agg(*medians)
        .withColumns(dict.fromkeys(space.covariances, F.lit(0.0)))
    )
    return classical.withColumn("start", F.lit(0)).unionByName(
        spherical.withColumn("start", F.lit(1))
    )


def _run_concentration_steps(
    points: DataFrame, space: _FeatureSpace, settings: CovarianceSettings
) -> DataFrame:
    """Run C-steps until all estimates converge, which is guaranteed because the log determinant is never negative."""
    active = materialize(
        space.factorized(_starts(points, space)).withColumn(
            "log_determinant", F.lit(math.inf)
        )
    )
    history = []
    while True:
        updated = space.factorized(_step(points, active, space, settings.support))
        updated = updated.withColumn(
            "is_moving",
            F.col("previous") - F.col("log_determinant") > settings.tolerance,
        )
        updated, metrics = materialize_and_measure(
            updated.hint("rebalance"), moving=F.count_if("is_moving")
        )
        history.append(updated)
        active = updated.filter("is_moving")
        if not metrics["moving"]:
            estimate = F.struct("log_determinant", *space.means, *space.covariances)
            best = (
                functools.reduce(DataFrame.union, history)
                .groupBy("group")
                .agg(F.min(estimate).alias("best"))
            )
            return best.select("group", "best.*").drop("log_determinant")


def _step(
    points: DataFrame, estimates: DataFrame, space: _FeatureSpace, support: float
) -> DataFrame:
    """Refit on the nearest rows (one C-step). The cutoff bin gets a fractional weight, so tied rows count equally."""
    keys = ["group", "start", "previous"]
    distances = space.measured(
        _join_estimates(
            points, estimates.withColumn("previous", F.col("log_determinant"))
        )
    )
    distance_bin = F.floor(F.log2(F.col("distance") + 1) * _BINS_PER_DOUBLING).alias(
        "ring"
    )
    bin_sums = distances.groupBy(*keys, distance_bin).agg(*space.moment_sums())
    window = Window.partitionBy(*keys)
    remaining_rows = (
        F.ceil(F.sum("n").over(window) * support)
        - F.sum("n").over(window.orderBy("ring"))
        + F.col("n")
    )
    support_bins = bin_sums.withColumn(
        "part", F.least(remaining_rows / F.col("n"), F.lit(1.0))
    ).filter("part > 0")
    sums = support_bins.groupBy(*keys).agg(
        *(F.expr(f"sum(part * {name}) AS {name}") for name in space.moments)
    )
    return space.estimated(sums, *keys)


def _reweight_estimates(
    points: DataFrame,
    raw_estimates: DataFrame,
    space: _FeatureSpace,
    settings: CovarianceSettings,
) -> DataFrame:
    """Compute reweighted estimates by refitting on all inliers, including those the raw MCD excluded."""
    corrected = materialize(
        space.factorized(space.widened(raw_estimates, settings.support))
    )
    distances = space.measured(_join_estimates(points, corrected))
    is_inlier = F.col("distance") <= chi_square_quantile(
        _INLIER_QUANTILE, len(space.axes)
    )
    sums = materialize(
        distances.groupBy("group", is_inlier.alias("is_ordinary")).agg(
            *space.moment_sums()
        )
    )
    return space.widened(
        space.estimated(sums.filter("is_ordinary"), "group"), _INLIER_QUANTILE
    )


def _shrink_estimates(
    estimates: DataFrame, space: _FeatureSpace, settings: CovarianceSettings
) -> DataFrame:
    global_estimate = estimates.filter("size(group) = 0").first()
    if global_estimate is None:
        return estimates
    weight = F.col("n") ** 2 / (F.col("n") ** 2 + settings.half_trust_rows**2)
    columns = space.means + space.covariances
    return estimates.withColumns(
        {
            name: weight * F.col(name) + (1 - weight) * global_estimate[name]
            for name in columns
        }
    )
