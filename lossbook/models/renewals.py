"""Claims forecast and high-loss risk models for each group's renewal year.

Both models train on renewals from the preceding ``training_years``. Features use only a renewal's
own premium and the preceding ``history_years`` of experience. To avoid target leakage, claims for
the prediction year are never model inputs; they are returned with the prediction for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics.book import group_years
from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.operators.families import first_families
from lossbook.operators.skew import lookup_join
from lossbook.rules import REPORT_YEARS
from lossbook.session import materialize

TRAINING_YEARS = 2
HISTORY_YEARS = 6

# Exponential decay factor applied to the weight of past experience per year of age.
_YEARLY_DECAY = 0.8
# Cap claims at this multiple of the line's level, since shock losses have little predictive value.
_LEVEL_CAP = 3
# Prior weights that shrink each level towards the average, in years of experience at typical premium.
_OWN_PRIOR = 1
_GROUP_PRIOR = 2
_SIBLING_PRIOR = 4
# A small L2 penalty keeps the fit well defined under collinearity or perfect separation.
_RIDGE = 1e-3
# Number of renewals at which a line's median scale factor gets 50% credibility.
_HALF_CREDIBILITY_RENEWALS = 30

_FORECAST_FEATURES = ("level_gap", "smallness")
_RISK_FEATURES = (
    "log_own",
    "log_group",
    "log_siblings",
    "log_line_ratio",
    "smallness",
    "high_loss_share",
)


def forecast_claims(
    experience: DataFrame,
    year: int,
    training_years: int = TRAINING_YEARS,
    history_years: int = HISTORY_YEARS,
) -> DataFrame:
    """Predict the claims of every group and line with positive premium in ``year``.

    A regression adjusts the group's historical claims level in the line using its size and its level
    across all lines. Claims are skewed, so the predicted mean is then scaled to the median, which
    minimises absolute error. Larger groups have less skewed claims and get a smaller adjustment.
    ``baseline_claims`` is premium times the line's loss ratio over the previous three years.
    """
    renewals = _build_renewal_features(experience, year, training_years, history_years)
    renewals = renewals.selectExpr("*", "group_level - own_level AS level_gap")
    is_training = f"renewal_year < {year:d} AND expected_claims > 0"
    training = renewals.filter(is_training).selectExpr(
        "*",
        f"{_capped_level_sql('incclaims / expected_claims')} - own_level AS label",
        "sqrt(expected_claims) AS weight",
    )
    correction = _fit_linear_predictor(
        training, _FORECAST_FEATURES, (-1, 1), family="gaussian", fitIntercept=False
    )
    scored = renewals.selectExpr(
        "*", f"expected_claims * greatest(own_level + {correction}, 0) AS mean_claims"
    )

    scales = materialize(
        _median_scales(scored.filter(f"{is_training} AND mean_claims > 0"))
    )
    return (
        scored.filter(f"renewal_year = {year:d}")
        .join(scales, "lob", "left")
        .selectExpr(
            "grpnum",
            "lob",
            *MONEY_COLUMNS,
            "earnedprem * line_ratio AS baseline_claims",
            "bround(mean_claims * pow(coalesce(scale, 1), smallness), 2) AS predicted_claims",
        )
    )


def high_loss_risk(
    experience: DataFrame,
    members: DataFrame,
    year: int,
    training_years: int = TRAINING_YEARS,
    history_years: int = HISTORY_YEARS,
) -> DataFrame:
    """Estimate the probability that claims exceed a positive premium in ``year``, using logistic regression."""
    renewals = _build_renewal_features(experience, year, training_years, history_years)
    renewals = _with_sibling_level(renewals, members).selectExpr(
        "*",
        "incclaims > earnedprem AS high_loss",
        "ln(own_level) AS log_own",
        "ln(group_level) AS log_group",
        "ln(sibling_level) AS log_siblings",
        "ln(greatest(expected_claims / earnedprem, 0.05)) AS log_line_ratio",
    )
    training = renewals.filter(f"renewal_year < {year:d}").selectExpr(
        "*", "double(high_loss) AS label", "1D AS weight"
    )
    risk = f"1 / (1 + exp(-{_fit_linear_predictor(training, _RISK_FEATURES, (0, 1), family='binomial')}))"
    return renewals.filter(f"renewal_year = {year:d}").selectExpr(
        "grpnum", "lob", "high_loss", f"bround({risk}, 6) AS risk"
    )


def _build_renewal_features(
    experience: DataFrame, year: int, training_years: int, history_years: int
) -> DataFrame:
    """Build one feature row per group, line and ``renewal_year`` with positive premium.

    Covers ``year`` and its training years. ``own_level`` is the group's historical claims in the line
    relative to the line average, and ``group_level`` is the same measure across all its lines. Both
    shrink towards 1 when history is sparse. ``smallness`` is 1 at the line's typical premium, and
    tends to 0 for larger premiums and to 2 for smaller ones.
    """
    first_renewal_year = year - training_years
    in_year_range = F.col("expyr").between(first_renewal_year - history_years, year)
    cells = (
        materialize(group_years(experience.filter(in_year_range)))
        .selectExpr(
            "*", f"explode(sequence({first_renewal_year:d}, {year:d})) AS renewal_year"
        )
        .selectExpr("*", "renewal_year - expyr AS age")
        .filter(f"age BETWEEN 0 AND {history_years:d}")
    )
    line_stats = materialize(_line_levels(cells))
    history_weight = (
        f"pow({_YEARLY_DECAY}, age - 1) * sqrt(earnedprem / typical_premium)"
    )
    yearly_levels = (
        cells.filter("earnedprem > 0")
        .join(line_stats, ["lob", "renewal_year"])
        .selectExpr(
            "*",
            f"if(age > 0 AND line_ratio > 0, {history_weight}, 0) AS weight",
            f"{_capped_level_sql('try_divide(incclaims, earnedprem * line_ratio)')} AS level",
        )
    )
    per_line = yearly_levels.groupBy("grpnum", *line_stats.columns).agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE age = 0) AS {name}")
            for name in MONEY_COLUMNS
        ),
        F.expr("sum(weight) AS history"),
        F.expr("sum(weight * level) AS levels"),
        F.expr("sum(if(incclaims > earnedprem, weight, 0)) AS high_losses"),
    )
    group_window = "OVER (PARTITION BY grpnum, renewal_year)"
    features = per_line.selectExpr(
        "grpnum",
        "lob",
        "renewal_year",
        *MONEY_COLUMNS,
        "line_ratio",
        "earnedprem * usual_ratio AS expected_claims",
        f"(levels + {_OWN_PRIOR}) / (history + {_OWN_PRIOR}) AS own_level",
        f"sum(levels) {group_window} AS group_levels",
        f"sum(history) {group_window} AS group_history",
        f"high_losses / (history + {_OWN_PRIOR}) AS high_loss_share",
        "coalesce(2 / (1 + sqrt(earnedprem / typical_premium)), 1) AS smallness",
    )
    group_level = f"(group_levels + {_GROUP_PRIOR}) / (group_history + {_GROUP_PRIOR}) AS group_level"
    return materialize(
        features.filter("earnedprem IS NOT NULL").selectExpr("*", group_level)
    )


def _with_sibling_level(renewals: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``sibling_level``: the historical claims level of the other renewing groups in the group's first family."""
    family_renewals = renewals.join(first_families(members), "grpnum", "left")
    family_totals = (
        family_renewals.dropDuplicates(["grpnum", "renewal_year"])
        .groupBy("grpuid", "renewal_year")
        .agg(
            F.expr("sum(group_levels) AS family_levels"),
            F.expr("sum(group_history) AS family_history"),
        )
    )
    level = f"(family_levels - group_levels + {_SIBLING_PRIOR}) / (family_history - group_history + {_SIBLING_PRIOR})"
    joined = lookup_join(
        family_renewals, family_totals, ["grpuid", "renewal_year"], "left"
    )
    return materialize(
        joined.selectExpr(*renewals.columns, f"coalesce({level}, 1) AS sibling_level")
    )


def _line_levels(cells: DataFrame) -> DataFrame:
    """Compute each line's typical premium and loss ratio over the years preceding each renewal year.

    ``usual_ratio`` falls back to the book-wide loss ratio for lines without positive premium.
    """
    recent_filter = f"FILTER (WHERE age BETWEEN 1 AND {REPORT_YEARS})"
    line_stats = cells.groupBy("lob", "renewal_year").agg(
        F.expr(f"double(sum(earnedprem) {recent_filter}) AS premium"),
        F.expr(f"double(sum(incclaims) {recent_filter}) AS claims"),
        F.expr(f"exp(avg(ln(earnedprem)) {recent_filter}) AS typical_premium"),
    )
    book_window = "OVER (PARTITION BY renewal_year)"
    book_ratio = f"greatest(try_divide(sum(claims) {book_window}, sum(premium) {book_window}), 0)"
    return line_stats.selectExpr(
        "lob",
        "renewal_year",
        "typical_premium",
        "if(premium > 0, claims / premium, 0) AS line_ratio",
        f"if(premium > 0, greatest(claims / premium, 0), {book_ratio}) AS usual_ratio",
    )


def _capped_level_sql(relative_claims: str) -> str:
    return f"least(greatest({relative_claims}, 0), {_LEVEL_CAP})"


def _fit_linear_predictor(
    training: DataFrame,
    features: Sequence[str],
    prior_labels: tuple[int, int],
    **model_params: object,
) -> str:
    """Fit a generalised linear model, and return its linear predictor as a SQL expression.

    The training set is augmented with a few pseudo-observations in which both ``prior_labels`` are
    equally likely regardless of the features, so the model can be fitted with little or no real data.
    """
    points = np.vstack([np.eye(len(features)), -np.eye(len(features))] * 2)
    columns = dict(zip(features, points.T)) | {
        "label": np.repeat(prior_labels, len(points) // 2).astype(float)
    }
    pseudo_rows = (
        training.sparkSession.createDataFrame(pa.table(columns))
        .withColumn("weight", F.lit(0.25))
        .coalesce(1)
    )
    augmented = training.select(*pseudo_rows.columns).union(pseudo_rows)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(augmented)
    model = GeneralizedLinearRegression(
        weightCol="weight", regParam=_RIDGE, **model_params
    ).fit(assembled)
    terms = (
        f"{float(coefficient)!r}D * {name}"
        for name, coefficient in zip(features, model.coefficients)
    )
    return f"({model.intercept!r}D + {' + '.join(terms)})"


def _median_scales(training: DataFrame) -> DataFrame:
    """Estimate each line's weighted median ratio of actual to mean claims at typical size, using a histogram."""
    outcome = _capped_level_sql(
        "pow(greatest(incclaims, 0) / mean_claims, 1 / smallness)"
    )
    histogram = training.groupBy("lob", F.expr(f"bround({outcome}, 2) AS outcome")).agg(
        F.expr("sum(sqrt(mean_claims) * smallness) AS weight"),
        F.expr("count(*) AS renewals"),
    )
    reaches_median = "2 * sum(weight) OVER (PARTITION BY lob ORDER BY outcome) >= sum(weight) OVER (PARTITION BY lob)"
    return (
        histogram.selectExpr("*", f"{reaches_median} AS past_half")
        .groupBy("lob")
        .agg(
            F.expr("min(outcome) FILTER (WHERE past_half) AS scale"),
            *totals("renewals"),
        )
        .selectExpr(
            "lob",
            f"1 + (scale - 1) * renewals / (renewals + {_HALF_CREDIBILITY_RENEWALS}) AS scale",
        )
    )
