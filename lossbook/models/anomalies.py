"""Anomaly detection that flags groups for review before their reports are sent."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.analytics.book import QUARTERS_PER_YEAR
from lossbook.operators.families import first_families, filter_not_null
from lossbook.operators.skew import lookup_join
from lossbook.rules import REPORT_YEARS
from lossbook.session import materialize

# Scales for the asinh transform: changes are effectively absolute below these values and relative above them.
_SMOOTHING_CONSTANTS = {
    "premium": 100,
    "loss_ratio": 0.5,
    "uses": 5,
    "uses_per_premium": 0.005,
}
# Measures that can be scored without history, and their priors for groups that also have no peers.
_PRIOR_VALUES = {"loss_ratio": 0.7, "uses_per_premium": 0.005}
_PRIOR_SPREAD = 0.3

# Peer group levels, from broadest to narrowest: the grouping columns, the fraction trimmed from each tail when
# estimating spread, and the peer count at which a level has the same weight as all broader levels combined.
_PEER_GROUP_LEVELS = (
    ([], 0.1, 10),
    ([], 0.05, 30),
    (["lob"], 0.05, 30),
    (["lob", "size_band"], 0.05, 30),
)
# Floor the spread so that low variance among peers does not make a change of a few percent an outlier.
_MIN_SPREAD = 0.1


def unusual_experience(
    experience: DataFrame,
    utilization: DataFrame,
    members: DataFrame,
    year: int,
    min_score: float = 3.5,
    history_years: int = REPORT_YEARS,
) -> DataFrame:
    """Flag outliers in premium, loss ratio or utilization for each group and line with activity in ``year``.

    When ``basis`` is ``history``, ``value`` is compared with the group's baseline (``usual_value``) over
    the previous ``history_years``. That change is then compared with its peers' changes, so line-wide
    trends are not flagged. A group without history is compared with its peers' levels instead (basis
    ``peers``). ``score`` is a robust z-score. Peers are groups with the same line and order of magnitude
    of premium; the fewer there are, the more the estimates shrink towards the line and then the book.

    Years with fewer than four billed quarters are annualised, so joining or leaving is not flagged.
    Claims without premium are compared with the baseline premium. Utilization is attributed to the year
    it was loaded. ``grpuid`` is the group's first family, if it has one.
    """
    changes = materialize(
        _compute_changes(
            _aggregate_group_lines(experience, utilization, year, history_years)
        )
    )
    estimates = changes.withColumns(
        {"centre": F.lit(0.0), "spread": F.lit(_PRIOR_SPREAD)}
    )
    for group_cols, tail_fraction, half_credibility_peers in _PEER_GROUP_LEVELS:
        estimates = _shrink_towards_peers(
            estimates,
            changes,
            ["measure", "basis", *group_cols],
            tail_fraction,
            half_credibility_peers,
        )
    outliers = estimates.selectExpr("*", "(change - centre) / spread AS score").filter(
        F.abs("score") >= min_score
    )
    return (
        outliers.filter("is_judged")
        .join(first_families(members), "grpnum", "left")
        .selectExpr(
            "grpnum",
            "grpuid",
            "lob",
            f"{year:d} AS expyr",
            "measure",
            "basis",
            "value",
            "if(basis = 'history', usual_value, small * sinh(asinh(usual_value / small) + centre)) AS usual_value",
            "if(score > 0, 'high', 'low') AS direction",
            "score",
            "peer_count",
        )
    )


def _shrink_towards_peers(
    estimates: DataFrame,
    changes: DataFrame,
    group_cols: list[str],
    tail_fraction: float,
    half_credibility_peers: int,
) -> DataFrame:
    """Shrink each row's ``centre`` and ``spread`` towards those of the peer group defined by ``group_cols``."""
    peer_stats = changes.groupBy(*group_cols).agg(
        F.expr("count(*) - 1 AS peer_count"),
        F.percentile_approx("change", [tail_fraction, 0.5, 1 - tail_fraction]).alias(
            "usual"
        ),
    )
    credibility = F.expr(
        f"pow(peer_count, 2) / (pow(peer_count, 2) + pow({half_credibility_peers}, 2))"
    )
    normal_quantile_range = 2 * NormalDist().inv_cdf(1 - tail_fraction)
    peer_spread = F.greatest(
        F.expr("usual[2] - usual[0]") / normal_quantile_range, F.lit(_MIN_SPREAD)
    )
    updated_cols = {
        "centre": F.col("centre") + credibility * F.expr("usual[1] - centre"),
        "spread": F.col("spread") * F.pow(peer_spread / F.col("spread"), credibility),
    }
    return (
        lookup_join(estimates.drop("peer_count"), peer_stats, group_cols)
        .withColumns(updated_cols)
        .drop("usual")
    )


def _aggregate_group_lines(
    experience: DataFrame, utilization: DataFrame, year: int, history_years: int
) -> DataFrame:
    """Aggregate premium, claims and uses per group and line for ``year``, with nullable ``usual_`` baselines."""
    facts = experience.unionByName(
        utilization.withColumn("expyr", F.year("loadts")), allowMissingColumns=True
    )
    yearly_totals = (
        filter_not_null(facts, "grpnum", "lob")
        .filter(F.col("expyr").between(year - history_years, year))
        .groupBy("grpnum", "lob", "expyr")
        .agg(
            F.expr("double(sum(earnedprem)) AS premium"),
            F.expr("double(coalesce(sum(incclaims), 0)) AS claims"),
            F.expr("double(coalesce(sum(utilization), 0)) AS uses"),
            F.expr(
                "bit_count(bit_or(shiftleft(1, quarter(incurreddate))) FILTER (WHERE earnedprem > 0)) AS billed"
            ),
        )
    )
    annualization_factor = f"coalesce({QUARTERS_PER_YEAR} / billed, 1)"
    period_filters = {"": f"expyr = {year:d}", "usual_": f"expyr < {year:d}"}
    return yearly_totals.groupBy("grpnum", "lob").agg(
        *(
            F.expr(
                f"avg({name} * {annualization_factor}) FILTER (WHERE {period_filter} AND (premium > 0 OR {name} > 0))"
            ).alias(prefix + name)
            for prefix, period_filter in period_filters.items()
            for name in ("premium", "claims", "uses")
        )
    )


def _compute_changes(group_lines: DataFrame) -> DataFrame:
    """Compute the change from baseline per measure and basis. Rows where ``is_judged`` is false only serve as peers."""
    measures = group_lines.withColumns(
        {
            "exposure": F.expr(
                f"coalesce(premium, usual_premium, {_SMOOTHING_CONSTANTS['premium']})"
            ),
            "premium": F.expr("coalesce(premium, if(claims > 0, 0, NULL))"),
            # Late-arriving utilization is still loaded after a group leaves, so ignore it when below the baseline.
            "uses": F.expr(
                "if(premium IS NULL AND claims IS NULL AND uses < usual_uses, NULL, uses)"
            ),
        }
    ).selectExpr(
        "*",
        "claims / exposure AS loss_ratio",
        "usual_claims / usual_premium AS usual_loss_ratio",
        "uses / exposure AS uses_per_premium",
    )
    stack_rows = [
        f"'{name}', 'history', {name}, usual_{name}, {_SMOOTHING_CONSTANTS[name]}D, true"
        for name in ("premium", "loss_ratio", "uses")
    ]
    stack_rows += [
        f"'{name}', 'peers', {name}, {prior}D, {_SMOOTHING_CONSTANTS[name]}D, usual_premium IS NULL"
        for name, prior in _PRIOR_VALUES.items()
    ]
    return (
        measures.selectExpr(
            *(
                "grpnum",
                "lob",
                "floor(log10(coalesce(usual_premium, exposure))) AS size_band",
            ),
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, basis, value, usual_value, small, is_judged)",
        )
        .selectExpr("*", "asinh(value / small) - asinh(usual_value / small) AS change")
        .filter("change IS NOT NULL")
    )
