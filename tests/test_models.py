"""Tests for fitted models, compared with exact solutions and holdout data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lossbook.models import queries, segments
from lossbook.models.anomalies import unusual_experience
from lossbook.models.credibility import credibility_loss_ratios
from lossbook.models.relativities import group_relativities
from lossbook.models.renewals import forecast_claims, high_loss_risk
from lossbook.operators.families import family_members
from lossbook.sources.tables import Tables
from tests.support import (
    run_reference_query,
    create_dataframe,
    make_control_row,
    posting,
    query,
    records,
    create_tables,
    use,
    values,
)

CELL_KEY_COLUMNS = ["grpnum", "lob", "expyr"]


def table(rows):
    pdf = pd.DataFrame(records(rows))
    return pdf.astype(
        {name: float for name in ("earnedprem", "incclaims") if name in pdf}
    )


def fit_poisson_claims(cells):
    """Fit a Poisson regression on all factors jointly and return the fitted claims."""
    group, line_year = (
        cells.groupby(key).ngroup() for key in (["grpnum"], ["lob", "expyr"])
    )
    design = np.hstack(
        [pd.get_dummies(group, dtype=float), pd.get_dummies(line_year, dtype=float)]
    )
    fitted = cells.earnedprem.to_numpy()
    claims = cells.incclaims.to_numpy()
    for _ in range(200):
        scaled = design / np.sqrt(fitted @ design)
        step = (
            scaled
            @ np.linalg.lstsq(
                scaled.T * fitted @ scaled, (claims - fitted) @ scaled, rcond=1e-13
            )[0]
        )
        fitted = fitted * np.exp(step / max(1, np.abs(step).max() / 2))
        if np.abs(step).max() < 1e-4:
            return fitted
    raise AssertionError("the regression did not converge")


def check_relativities(result):
    cells = table(result)
    assert cells.groupby("grpnum").group_factor.nunique().max() == 1
    assert cells.groupby(["lob", "expyr"]).line_year_factor.nunique().max() == 1
    assert (cells[["group_factor", "line_year_factor"]] > 0).all(axis=None)
    np.testing.assert_allclose(
        cells.fitted_claims,
        cells.earnedprem * cells.group_factor * cells.line_year_factor,
    )
    np.testing.assert_allclose(
        cells.fitted_claims, fit_poisson_claims(cells), rtol=1e-3
    )


def test_relativities_match_exact_solution(spark, folder):
    result = records(queries.group_relativities(spark, folder))
    positive_cells = [
        cell
        for cell in run_reference_query(folder, "group_years")
        if cell["earnedprem"] > 0 and cell["incclaims"] > 0
    ]
    assert values(result, *CELL_KEY_COLUMNS, "earnedprem", "incclaims") == values(
        positive_cells
    )
    check_relativities(result)


def test_relativities_converge_for_weakly_connected_lines(spark):
    postings = [
        posting("big-dental", 10_000, 2_000),
        posting("big-life", 10_000, 9_000, lob="TL"),
        posting("link", 10, 9),
        posting("link", 10, 1, lob="TL"),
        posting("apart", 5, 50, lob="VS"),
    ]
    check_relativities(
        group_relativities(create_dataframe(spark, "experience", postings))
    )


@pytest.mark.parametrize("line_years", [4, 1_000, 1_001])
def test_weakly_connected_lines_converge_for_any_line_year_count(spark, line_years):
    vision_cells = [
        ("p", 2023, 100, 10),
        ("p", 2024, 110, 30),
        ("q", 2023, 110, 90),
        ("q", 2024, 100, 200),
    ]
    postings = [
        posting("d", 1e7, 2e6),
        posting("l", 1e7, 9e6, lob="TL"),
        posting("link", 10, 9),
        posting("link", 10, 1, lob="TL"),
        *(
            posting(group, premium, claims, year, lob="VS")
            for group, year, premium, claims in vision_cells
        ),
        *(
            posting(f"alone{number}", 10, 5, lob=f"line{number}")
            for number in range(line_years - 4)
        ),
    ]
    fitted_df = group_relativities(
        create_dataframe(spark, "experience", postings)
    ).where("grpnum = 'link'")
    assert values(fitted_df, "fitted_claims") == pytest.approx([1, 9], rel=1e-3)


def test_relativities_converge_with_fewer_directions_per_pass_than_line_years(spark):
    cells = [
        (group, year)
        for group in range(1, 6)
        for year in range(2018, 2024)
        if (group + year) % 5
    ]
    postings = [
        posting(str(group), group * 10 + year % 7, (group * year) % 13 + 1, year)
        for group, year in cells
    ]
    check_relativities(
        group_relativities(
            create_dataframe(spark, "experience", postings), directions_per_pass=2
        )
    )


def test_credibility_is_zero_with_insufficient_data_or_no_variance(spark):
    postings = [
        *(
            posting("only", 10, claims, year, lob="one group")
            for claims, year in ((1, 2023), (9, 2024))
        ),
        *(
            posting(group, 10, claims, lob="one year")
            for group, claims in (("a", 1), ("b", 9))
        ),
        *(
            posting(str(size), size * 3, size, year, lob="all alike")
            for size in (1, 7, 11)
            for year in (2023, 2024)
        ),
    ]
    for row in records(
        credibility_loss_ratios(create_dataframe(spark, "experience", postings))
    ):
        assert (row["credibility"], row["blended_ratio"]) == (0, row["line_ratio"])


def renewals(folder):
    cells = table(run_reference_query(folder, "group_years"))
    return (
        cells,
        cells[(cells.expyr == 2024) & (cells.earnedprem > 0)]
        .set_index(["grpnum", "lob"])
        .sort_index(),
    )


def test_every_renewal_has_baseline_and_finite_non_negative_forecast(spark, folder):
    cells, expected = renewals(folder)
    actual = (
        table(queries.forecast_claims(spark, folder))
        .set_index(["grpnum", "lob"])
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        actual[["earnedprem", "incclaims"]], expected[["earnedprem", "incclaims"]]
    )

    line_totals = (
        cells[cells.expyr.between(2021, 2023)]
        .groupby("lob")[["earnedprem", "incclaims"]]
        .sum()
    )
    loss_ratios = (line_totals.incclaims / line_totals.earnedprem).where(
        line_totals.earnedprem > 0
    )
    baseline = expected.earnedprem * loss_ratios.reindex(
        expected.index, level="lob"
    ).fillna(0)
    np.testing.assert_allclose(actual.baseline_claims, baseline)
    assert actual.predicted_claims.between(0, np.inf, inclusive="left").all()


def compute_error_ratio_to_baseline(forecast_df):
    forecast = table(forecast_df)
    errors = (
        forecast[["predicted_claims", "baseline_claims"]]
        .sub(forecast.incclaims, axis=0)
        .abs()
        .sum()
    )
    return errors.predicted_claims / errors.baseline_claims


def test_forecast_outperforms_baseline_on_holdout_year(spark, large_folder):
    assert (
        compute_error_ratio_to_baseline(queries.forecast_claims(spark, large_folder))
        < 0.8
    )


def test_forecast_outperforms_baseline_on_skewed_data(spark, large_folder):
    postings_df = Tables.in_folder(spark, large_folder)["experience"]
    skewed_df = postings_df.withColumn(
        "grpnum", F.expr("if(pmod(hash(loadts), 3) = 0, 'giant', grpnum)")
    )
    assert compute_error_ratio_to_baseline(forecast_claims(skewed_df, 2024)) < 0.85


def test_every_renewal_has_risk_score(spark, odd_folder):
    _, expected = renewals(odd_folder)
    actual = (
        table(queries.high_loss_risk(spark, odd_folder))
        .set_index(["grpnum", "lob"])
        .sort_index()
    )
    assert (
        actual.high_loss.to_dict()
        == (expected.incclaims > expected.earnedprem).to_dict()
    )
    assert actual.risk.between(0, 1).all()


def test_risk_score_auc_and_calibration_on_holdout_year(spark, large_folder):
    scores = table(queries.high_loss_risk(spark, large_folder))
    positives = scores.high_loss.sum()
    negatives = (~scores.high_loss).sum()
    auc = (
        scores.risk.rank()[scores.high_loss].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc > 0.78
    assert abs(scores.risk.mean() - scores.high_loss.mean()) < 0.03


def test_predictions_have_no_target_leakage(spark, tiny_folder):
    tables = Tables.in_folder(spark, tiny_folder)

    def predict(postings_df):
        risks_df = high_loss_risk(
            postings_df, family_members(tables["group_control"]), 2024
        )
        return values(
            risks_df.join(forecast_claims(postings_df, 2024), CELL_KEY_COLUMNS[:2]),
            *CELL_KEY_COLUMNS[:2],
            "risk",
            "predicted_claims",
        )

    altered_df = tables["experience"].withColumn(
        "incclaims", F.expr("if(expyr >= 2024, earnedprem * 5, incclaims)")
    )
    original_predictions = predict(tables["experience"])
    assert original_predictions and original_predictions == predict(altered_df)


def test_predictions_fall_back_to_defaults_without_history(spark):
    postings_df = create_dataframe(spark, "experience", [posting("new", 100, 500)])
    assert values(
        forecast_claims(postings_df, 2024), "baseline_claims", "predicted_claims"
    ) == [(0, 0)]
    members_df = family_members(create_dataframe(spark, "group_control", []))
    assert values(
        high_loss_risk(postings_df, members_df, 2024), "high_loss", "risk"
    ) == [(True, 0.5)]


def check_segments_and_get_distance_ratio(spark, folder):
    """Validate a dataset's segments and return the ratio of within-segment to within-line sum of squares."""
    utilization_rows = query(
        folder,
        """
        SELECT grpnum, lob, benefitdescription, sum(utilization)::BIGINT AS uses FROM utilization
        WHERE grpnum IS NOT NULL AND lob IS NOT NULL AND benefitdescription IS NOT NULL GROUP BY ALL HAVING uses > 0
        """,
    )
    counts = (
        pd.DataFrame(utilization_rows)
        .pivot(index=["grpnum", "lob"], columns="benefitdescription", values="uses")
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    mixes = counts.div(counts.sum(axis=1), axis=0)

    actual = (
        table(queries.benefit_mix_segments(spark, folder))
        .set_index(["grpnum", "lob"])
        .sort_index()
    )
    assert actual.utilization.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.segment.between(0, 3).all()
    assert (
        actual.segment.groupby(["lob", mixes.apply(tuple, axis=1)]).nunique().max() == 1
    )
    distances = (
        (mixes - mixes.groupby(["lob", actual.segment]).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(actual.distance, distances, atol=1e-12)
    return (
        distances.sum()
        / ((mixes - mixes.groupby("lob").transform("mean")) ** 2).to_numpy().sum()
    )


def test_segments_explain_most_benefit_mix_variance(spark, sample_folder):
    assert check_segments_and_get_distance_ratio(spark, sample_folder) < 0.45


@pytest.mark.parametrize("max_broadcast_shares", [0, 10**6])
def test_segments_handle_edge_case_rows(
    spark, odd_folder, monkeypatch, max_broadcast_shares
):
    monkeypatch.setattr(segments, "MAX_BROADCAST_SHARES", max_broadcast_shares)
    assert check_segments_and_get_distance_ratio(spark, odd_folder) < 1


def test_only_deviations_from_both_history_and_peers_are_flagged(spark):
    def make_group_year_rows(group, year):
        is_target_year = year == 2024
        premium = (2000 + 10 * group) * (9 if is_target_year and group == 1 else 1)
        # Group 2 is so large that it has no peers of similar size.
        premium *= 1_000 if group == 2 else 1
        # Claims double across the whole line of business, which alone should not flag any group.
        loss_ratio = (
            (0.3 + (group * year) % 7 / 100)
            * (2 if is_target_year else 1)
            * (8 if is_target_year and group == 2 else 1)
        )
        utilization = 0 if is_target_year and group == 3 else 40 + (group * year) % 5
        return (
            posting(str(group), premium, int(premium * loss_ratio), year),
            use(str(group), "Exam", utilization, loadts=datetime(year, 6, 1)),
        )

    postings, utilization_rows = zip(
        *(
            make_group_year_rows(group, year)
            for group in range(60)
            for year in range(2021, 2025)
        )
    )
    tables = create_tables(
        spark,
        experience=[*postings, posting("new", 9e6, 9e7)],
        utilization=utilization_rows,
    )
    members_df = family_members(
        create_dataframe(spark, "group_control", [make_control_row("2", 7)])
    )
    flagged_df = unusual_experience(
        tables["experience"], tables["utilization"], members_df, 2024
    )
    assert values(flagged_df, "grpnum", "grpuid", "measure", "direction") == [
        ("1", None, "premium", "high"),
        ("2", 7, "loss_ratio", "high"),
        ("3", None, "uses", "low"),
        ("new", None, "loss_ratio", "high"),
        ("new", None, "uses_per_premium", "low"),
    ]


@pytest.mark.parametrize("groups", [1, 19, 20])
def test_100x_claims_spike_is_flagged_for_any_group_count(spark, groups):
    def compute_claims(group, year):
        return (600 + (group * year) % 7 * 10) * (
            100 if (group, year) == (0, 2024) else 1
        )

    postings = [
        posting(str(n), 2_000, compute_claims(n, year), year)
        for n in range(groups)
        for year in range(2021, 2025)
    ]
    assert get_flagged_outliers(spark, postings) == [
        ("0", "loss_ratio", "history", "high")
    ]


def test_outlier_detection_covers_zero_premium_and_short_history(spark):
    stable = [
        posting(str(n), 2_000, 1_300 + n * year % 90, year)
        for n in range(3)
        for year in range(2021, 2025)
    ]
    unbilled = [
        *(posting("unbilled", 2_000, 1_300, year) for year in range(2021, 2024)),
        posting("unbilled", 0, 500_000),
    ]
    short_history = [
        posting("young", 2_000, 1_300, 2023),
        posting("young", 2_000, 90_000),
    ]
    single_year = [
        posting("new", 2_000, 20_000),
        posting("new and plain", 2_000, 1_400),
        posting("gone", 2_000, 1_300, 2023),
    ]
    assert get_flagged_outliers(
        spark, stable + unbilled + short_history + single_year
    ) == [
        ("new", "loss_ratio", "peers", "high"),
        ("unbilled", "loss_ratio", "history", "high"),
        ("unbilled", "premium", "history", "low"),
        ("young", "loss_ratio", "history", "high"),
    ]


def get_flagged_outliers(spark, postings):
    tables = create_tables(spark, experience=postings)
    flagged_df = unusual_experience(
        tables["experience"],
        tables["utilization"],
        family_members(tables["group_control"]),
        2024,
    )
    return values(flagged_df, "grpnum", "measure", "basis", "direction")


def test_flag_count_is_at_most_five_percent_of_renewals(spark, folder):
    assert queries.unusual_experience(spark, folder).count() <= 0.05 * len(
        renewals(folder)[1]
    )
