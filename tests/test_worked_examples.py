"""Boundary tests for each business rule, using small datasets with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lossbook.analytics.development import completed_loss_ratios
from lossbook.catalog import discover_queries
from lossbook.functions.dates import to_clock_column
from lossbook.sources.tables import Tables
from tests.support import (
    NOW,
    make_control_row,
    posting,
    request,
    run,
    use,
    values,
    write_tables,
)

QUERIES = discover_queries()
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
LOOKBACK = 183 * DAY


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, *columns, **tables: values(
        QUERIES[name](spark, write_tables(tmp_path, **tables)), *columns
    )


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_rejects_default_start_date_before_year_one(ask):
    requests = [
        request(0, [], thrudate="0002-12-31"),
        request(1, [], thrudate="0003-1-1"),
        request(2, [], fromdate="0001-1-1", thrudate="0001-1-1"),
        request(3, [], fromdate="0000-1-1", thrudate="2024-1-1"),
    ]
    assert ask(
        "validate_requests",
        "set_id",
        "reject_reason",
        "fromdate",
        report_requests=requests,
    ) == [
        (0, "bad_date", None),
        (1, None, date(1, 1, 1)),
        (2, None, date(1, 1, 1)),
        (3, "bad_date", None),
    ]


def test_benefits_below_five_uses_are_grouped_into_other(ask):
    utilization = [
        use("a", "Exam", 1),
        use("b", "Exam", 2),
        use("a", "Crown", 4),
        use("a", "Void", -1),
        use("a", "Other", 7),
    ]
    control_rows = [
        make_control_row("a", 1),
        make_control_row("b", 1),
        make_control_row("b", 1),
    ]
    actual = ask(
        "book_utilization",
        "benefit",
        "utilization",
        "folded_benefits",
        group_control=control_rows,
        utilization=utilization,
    )
    assert actual == [("Exam", 5, 0), ("Other", 10, 2)]


def test_rollup_uses_ratio_of_sums_and_counts_distinct_groups(ask):
    postings = [
        posting("a", 100, 100),
        posting("a", 300, 0, 2023),
        posting(None, 0, 20, lob="VS"),
        posting("b", 9, 9, None),
    ]
    assert ask("book_rollup", experience=postings) == [
        ("lob", "DN", None, 400, 100, 0.25, 1),
        ("lob", "VS", None, 0, 20, None, 0),
        ("lob_year", "DN", 2023, 300, 0, 0, 1),
        ("lob_year", "DN", 2024, 100, 100, 1, 1),
        ("lob_year", "VS", 2024, 0, 20, None, 0),
        ("total", None, None, 400, 120, 0.3, 1),
        ("year", None, 2023, 300, 0, 0, 1),
        ("year", None, 2024, 100, 120, 1.2, 1),
    ]


def test_trend_windows_use_calendar_years_when_a_year_is_missing(ask):
    postings = [
        posting("a", 100, claims, year)
        for year, claims in ((2020, 10), (2021, 30), (2023, 90))
    ]
    columns = ("expyr", "loss_ratio", "prior_ratio", "three_year_ratio")
    actual = ask(
        "loss_ratio_trend",
        *columns,
        group_control=[make_control_row("a", 1)],
        experience=postings,
    )
    assert actual == [
        (2020, 0.1, None, 0.1),
        (2021, 0.3, 0.1, 0.2),
        (2023, 0.9, None, 0.6),
    ]


def test_worst_families_applies_minimum_premium_and_breaks_ties_by_id(ask):
    control_rows = [
        make_control_row("a", 7),
        make_control_row("c", 3),
        make_control_row("b", 3),
        make_control_row("small", 1),
    ]
    postings = [
        posting("a", 20_000, 10_000),
        posting("b", 5_000, 2_500),
        posting("c", 5_000, 2_500),
    ]
    postings += [posting("small", 9_999.99, 99_999), posting("a", 0, 99_999, 2022)]
    assert ask("worst_families", group_control=control_rows, experience=postings) == [
        ("DN", 1, 3, 10_000, 5_000, 0.5, "b"),
        ("DN", 2, 7, 20_000, 10_000, 0.5, "a"),
    ]


def test_cost_per_use_keeps_lines_of_business_from_either_table(ask):
    postings = [
        posting("a", 1, 30),
        posting("a", 1, 30),
        posting("a", 1, 5, lob="TL", inforcecerts=None),
    ]
    utilization = [
        use("a", "Exam", 1),
        use("a", None, 3),
        use("a", "Lens", 2, lob="VS"),
    ]
    assert ask(
        "cost_per_use",
        group_control=[make_control_row("a", 1)],
        experience=postings,
        utilization=utilization,
    ) == [
        (1, "DN", 60, 4, 2, 2_000, 15),
        (1, "TL", 5, 0, 0, None, None),
        (1, "VS", 0, 2, 0, None, 0),
    ]


def test_benchmark_uses_entire_book_and_requires_one_cent_of_expected_claims(ask):
    postings = [
        posting("a", 100, 20),
        posting("unlisted", 100, 80),
        posting("a", 100, 0, lob="VS"),
    ]
    tables = {
        "group_control": [make_control_row("a", 1)],
        "experience": postings,
        "report_requests": [request(1, ["a"])],
    }
    assert ask("request_benchmark", **tables) == [
        (1, "DN", 100, 20, 50, 0.4),
        (1, "VS", 100, 0, 0, None),
    ]


def test_claims_development_fills_missing_lags_through_latest_load(ask):
    loads = [
        (10, datetime(2023, 12, 1)),
        (30, datetime(2024, 4, 1) - TICK),
        (60, datetime(2024, 7, 1)),
    ]
    postings = [posting("a", 0, claims, loadts=load_ts) for claims, load_ts in loads]
    postings.append(posting("a", 0, 1, lob=None, loadts=datetime(2024, 10, 1)))
    actual = ask("claims_development", experience=postings)
    assert [row[2:] for row in actual] == [
        (0, 40, 40, 0.4),
        (1, 0, 40, 0.4),
        (2, 60, 100, 1),
        (3, 0, 100, 1),
    ]


def test_partial_quarter_uses_prior_quarter_development_factor(ask):
    loads = [
        (50, 10, datetime(2024, 2, 10)),
        (50, 30, datetime(2024, 3, 20)),
        (0, 20, datetime(2024, 5, 1)),
    ]
    postings = [
        posting("a", premium, claims, loadts=load_ts)
        for premium, claims, load_ts in loads
    ]
    postings.append(
        posting(
            "a", 50, 12, incurreddate=date(2024, 4, 1), loadts=datetime(2024, 5, 15)
        )
    )
    assert [
        row[2:] for row in ask("completed_loss_ratios", experience=postings)
    ] == approx_rows([(100, 60, 0.6, 1.0, 0.0, 0.6), (50, 12, 0.24, 6.0, 60.0, 0.72)])


def test_mid_quarter_projection_approximates_ultimate_claims(spark, large_folder):
    postings_df = Tables.in_folder(spark, large_folder)["experience"].filter(
        "lob IS NOT NULL"
    )
    completed_df = completed_loss_ratios(
        postings_df.filter(F.col("loadts") < to_clock_column(datetime(2022, 8, 15)))
    )
    projected_df = completed_df.filter("incurred_quarter = '2022-04-01'").selectExpr(
        "sum(incclaims + outstanding_claims)"
    )
    ultimate_df = postings_df.filter(
        "trunc(incurreddate, 'quarter') = '2022-04-01'"
    ).selectExpr("double(sum(incclaims))")
    assert projected_df.first()[0] == pytest.approx(ultimate_df.first()[0], rel=0.03)


def test_pools_only_claims_in_excess_of_pooling_point(ask):
    postings = [
        posting("a", 10_000, 25_000),
        posting("b", 10_000, 29_000),
        posting("unlisted", 20_000, 0),
    ]
    assert ask(
        "pooled_loss_ratios",
        group_control=[make_control_row("a", 1), make_control_row("b", 2)],
        experience=postings,
    ) == approx_rows(
        [
            (1, "DN", 10_000, 25_000, 2.5, 0, 1_000.0, 2.6),
            (2, "DN", 10_000, 29_000, 2.9, 4_000, 1_000.0, 2.6),
        ]
    )


PERSISTENCY_ROWS = [
    *(posting("stays", 300, 0, year) for year in (24, 2018, 2019, None)),
    *(posting("pauses", 100, 0, year) for year in (2018, 2025, 9999)),
]


def test_persistency_uses_first_year_as_baseline_and_excludes_out_of_range_years(ask):
    assert [
        row[1:] for row in ask("group_persistency", experience=PERSISTENCY_ROWS)
    ] == [
        (2018, 2, 0, 0, 0, None),
        (2019, 1, 0, 1, 100, 0.75),
        (2020, 0, 0, 1, 300, 0),
        (2025, 1, 1, 0, 0, None),
    ]


def test_null_and_out_of_range_years_are_reported_separately(ask):
    assert ask("stray_years", "expyr", "earnedprem", experience=PERSISTENCY_ROWS) == [
        (None, 300),
        (24, 300),
        (9999, 100),
    ]


def test_posting_loaded_at_submission_time_is_not_a_restatement(ask):
    loads = {
        1: NOW - DAY,
        2: NOW,
        4: NOW + TICK,
        8: NOW + 2 * DAY,
        16: NOW + 2 * DAY + TICK,
    }
    tables = {
        "group_control": [make_control_row("a", 1)] * 2,
        "experience": [
            posting("a", premium, 1, loadts=load_ts)
            for premium, load_ts in loads.items()
        ],
        "report_requests": [
            request(1, ["a"]),
            request(2, ["a"], submitted_ts=NOW - 9 * DAY),
        ],
    }
    actual = ask(
        "restated_requests",
        "set_id",
        "premium_then",
        "premium_now",
        "later_rows",
        **tables,
    )
    assert actual == [(1, 6, 62, 6), (2, 0, 62, 10)]


def test_experience_matrix_distinguishes_missing_data_from_zero(ask):
    tables = {
        "group_control": [make_control_row("a", 1)],
        "experience": [
            posting("a", 1_234.5, 617.25, 2023),
            posting("a", 0, None, 2025),
        ],
        "report_requests": [request(1, ["a"])],
    }
    assert ask(
        "experience_matrix",
        "measure_pos",
        "measure",
        "y2023",
        "y2024",
        "y2025",
        **tables,
    ) == [
        (1, "Earned Premium", "$1,234.50", None, "$0.00"),
        (2, "Incurred Claims", "$617.25", None, "$0.00"),
        (3, "Loss Ratio", "50.00%", None, "n/a"),
    ]


def test_recent_runs_includes_run_exactly_183_days_old(ask):
    run_log = [
        run("a", NOW - LOOKBACK - TICK),
        *[run("a", NOW - LOOKBACK)] * 2,
        run("a", NOW + DAY, None),
        run("a,b", NOW),
    ]
    actual = ask(
        "recent_runs",
        utilization_log=run_log,
        report_requests=[request(1, ["a", "a", "b"], report_type="?")],
    )
    assert actual == [(1, "a", 3, 1, NOW - LOOKBACK, NOW + DAY)]


def test_repeat_run_audit_flags_runs_exactly_183_days_apart(ask):
    run_log = [
        run("a", NOW - 2 * LOOKBACK - TICK),
        run("a", NOW - LOOKBACK, None),
        run("a", NOW, "bo"),
        run("a", NOW, "Zoe"),
    ]
    assert ask("repeat_run_audit", utilization_log=run_log) == [
        ("a", NOW, "Zoe", NOW - LOOKBACK, None, 1)
    ]


def test_reports_missed_warning_when_only_sibling_or_multi_group_runs_exist(ask):
    tables = {
        "group_control": [make_control_row("a", 1), make_control_row("b", 1, "a")],
        "utilization_log": [
            run("b", NOW - LOOKBACK),
            run("a, b", NOW - DAY),
            run("a", NOW - LOOKBACK - TICK),
        ],
        "report_requests": [
            request(1, ["a"]),
            request(2, ["b"]),
            request(3, ["a"], report_type="E"),
        ],
    }
    assert ask("missed_run_warnings", **tables) == [(1, 1, 2, NOW - DAY)]


def test_group_control_audit_counts_data_quality_issues_per_family(ask):
    control_rows = [
        *(make_control_row("a", 1), make_control_row("b", 1, "a")),
        *(
            make_control_row("c", 2, name=None),
            make_control_row("c", 2),
            make_control_row("shared", 2, "c"),
        ),
        *(
            make_control_row("shared", 3, system="ARC"),
            make_control_row(None, 3),
            make_control_row("a", None),
        ),
    ]
    assert ask("audit_group_control", group_control=control_rows) == [
        (1, 2, 2, 1, 0, 0, 0, True, True),
        (2, 3, 2, 2, 1, 1, 1, True, False),
        (3, 2, 1, 1, 0, 0, 1, False, False),
    ]


def test_unmatched_numbers_are_corrected_only_by_trimming_spaces_and_zero_padding(ask):
    control_rows = [
        make_control_row("0000000007", 1),
        make_control_row("0000000008", None),
    ]
    requests = [
        request(1, [None, " 7 ", "7\t", "8"]),
        request(2, ["0000000007", "00000000007"]),
    ]
    assert ask(
        "unmatched_numbers", group_control=control_rows, report_requests=requests
    ) == [
        (1, 1, " 7 ", "0000000007", True),
        (1, 2, "7\t", None, True),
        (1, 3, "8", None, True),
        (2, 1, "00000000007", None, False),
    ]


def test_equivalent_requests_match_on_families_report_type_and_years(ask):
    requests = [
        request(5, ["a"]),
        request(
            2,
            ["b", "a", "unknown"],
            fromdate="2023-12-31",
            thrudate="2025-1-1",
            title="Renewal",
        ),
        request(3, ["a"], thrudate="2024-12-31"),
        request(7, ["a"], thrudate="2020-1-1", report_type="u"),
        request(8, ["b"], report_type="U"),
        request(9, []),
    ]
    actual = ask(
        "equivalent_requests",
        group_control=[make_control_row("a", 1), make_control_row("b", 1)],
        report_requests=requests,
    )
    assert actual == [
        (2, 1, 2, 2),
        (3, 1, 3, 1),
        (5, 1, 2, 2),
        (7, 1, 7, 2),
        (8, 1, 7, 2),
        (9, 0, 9, 1),
    ]


def test_group_in_two_requested_families_is_double_counted(ask):
    tables = {
        "group_control": [
            make_control_row("a", 1),
            make_control_row("both", 1, "a"),
            make_control_row("old", 2, system="ARC"),
            make_control_row("both", 2, "old"),
        ],
        "experience": [
            posting("a", 100, 0),
            posting("both", 20, 0),
            posting("old", 3, 0),
        ],
        "report_requests": [request(1, ["a", "old"])],
    }
    assert ask("reconcile_report_totals", **tables) == [(1, 143, 120, 23, 123, 20)]


SMALL_COUNT_TABLES = {
    "group_control": [make_control_row("a", 1), make_control_row("b", 2)],
    "utilization": [
        use(group, benefit, count)
        for benefit, counts in {
            "Exam": (5, 1),
            "Crown": (4, 4),
            "X-ray": (5, 5),
            "Rare": (1, 1),
        }.items()
        for group, count in zip("ab", counts)
    ],
    "report_requests": [
        request(1, ["a", "b"], run_separate=True),
        request(2, ["a", "b"]),
    ],
}


def test_flags_disclosure_when_count_is_suppressed_in_only_one_family(ask):
    assert ask("small_count_disclosure", **SMALL_COUNT_TABLES) == [
        (1, "DN", "Dental", "Exam", 1, 1, 6)
    ]


def test_benefit_suppressed_in_any_family_is_grouped_into_other_in_every_report(ask):
    actual = ask(
        "protect_small_counts",
        "set_id",
        "report_id",
        "pos",
        "benefit",
        "utilization",
        **SMALL_COUNT_TABLES,
    )
    assert actual == [
        (1, report_id, *line)
        for report_id, xray_count, other_count in ((-1, 10, 16), (0, 5, 10), (1, 5, 6))
        for line in ((1, "X-ray", xray_count), (2, "Other", other_count))
    ]


def test_canonical_line_of_business_spelling_is_the_most_frequent(ask):
    postings = [
        posting("a", 1, 0),
        posting("a", 7, 0, lob=" dn"),
        posting("a", 1, 0, lob="VS"),
    ]
    actual = ask(
        "line_spellings", experience=postings, utilization=[use("a", "Exam", 1)]
    )
    assert actual == [(" dn", "Dental", 1, 0, 7, datetime(2024, 2, 1), "DN", "Dental")]


def test_premium_gaps_are_reported_only_between_billed_quarters(ask):
    amounts_by_quarter = {
        date(2023, 10, 1): (90, 1),
        date(2024, 1, 1): (0, 40),
        date(2024, 7, 1): (80, 2),
        date(2025, 1, 1): (0, 9),
    }
    postings = [
        posting("a", *amounts, incurreddate=quarter)
        for quarter, amounts in amounts_by_quarter.items()
    ]
    assert ask("premium_gaps", experience=postings) == [
        ("a", "DN", date(2024, 1, 1), 2, 90, 40)
    ]


def test_family_movements_classifies_each_membership_change_type(ask):
    tables = {
        "prior_group_control": [
            make_control_row("stays", 1),
            make_control_row("moves", 1),
            make_control_row("closes", 1),
            *[make_control_row("twice", 2)] * 2,
        ],
        "group_control": [
            make_control_row("stays", 1, system="WYN"),
            make_control_row("moves", 2),
            make_control_row("opens", 2),
            make_control_row("twice", 2),
        ],
        "experience": [
            posting("moves", 10, 4),
            posting("moves", 99, 0, 2022),
            posting("twice", 7, None),
        ],
    }
    assert ask("family_movements", **tables) == [
        (1, "closes", 1, 0, "closed", [], 0, 0),
        (1, "moves", 1, 0, "left", [2], -10, -4),
        (2, "moves", 0, 1, "joined", [1], 10, 4),
        (2, "opens", 0, 1, "new", [], 0, 0),
        (2, "twice", 2, 1, "relisted", [], -7, 0),
    ]


def test_renewal_rate_uses_completed_and_pooled_claims(ask):
    last_quarter = {
        "incurreddate": date(2025, 4, 1),
        "loadts": datetime(2025, 7, 1) - TICK,
    }
    claim = {
        "claim_id": 1,
        "grpnum": "a",
        "lob": "DN",
        "amount": Decimal(6_000),
    } | last_quarter
    tables = {
        "group_control": [make_control_row("a", 1), make_control_row("b", 2)],
        "experience": [
            # Claims double after the incurred quarter, giving a development factor of 2.
            *(
                posting(
                    None,
                    0,
                    5,
                    incurreddate=date(2022, 1, 1),
                    loadts=datetime(2022, month, 1),
                )
                for month in (1, 4)
            ),
            *(
                posting("a", 30_000, 12_000, **last_quarter),
                posting("b", 10_000, 1_000, **last_quarter),
            ),
            posting(
                "b",
                0,
                99_999,
                incurreddate=date(2025, 4, 1),
                loadts=datetime(2025, 7, 1),
            ),
        ],
        "large_claims": [
            claim,
            claim,
            claim | {"claim_id": None, "amount": Decimal(50_000)},
        ],
    }
    assert ask("renewal_rate_actions", **tables) == approx_rows(
        [
            (1, "DN", 30_000, 23 / 30, 0.65, 0.0, 0.65, -2 / 15),
            (2, "DN", 10_000, 0.3, 0.65, 0.0, 0.65, -2 / 15),
        ]
    )


def test_batch_comparison_attributes_changes_to_postings_period_and_members(ask):
    tables = {
        "prior_group_control": [
            make_control_row("a", 1),
            make_control_row("b", 2),
            make_control_row("c", 3, name="Was"),
            make_control_row("d", 4, name=None),
        ],
        "group_control": [
            make_control_row("a", 1),
            make_control_row("b", 1, "a"),
            make_control_row("c", 3, name="Is"),
            make_control_row("d", 4),
        ],
        "experience": [
            *(
                posting("a", premium, 0, year)
                for premium, year in ((1, 2022), (10, 2024))
            ),
            *(
                posting("a", premium, 0, year, loadts=NOW)
                for premium, year in ((100, 2024), (1_000, 2025))
            ),
            posting("b", 10_000, 0),
        ],
        "utilization": [use("a", "Exam", 2, loadts=NOW), use("b", "Exam", 30)],
        "report_requests": [
            request(0, ["a"]),
            *(
                request(set_id, [group_number], run_separate=True)
                for set_id, group_number in enumerate("bcd", start=1)
            ),
            request(4, ["a", "c"], report_type="?"),
        ],
    }
    attribution_columns = [
        f"{metric}_by_{cause}"
        for metric in ("earnedprem", "utilization")
        for cause in ("postings", "period", "members")
    ]
    null_attribution = [None] * 6
    assert ask(
        "compare_batches",
        "set_id",
        "grpuid",
        "change",
        "changed_families",
        *attribution_columns,
        **tables,
    ) == [
        (0, None, "totals", [], 100, 999, 10_000, 2, 0, 30),
        (1, None, "totals", [1, 2], 0, 0, 1_110, 0, 0, 2),
        (1, 1, "added", [1], *null_attribution),
        (1, 2, "removed", [2], *null_attribution),
        (2, None, "title", [3], *[0] * 6),
        (2, 3, "title", [3], *[0] * 6),
        (3, None, "status", [4], *null_attribution),
        (3, 4, "added", [4], *null_attribution),
        (4, None, "same", [3], *null_attribution),
    ]
