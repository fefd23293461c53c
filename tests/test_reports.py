"""Tests for batch planning, report assembly and rendering."""

from datetime import date

import pytest

from lossbook.operators.requests import validate_requests
from lossbook.plans import queries
from lossbook.plans.batch_plan import plan_batch
from lossbook.plans.book import Book
from lossbook.plans.rendering import Layout, render_reports
from lossbook.plans.reports import assemble_reports
from lossbook.session import materialize
from tests.pages import ParsedPage, build_report_name, slugify
from tests.support import (
    NOW,
    assert_same_rows,
    run_reference_query,
    make_control_row,
    posting,
    records,
    request,
    create_tables,
    use,
    values,
)

STANDARD_TAGS = set(
    "html head meta title style body h1 h2 p nav a table thead tbody tr th td".split()
)


def index_by_report(result):
    return {(row["set_id"], row["report_id"]): row for row in records(result)}


@pytest.fixture(scope="module")
def batch(spark):
    tables = create_tables(
        spark,
        group_control=[
            make_control_row("a1", 1, name="KEL'S (TV)"),
            make_control_row("a2", 1, head="a1"),
            make_control_row("a2", 1, head="a1", system="WYN", head_system="GEN"),
            make_control_row("b1", 2, name="BOLT"),
            make_control_row("old", 3, system="ARC"),
            make_control_row("nameless", 4, name=None),
        ],
        experience=[
            posting("a1", 1000, 500),
            posting("a2", 100, 0),
            posting("a1", 0, 10, year=2023),
            posting("a1", 7, 7, year=2022),
            posting("b1", 50, None, lobdesc="Dental Plan"),
            posting("old", 800, 500),
        ],
        utilization=[
            use("a1", "Crown", 3),
            use("b1", "Crown", 3),
            use("b1", "Other", 9),
            use("b1", "Exam", 5),
        ],
        report_requests=[
            request(1, ["a2"], title="Ignored"),
            request(2, ["b1", "a1", "old"], run_separate=True),
            request(3, ["unknown"], report_type="e"),
            request(4, ["a1", "nameless"], run_separate=True),
            request(5, None),
        ],
    )
    book = Book(tables)
    plan = plan_batch(validate_requests(tables["report_requests"], NOW), book)
    return plan, materialize(assemble_reports(plan, book))


@pytest.fixture(scope="module")
def reports(batch):
    return index_by_report(batch[1])


def test_failures_are_isolated_per_request(batch):
    assert values(batch[0].statuses, "set_id", "reason", "title", "report_count") == [
        (1, "", "KEL S ", 1),
        (2, "", "Multiple Groups", 3),
        (3, "", "Single Group", 1),
        (4, "Could not run REPORTSET", "Multiple Groups", 0),
        (5, "missing_grpnums", "Unknown Groups", 0),
    ]


def test_member_request_aggregates_whole_family_once_per_control_row(reports):
    report = reports[1, -1]
    assert (report["fromdate"], report["thrudate"]) == (
        date(2023, 1, 1),
        date(2025, 6, 30),
    )
    assert report["experience"] == [
        {
            "lob": "DN",
            "name": "Dental",
            "years": [2023, 2024],
            "earned_premium": ["$0.00", "$1,200.00"],
            "incurred_claims": ["$10.00", "$500.00"],
            "loss_ratio": ["n/a", "41.67%"],
        }
    ]


def test_legacy_system_family_is_in_totals_but_not_roster(reports):
    combined = reports[2, -1]
    assert [head["grpuid"] for head in combined["roster"]] == [1, 2]
    assert combined["experience"][0]["years"] == [2023, 2024, 2024]
    assert [
        reports[2, report_id]["control_totals"]["earnedprem"]
        for report_id in (-1, 0, 1)
    ] == [2050, 1200, 50]


def test_small_counts_roll_up_into_other_per_report(reports):
    def get_benefit_counts(report_id):
        return [
            tuple(record.values())
            for record in reports[2, report_id]["utilization"][0]["records"]
        ]

    assert get_benefit_counts(-1) == [("Crown", 6), ("Exam", 5), ("Other", 9)]
    assert get_benefit_counts(0) == [("Other", 3)]
    assert get_benefit_counts(1) == [("Exam", 5), ("Other", 12)]


def test_section_is_null_if_not_requested_and_empty_if_no_data(reports):
    report = reports[3, -1]
    assert (report["roster"], report["experience"], report["utilization"]) == (
        [],
        [],
        None,
    )


def test_report_names_are_built_from_timestamp_ids_and_title(spark, folder):
    expected = []
    for report in run_reference_query(folder, "report_index"):
        name = build_report_name(
            NOW, report["set_id"], report["title"], report["report_id"]
        )
        ids = {key: report[key] for key in ("set_id", "report_id")}
        names = {
            "slug": slugify(report["title"]),
            "report_name": name,
            "report_link": f"/reports/{name}",
        }
        expected.append(ids | names)
    assert len({row["report_name"] for row in expected}) == len(expected)
    assert_same_rows(queries.report_names(spark, folder), expected)


def iter_expected_tables(report):
    for section in report["experience"] or []:
        yield [
            ["", *map(str, section["years"])],
            ["Earned Premium", *section["earned_premium"]],
            ["Incurred Claims", *section["incurred_claims"]],
            ["Loss Ratio", *section["loss_ratio"]],
        ]
    roster_rows = [list(map(str, head.values())) for head in report["roster"]]
    yield [["System", "Group Number", "Group Name", "Group UID"], *roster_rows]
    for section in report["utilization"] or []:
        utilization_rows = [
            list(map(str, record.values())) for record in section["records"]
        ]
        yield [["Benefit Description", "Utilization Count"], *utilization_rows]


def test_rendered_html_matches_report_data(spark, folder):
    documents = index_by_report(queries.render_reports(spark, folder))
    expected = run_reference_query(folder, "assemble_reports")
    assert len(documents) == len(expected)
    for report in expected:
        document = documents[report["set_id"], report["report_id"]]
        page = ParsedPage(document["html"])
        sections = (report["experience"] or []) + (report["utilization"] or [])
        assert page.tags <= STANDARD_TAGS
        assert page.texts["h1"] == [report["title"]]
        assert page.texts["p"] == [f"{report['fromdate']} through {report['thrudate']}"]
        assert page.tables == list(iter_expected_tables(report))
        assert [name for name, _ in page.links] == [
            section["name"] for section in sections
        ]
        assert len({target[1:] for _, target in page.links} & page.ids) == len(sections)
        assert document["table_count"] == len(page.tables)
        assert document["cell_count"] == sum(
            len(row) for table in page.tables for row in table[1:]
        )


def test_renewal_letter_transposes_experience_tables(spark, odd_folder):
    letters = index_by_report(queries.render_custom_layout(spark, odd_folder))
    for report in run_reference_query(odd_folder, "assemble_reports"):
        page = ParsedPage(letters[report["set_id"], report["report_id"]]["html"])
        wide_tables = list(iter_expected_tables(report))[
            : len(report["experience"] or [])
        ]
        assert [table[1:] for table in page.tables] == [
            list(map(list, zip(*table)))[1:] for table in wide_tables
        ]
        assert len(page.texts.get("li", [])) == len(report["roster"])
        benefits = [
            record["benefit"]
            for section in report["utilization"] or []
            for record in section["records"]
        ]
        assert page.texts.get("dt", []) == benefits


def test_layout_overrides_only_specified_fragments(batch):
    layout = Layout.from_toml("page = '${title}in $$: $roster'")
    page = render_reports(batch[1].filter("set_id = 1"), layout).first().html
    assert (
        page
        == "KEL S in $: <tr><td>GEN</td><td>a1</td><td>KEL S </td><td>1</td></tr>\n"
    )


def test_unknown_placeholder_raises_before_execution(batch):
    with pytest.raises(ValueError, match="titel"):
        render_reports(batch[1], Layout.from_toml("page = '$titel'"))
