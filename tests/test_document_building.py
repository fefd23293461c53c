"""Test that documents are built in their output partitions, from totals that are shuffled only once."""

from itertools import product

import pytest

from lossbook.data_folder import DataFolder
from lossbook.jobs import comparison
from lossbook.operators import packed_totals
from lossbook.plans import batch_plan, queries
from lossbook.plans.documents import build_documents
from lossbook.session import task_count
from lossbook.stores.archives import BatchArchive
from tests.support import (
    NOW,
    assert_same_rows,
    run_reference_query,
    make_control_row,
    get_physical_plan,
    posting,
    request,
    use,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def book_folder(tmp_path_factory):
    grpnums = ["a", "b", "c"]
    return write_tables(
        tmp_path_factory.mktemp("book"),
        group_control=[
            make_control_row(grpnum, grpuid) for grpuid, grpnum in enumerate(grpnums)
        ],
        experience=[
            *(
                posting(grpnum, 10, 4, year)
                for grpnum, year in product(grpnums, (2021, 2023, 2024))
            ),
            posting("a", 99, 99, lobdesc=None),
        ],
        utilization=[
            *(use(grpnum, "Exam", 2) for grpnum in grpnums),
            use("a", "Crown", 7),
            use("a", None, 99),
        ],
        report_requests=[
            request(1, grpnums, run_separate=True),
            request(2, ["a", "b"], thrudate="2023-12-31"),
        ],
    )


def test_rendered_columns_are_not_shuffled_before_write(spark, book_folder):
    data = DataFolder(spark, book_folder)
    documents = build_documents(data.prepare(), data.requested).repartition(
        task_count(spark), "report_name"
    )

    def iter_shuffled_columns(node):
        if node.nodeName() == "Exchange":
            yield from node.schema().fieldNames()
        for i in range(node.children().size()):
            yield from iter_shuffled_columns(node.children().apply(i))

    shuffled_columns = set(
        iter_shuffled_columns(
            documents._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert "grpuid" in shuffled_columns
    assert not shuffled_columns & {"html", "total_earnedprem", "total_utilization"}


@pytest.mark.parametrize(
    ("module", "bound"),
    [(batch_plan, "WIDE_REPORT_FAMILIES"), (packed_totals, "MAX_NUMBERED_CELLS")],
)
def test_reports_match_reference_above_size_threshold(
    spark, book_folder, monkeypatch, module, bound
):
    monkeypatch.setattr(module, bound, 1)
    assert_same_rows(
        queries.assemble_reports(spark, book_folder),
        run_reference_query(book_folder, "assemble_reports"),
    )


def test_comparison_aggregates_at_yearly_grain_or_coarser(spark, book_folder, output):
    data = DataFolder(spark, book_folder)
    run = comparison.StoredRun(
        BatchArchive(spark, output, NOW), data["report_requests"], data.tables
    )
    amounts, _, utilization = comparison._compute_intermediate_totals(run, run)
    assert values(amounts.filter("report_id = -1"), "set_id", "earnedprem") == [
        (1, 60),
        (2, 40),
    ]
    assert not [
        line
        for line in get_physical_plan(utilization).splitlines()
        if "Exchange" in line and "benefit" in line
    ]
    assert values(utilization.filter("report_id = -1"), "set_id", "utilization") == [
        (1, 13),
        (2, 11),
    ]
