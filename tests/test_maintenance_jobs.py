"""Tests for the jobs that maintain the yearly totals, run history and quarantine tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lossbook.jobs.experience_totals import (
    open_experience_totals,
    merge_load,
    split_quarterly_loads,
)
from lossbook.jobs.quarantine import quarantine_facts
from lossbook.jobs.run_recording import RunHistory, record_utilization_runs
from lossbook.operators.requests import validate_requests
from lossbook.operators.run_history import last_run_warning, last_runs
from lossbook.plans.book import Book
from lossbook.sources.tables import Tables
from lossbook.stores.commits import CommitFolder
from tests.support import (
    NOW,
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    make_control_row,
    posting,
    request,
    run,
    create_tables,
    use,
    values,
)


def test_merge_load_is_idempotent_after_failed_merge(spark, output):
    table = open_experience_totals(spark, output)
    late_df = create_dataframe(
        spark, "experience", [posting("a", None, 4), posting("b", 1, None)]
    )
    assert merge_load(
        table, "first", create_dataframe(spark, "experience", [posting("a", 10, 1)] * 2)
    )

    with pytest.raises(PySparkException, match="lost"):
        merge_load(
            table,
            "late",
            late_df.withColumn(
                "incclaims", F.raise_error("lost").cast("decimal(18,2)")
            ),
        )
    assert values(table.read(), "grpnum", "incclaims") == [("a", 2)]

    assert merge_load(table, "late", late_df)
    assert not merge_load(open_experience_totals(spark, output), "late", late_df)
    columns = ("grpnum", "earnedprem", "incclaims", "row_count", "load_count")
    assert values(table.read(), *columns) == [("a", 20, 6, 3, 2), ("b", 1, 0, 1, 1)]

    control_df = create_dataframe(
        spark, "group_control", [make_control_row("a", 1), make_control_row("b", 1)]
    )
    book_from_totals = Book(
        Tables.of(group_control=control_df, experience=table.read())
    )
    assert values(book_from_totals.experience, "earnedprem", "incclaims") == [(21, 6)]


def test_loads_are_split_by_calendar_quarter_skipping_empty_quarters(spark):
    timestamps = [
        datetime(2020, 5, 1),
        datetime(2025, 3, 31, 23, 59, 59, 999_999),
        datetime(2025, 10, 1),
    ]
    postings_df = create_dataframe(
        spark, "experience", [posting("a", 1, 1, loadts=ts) for ts in timestamps]
    )
    loads = [
        (name, values(load_df, "loadts"))
        for name, load_df in split_quarterly_loads(postings_df, datetime(2025, 1, 1))
    ]
    assert loads == [
        ("before-2025-01-01", timestamps[:1]),
        ("2025-Q1", timestamps[1:2]),
        ("2025-Q4", timestamps[2:]),
    ]


def test_run_recording_is_idempotent_and_triggers_warnings_in_later_batches(
    spark, output
):
    tables = create_tables(
        spark,
        utilization_log=[
            run("a", NOW, "batch"),
            run(None, None, None),
            run(None, None, None),
        ],
        report_requests=[
            request(1, ["a", "b", "b", None]),
            request(2, ["c"], report_type="E"),
        ],
    )
    history = RunHistory(spark, output)
    requests_df = tables["report_requests"]
    history.start_from(tables["utilization_log"])
    record_utilization_runs(history, requests_df, Book(tables), NOW)
    mtimes_before = get_file_mtimes(output)

    history.start_from(tables["utilization_log"])
    record_utilization_runs(history, requests_df, Book(tables), NOW)
    assert get_file_mtimes(output) == mtimes_before
    assert values(history.read(), "grplist") == [None, None, "a", "b"]

    later_requests_df = validate_requests(
        create_dataframe(spark, "report_requests", [request(7, ["b"])]),
        NOW + timedelta(days=9),
    )
    assert values(
        last_run_warning(later_requests_df, last_runs(history.read())),
        "set_id",
        "username",
    ) == [(7, "batch")]


def test_valid_rows_are_written_unchanged_and_invalid_rows_quarantined_with_reason(
    spark, output
):
    valid_rows = [posting("a", None, 1, lob="")] * 2
    tables = create_tables(
        spark,
        group_control=[
            make_control_row("a", 1),
            make_control_row("a", 2),
            make_control_row("orphan", None),
        ],
        experience=[
            *valid_rows,
            posting(None, 1, 1, lob=None),
            posting("orphan", 1, 1),
            posting("a", 1, 1, year=None),
        ],
        utilization=[use("a ", "Exam", 1), use("a", None, 1, lobdesc=None)],
    )
    summary_df = quarantine_facts(tables, output).filter("source_table = 'utilization'")
    assert values(summary_df, "verdict", "row_count") == [
        ("no_line", 1),
        ("unlisted", 1),
    ]

    experience_path = f"{CommitFolder(spark, output).live()[0].path}/experience"
    assert_same_rows(
        spark.read.parquet(f"{experience_path}/zone=usable/verdict=usable"), valid_rows
    )
    quarantined_df = spark.read.parquet(f"{experience_path}/zone=quarantine")
    assert values(quarantined_df, "grpnum", "verdict") == [
        (None, "no_number"),
        ("a", "no_year"),
        ("orphan", "unlisted"),
    ]
