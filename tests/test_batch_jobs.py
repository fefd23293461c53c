"""End-to-end tests for batch and upload jobs, from requests to stored documents and logs."""

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lossbook.functions.dates import to_clock_column
from lossbook.jobs import batch, queries, reissue
from lossbook.jobs.reissue import refresh_stale_reports
from lossbook.jobs.uploads import run_uploaded_batches
from lossbook.operators.requests import REJECTIONS, validate_requests
from lossbook.plans.batch_plan import prepare_batch
from lossbook.plans.book import FACT_TABLES, Book
from lossbook.plans.documents import ReportSettings, build_documents
from lossbook.plans.queries import render_reports
from lossbook.sources.tables import Tables
from lossbook.stores.archives import BatchArchive
from lossbook.stores.commits import CommitFolder
from lossbook.stores.documents import DocumentStore
from tests.pages import ParsedPage, build_report_name
from tests.support import (
    NOW,
    assert_same_rows,
    run_reference_query,
    get_file_mtimes,
    create_dataframe,
    make_control_row,
    posting,
    records,
    request,
    run,
    create_tables,
    use,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark):
    return create_tables(
        spark,
        group_control=[
            make_control_row("a", 1, name="Åse\n& Co"),
            make_control_row("b", 2, name="Bolt"),
        ],
        experience=[
            posting("a", 10, 5),
            posting("b", 20, 1),
            posting("b", 0, 0, loadts=NOW),
        ],
        utilization=[use("a", "Exam", 6)],
        utilization_log=[run("a", NOW - timedelta(days=183), None)],
        report_requests=[
            request(0, ["a", "b"], run_separate=True),
            request(1, ["a"], thrudate="soon"),
            *(request(set_id, ["a"], report_type="E") for set_id in range(2, 8)),
        ],
    )


@pytest.fixture(scope="module")
def unbroken(tables, tmp_path_factory):
    return batch.run_batch(
        tables["report_requests"], tables, NOW, str(tmp_path_factory.mktemp("unbroken"))
    )


def check_and_normalize_log(log):
    """Validate each entry's link and return the entries without ``report_key`` and ``report_link``."""
    for entry in log:
        name = build_report_name(
            entry["run_ts"], entry["set_id"], entry["title"], entry["report_id"]
        )
        assert entry["report_link"] == (
            f"/reports/{name}" if entry["status"] == "Success" else ""
        )
    return [
        {
            name: entry[name]
            for name in entry
            if name not in ("report_key", "report_link")
        }
        for entry in log
    ]


def test_batch_log_and_log_view_match_reference(spark, folder):
    log = records(queries.run_batch(spark, folder))
    assert_same_rows(
        check_and_normalize_log(log), run_reference_query(folder, "log_outcomes")
    )

    keys = {
        (row["set_id"], row["report_id"]): str(row["grpuid"])
        for row in run_reference_query(folder, "report_index")
    }
    keys |= {
        (row["set_id"], -1): row["report_key"]
        for row in run_reference_query(folder, "abbreviate_keys")
    }
    for entry in log:
        if entry["reason"] in REJECTIONS:
            assert (
                entry["report_key"].startswith('{"grpnums":')
                and entry["report_key"][30:] == "..."
            )
        else:
            assert entry["report_key"] == keys[entry["set_id"], entry["report_id"]]

    expected = [
        entry
        | {"report_key": "GUID: " * (entry["report_id"] >= 0) + entry["report_key"]}
        for entry in log
    ]
    columns = (
        "id",
        "report_key",
        "title",
        "report_link",
        "run_ts",
        "warning",
        "status",
        "reason",
    )
    assert values(queries.run_log_view(spark, folder)) == values(expected, *columns)


def test_each_upload_is_logged_with_its_own_timestamp(spark, folder):
    log = records(queries.run_uploaded_batches(spark, folder))
    assert_same_rows(
        check_and_normalize_log(log), run_reference_query(folder, "upload_log_outcomes")
    )


def test_fetched_documents_match_rendered_reports(spark, odd_folder):
    rendered = {
        row["set_id"]: row
        for row in records(render_reports(spark, odd_folder).filter("report_id = -1"))
    }
    expected = [
        {
            "set_id": row["set_id"],
            "report_name": build_report_name(NOW, row["set_id"], row["title"], -1),
            "found": row["status"] == "Success",
            **{
                name: rendered.get(row["set_id"], {}).get(name)
                for name in ("html", "table_count")
            },
        }
        for row in run_reference_query(odd_folder, "report_statuses")
    ]
    assert_same_rows(queries.store_and_fetch_reports(spark, odd_folder), expected)


def test_log_is_plain_json_and_links_to_every_document(unbroken):
    assert unbroken.folder.root.endswith("/250815-093000")
    lines = [
        line
        for path in Path(unbroken.folder.root).glob("*/log/*.json")
        for line in path.read_text().splitlines()
    ]
    entries = {entry["id"]: entry for entry in map(json.loads, lines)}
    assert entries["1-2"]["warnings"] == {
        "lastRun": "Report run on 2025-02-13T09:30:00.000000000 by None"
    }
    assert entries["2-0"]["error"] == REJECTIONS["bad_date"]
    assert entries["3-0"]["warnings"] == {}
    links = sorted(
        entry["report_link"]
        for entry in entries.values()
        if entry["status"] == "Success"
    )
    assert [
        f"/reports/{name}" for name in values(unbroken.documents.read(), "report_name")
    ] == links


def test_rerun_overwrites_only_its_own_batch(tables, output):
    requests = tables["report_requests"]
    other_batch = batch.run_batch(requests, tables, NOW + timedelta(seconds=1), output)
    mtimes_before = get_file_mtimes(other_batch.folder.root)
    batch.run_batch(requests, tables, NOW, output)

    strict_settings = ReportSettings(
        min_utilization=7, other_text="Rest", lookback_days=30
    )
    rerun = batch.run_batch(
        requests.filter("set_id = 0"), tables, NOW, output, strict_settings
    )
    assert values(rerun.inventory()) == [(0, "Success", 3, 3)]
    assert values(rerun.log(), "warnings") == [[], [], []]
    assert ParsedPage(
        rerun.documents.read().filter("report_id = 0").first().html
    ).tables[-1][1:] == [["Rest", "6"]]
    assert get_file_mtimes(other_batch.folder.root) == mtimes_before


def test_batch_resumed_after_crash_matches_uninterrupted_run(
    spark, tables, unbroken, output, monkeypatch
):
    def fail_log_write(log, path):
        raise ConnectionError("lost after the documents, before the log")

    requests = tables["report_requests"]
    partial_run = batch.resume_batch(
        requests, tables, NOW, output, parts=2, max_parts=1
    )
    partial_inventory = values(partial_run.inventory())
    partial_mtimes = get_file_mtimes(output)
    assert 0 < len(partial_inventory) < requests.count()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(batch, "write_run_log", fail_log_write)
        batch.resume_batch(requests, tables, NOW, output)
    assert values(BatchArchive(spark, output, NOW).inventory()) == partial_inventory

    tables_without_facts = tables.filtered(F.lit(False), *FACT_TABLES)
    resumed_run = batch.resume_batch(
        requests, tables_without_facts, NOW, output, parts=5
    )
    assert_same_rows(resumed_run.log(), unbroken.log())
    assert_same_rows(resumed_run.documents.read(), unbroken.documents.read())
    assert_same_rows(resumed_run.inventory(), unbroken.inventory())

    final_mtimes = get_file_mtimes(output)
    assert partial_mtimes.items() <= final_mtimes.items()
    batch.resume_batch(requests, tables, NOW, output)
    assert get_file_mtimes(output) == final_mtimes


def test_resuming_completed_batch_is_noop(tables, unbroken):
    mtimes_before = get_file_mtimes(unbroken.folder.root)
    batch.resume_batch(
        tables["report_requests"], tables, NOW, str(Path(unbroken.folder.root).parent)
    )
    assert get_file_mtimes(unbroken.folder.root) == mtimes_before


def test_resume_rejects_changed_requests_or_settings(tables, unbroken, output):
    requests = tables["report_requests"]
    batch.resume_batch(requests.filter("set_id < 2"), tables, NOW, output, max_parts=0)
    with pytest.raises(ValueError, match="other requests or settings"):
        batch.resume_batch(requests, tables, NOW, output)
    with pytest.raises(ValueError, match="other requests or settings"):
        batch.resume_batch(
            requests,
            tables,
            NOW,
            str(Path(unbroken.folder.root).parent),
            ReportSettings(other_text="Rest"),
        )


def test_restricted_users_get_only_authorized_reports(spark, odd_folder):
    log = records(queries.run_restricted_batch(spark, odd_folder))
    report_types = {
        row["set_id"]: row["report_type"]
        for row in run_reference_query(odd_folder, "validate_requests")
    }
    failure = dict(
        status="Failure",
        reason="Could not run REPORTSET",
        earnedprem=0,
        incclaims=0,
        utilization=0,
    )
    expected = []
    for access, entry in itertools.product(
        "EU", run_reference_query(odd_folder, "log_outcomes")
    ):
        if entry["status"] == "Failure" or report_types[entry["set_id"]] == access:
            expected.append(entry | {"access": access})
        elif entry["report_id"] == -1:
            expected.append(entry | {"access": access} | failure)
    actual = check_and_normalize_log([entry | {"run_ts": NOW} for entry in log])
    assert values(actual) == values(expected, *actual[0])


def test_table_is_opened_only_when_a_request_needs_it(spark, tables, output, tmp_path):
    def open_table(name):
        opened_tables.add(name)
        return (
            Tables.in_folder(spark, str(tmp_path))[name]
            if name == "utilization"
            else tables[name]
        )

    opened_tables = set()
    requests = tables["report_requests"]
    log = batch.run_batch(
        requests.filter("set_id = 2"), Tables(open_table), NOW, output
    ).log()
    assert values(log, "status") == ["Success"] and opened_tables == {
        "group_control",
        "experience",
    }

    archive = batch.run_batch(
        requests.filter("set_id IN (0, 2)"), Tables(open_table), NOW, output
    )
    assert values(archive.log(), "set_id", "error") == [
        (0, "The table utilization cannot be read."),
        (2, ""),
    ]
    assert values(archive.documents.read(), "set_id") == [2]


def test_small_counts_are_suppressed_across_a_report_set(spark, output):
    tables = create_tables(
        spark,
        group_control=[
            make_control_row("a", 1),
            make_control_row("b", 2),
            make_control_row("old", 3, system="ARC"),
        ],
        utilization=[
            use("a", "Exam", 5),
            use("b", "Exam", 1),
            use("a", "Crown", 9),
            use("a", "X-ray", 7),
            use("old", "X-ray", 2),
        ],
        report_requests=[
            request(0, ["a", "b", "old"], run_separate=True),
            request(1, ["a"], run_separate=True),
        ],
    )
    archive = batch.run_batch(
        tables["report_requests"],
        tables,
        NOW,
        output,
        ReportSettings(protect_small_counts=True),
    )
    rendered = [
        ParsedPage(html).tables[-1][1:]
        for *_, html in values(archive.documents.read(), "set_id", "report_id", "html")
    ]
    assert rendered[:3] == [
        [["Crown", "9"], ["Other", "15"]],
        [["Crown", "9"], ["Other", "12"]],
        [["Other", "1"]],
    ]
    assert rendered[3:] == [[["Crown", "9"], ["X-ray", "7"], ["Exam", "5"]]] * 2


def test_member_documents_render_per_group_figures(spark, odd_folder):
    def member_key(row):
        return row["config_id"], row["set_id"], row["grpnum"]

    figures = sorted(
        run_reference_query(odd_folder, "legacy_group_reports"),
        key=lambda row: (row["lobdesc"], row["incurreddate"]),
    )
    documents = records(queries.legacy_member_documents(spark, odd_folder))
    headings = {
        member_key(row): row
        for row in run_reference_query(odd_folder, "legacy_member_headings")
    }
    assert sorted(map(member_key, documents)) == sorted(headings) != []
    for document in documents:
        page, heading = ParsedPage(document["html"]), headings[member_key(document)]
        lines = [line for line in figures if member_key(line) == member_key(document)]
        assert [document["title"]] == page.texts["h1"] == [heading["title"]]
        assert page.texts["p"] == [
            f"Group {heading['grpnum']}",
            f"{heading['fromdate']} through {heading['thrudate']}",
        ]
        assert page.texts["h2"] == sorted({line["lobdesc"] for line in lines})
        assert [
            (row[0], row[1], row[4]) for table in page.tables for row in table[1:]
        ] == [
            (
                str(line["incurreddate"]),
                f"${line['earnedprem']:,}",
                str(line["inforcecerts"]),
            )
            for line in lines
        ]
        assert (document["table_count"], document["line_count"]) == (
            len(page.tables),
            len(lines),
        )
        assert all(
            document[name] == sum(line[name] for line in lines)
            for name in ("earnedprem", "incclaims")
        )


def test_accepted_upload_writes_one_log_regardless_of_size(spark, tables, output):
    uploads = [
        {
            "upload_id": size,
            "file_name": "a.json",
            "uploaded_ts": NOW,
            "payload": json.dumps({"batchdata": [5] * size}),
        }
        for size in (0, 1_001)
    ]
    run_uploaded_batches(
        create_dataframe(spark, "batch_uploads", uploads), tables, output
    )
    logs = [
        json.loads(line)
        for path in Path(output).glob("*/log/*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted((log["upload_id"], len(log["log"])) for log in logs) == [
        (0, 0),
        (1_001, 1_001),
    ]


def test_uploads_are_deduplicated_by_id_not_payload(spark, tables, output):
    def make_upload(upload_id, file_name="a.json"):
        payload = json.dumps({"batchdata": [{"grpnums": "b"}, 5]})
        return {
            "upload_id": upload_id,
            "file_name": file_name,
            "uploaded_ts": NOW,
            "payload": payload,
        }

    run_uploaded_batches(
        create_dataframe(
            spark, "batch_uploads", [make_upload(1), make_upload(9, "a.txt")]
        ),
        tables,
        output,
    )
    archive = run_uploaded_batches(
        create_dataframe(spark, "batch_uploads", [make_upload(1), make_upload(2)]),
        tables,
        output,
    )

    assert values(archive.documents.read(), "upload_id", "report_name") == [
        (n, "250815-093000-0-bolt-0") for n in (1, 2)
    ]
    assert values(archive.receipts(), "upload_id", "refusal", "payload") == [
        (1, None, None),
        (2, None, None),
        (9, "bad_extension", make_upload(9)["payload"]),
    ]
    logs = [
        json.loads(line)
        for path in Path(output).glob("*/log/*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted(
        (log["upload_id"], [entry["status"] for entry in log["log"]]) for log in logs
    ) == [(n, ["Success", "Failure"]) for n in (1, 2)]


def test_only_stale_reports_are_reissued(spark, tables, output):
    late_postings = create_dataframe(
        spark,
        "experience",
        [posting("b", 0, 99, loadts=NOW), posting("a", 0, 9, year=2001, loadts=NOW)],
    )
    updated_tables = create_tables(
        spark,
        **{name: records(tables[name]) for name in ("group_control", "utilization")},
        experience=records(tables["experience"].union(late_postings)),
    )
    is_new = F.col("loadts") > to_clock_column(datetime(2025, 8, 1))
    book = Book(updated_tables)
    prior_book, delta_book = (
        Book(updated_tables.filtered(predicate, *FACT_TABLES))
        for predicate in (~is_new, is_new)
    )
    plan = prepare_batch(validate_requests(tables["report_requests"], NOW), book)
    store = DocumentStore(spark, output)
    store.store(build_documents(plan, prior_book))

    counts = refresh_stale_reports(store, plan, book, delta_book)
    assert values(counts.filter("reissued")) == [
        (0, -1, 2, 0, True),
        (0, 1, 2, 0, True),
    ]
    reissued_documents = spark.read.parquet(
        f"{CommitFolder(spark, output).live()[-1].path}/documents"
    )
    assert values(reissued_documents, "set_id", "report_id") == [(0, -1), (0, 1)]
    assert_same_rows(store.read(), build_documents(plan, book))


def test_reissue_aggregates_only_families_in_stale_reports(
    spark, tables, output, monkeypatch
):
    def spy_build_documents(plan, book, settings):
        aggregated_families.extend(values(book.experience, "grpuid"))
        return build_documents(plan, book, settings)

    aggregated_families, book = [], Book(tables)
    monkeypatch.setattr(reissue, "build_documents", spy_build_documents)
    validated = validate_requests(
        create_dataframe(
            spark, "report_requests", [request(1, ["a"]), request(2, ["b"])]
        ),
        NOW,
    )
    delta_book = Book(
        tables.filtered(F.col("loadts") == to_clock_column(NOW), *FACT_TABLES)
    )
    refresh_stale_reports(
        DocumentStore(spark, output),
        prepare_batch(validated, book, sections=()),
        book,
        delta_book,
    )
    assert aggregated_families == [2]


def test_reissue_from_stored_totals_does_not_rescan_old_facts(spark, tmp_path, output):
    control = [
        make_control_row("a", 1),
        make_control_row("a", 1),
        make_control_row("b", 2),
        make_control_row("c", 3),
    ]
    old = {
        "experience": [posting(grpnum, 10, 5) for grpnum in "abc"],
        "utilization": [use("a", "Exam", 2)],
    }
    new = {
        "experience": [posting("a", 1, 2), posting("a", 3, 4, year=2025)],
        "utilization": [use("a", "Exam", 1)],
    }
    requests = [request(1, ["a", "b"], run_separate=True), request(2, ["c"])]
    validated = validate_requests(
        create_dataframe(spark, "report_requests", requests), NOW
    )
    folder = write_tables(tmp_path / "tables", group_control=control, **old)
    prior_book = Book(Tables.in_folder(spark, folder)).narrowed_to(validated)
    plan = prepare_batch(validated, prior_book)
    store = DocumentStore(spark, output)
    store.store(build_documents(plan, prior_book))
    for name in FACT_TABLES:
        # Deliberately corrupt the old fact files so that any further read fails.
        Path(folder, f"{name}.parquet").write_text("unreadable")

    delta_book = Book(create_tables(spark, group_control=control, **new))
    counts = refresh_stale_reports(store, plan, prior_book.plus(delta_book), delta_book)
    assert values(counts.filter("reissued")) == [
        (1, -1, 4, 2, True),
        (1, 0, 4, 2, True),
    ]
    full_book = Book(
        create_tables(
            spark,
            group_control=control,
            **{name: old[name] + new[name] for name in FACT_TABLES},
        )
    )
    assert_same_rows(store.read(), build_documents(plan, full_book))
