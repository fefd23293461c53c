"""Tests for streaming jobs across micro-batches, including restarts and crash recovery."""

import json
import uuid
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lossbook.session import materialize
from lossbook.stores.dated_rows import DatePartitionedTable
from lossbook.stores.keyed_table import KeyedTable
from lossbook.streaming.family_totals import FamilyExperience, UtilizationBuckets
from lossbook.streaming.job import read_table_stream
from lossbook.streaming.load_monitor import LoadMonitor
from lossbook.streaming.repeat_warnings import LastRuns, RequestWarnings
from lossbook.streaming.uploads import UploadedBatches
from tests.support import (
    NOW,
    create_arrow_table,
    get_file_mtimes,
    create_dataframe,
    make_control_row,
    posting,
    request,
    count_scanned_rows,
    run,
    create_tables,
    use,
    values,
)

DAY = timedelta(days=1)


class StreamingJobHarness:
    """Manage a streaming job's input and output directories, recreating the job on every start."""

    def __init__(self, spark, base_dir, job_class):
        self._spark = spark
        self._folder = base_dir
        self._job_type = job_class
        self._tables = create_tables(
            spark,
            group_control=[
                make_control_row("a", 1),
                make_control_row("b", 1, "a"),
                make_control_row("b", 1, "a", system="WYN"),
            ],
            experience=[posting("a", 10, 5)],
        )

    def deliver(self, **rows):
        """Write rows to the input directories, process all available data, and return the job's output."""
        job = self._job_type(self._spark, str(self._folder / "output"), self._tables)
        for table in job.inputs:
            (self._folder / table).mkdir(exist_ok=True)
        for table, new_rows in rows.items():
            pq.write_table(
                create_arrow_table(table, new_rows),
                self._folder / table / f"{uuid.uuid4().hex}.parquet",
            )
        streams = [
            read_table_stream(self._spark, str(self._folder / table), table)
            for table in job.inputs
        ]
        job.start(*streams).awaitTermination()
        return job.read()

    def crash_in(self, target_class, method_name, *, finish, **rows):
        """Ingest rows and inject a failure at a method's first call: after it if ``finish``, else before it."""
        original_method = getattr(target_class, method_name)

        def inject_failure(*args, **kwargs):
            if finish:
                original_method(*args, **kwargs)
            raise ConnectionError("the job is lost")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the job is lost"
        ):
            patch.setattr(target_class, method_name, inject_failure)
            self.deliver(**rows)


@pytest.fixture
def feed(spark, tmp_path):
    return lambda job_class: StreamingJobHarness(spark, tmp_path, job_class)


def test_micro_batch_replay_is_idempotent(feed):
    harness = feed(FamilyExperience)
    harness.deliver(
        experience=[
            posting("a", 100, None, 2018),
            posting("a", 1, 1, None),
            posting("unlisted", 1, 1),
        ]
    )
    harness.crash_in(
        FamilyExperience,
        "apply",
        finish=True,
        experience=[posting("b", None, 20, 2018, loadts=NOW)],
    )
    assert values(harness.deliver()) == [(1, "DN", "Dental", 2018, 100, 40, 0.4, NOW)]


def test_benefits_move_in_and_out_of_other_bucket_as_counts_change(feed):
    harness = feed(UtilizationBuckets)

    def ingest_and_collect(*rows):
        return values(
            harness.deliver(**({"utilization": rows} if rows else {})),
            "benefit",
            "utilization",
        )

    assert ingest_and_collect(use("a", "Exam", 3), use("a", "Crown", 6)) == [
        ("Crown", 6),
        ("Other", 3),
    ]
    assert ingest_and_collect(use("b", "Exam", 1)) == [("Crown", 6), ("Exam", 5)]
    harness.crash_in(
        KeyedTable, "merge", finish=True, utilization=[use("a", "Crown", -2)]
    )
    assert ingest_and_collect() == [("Exam", 5), ("Other", 4)]


def test_late_and_duplicate_runs_do_not_overwrite_latest_run(feed):
    harness = feed(LastRuns)
    future_ts = datetime(2099, 1, 1)
    harness.deliver(
        utilization_log=[
            run("a", NOW, None),
            run("a", NOW, None),
            run("z", future_ts),
            run("a", None),
        ]
    )
    late_runs = [run("a", NOW - 900 * DAY), run("a", NOW, None), run("a", NOW, "zoe")]
    harness.crash_in(LastRuns, "apply", finish=False, utilization_log=late_runs)
    harness.crash_in(LastRuns, "apply", finish=True)
    assert values(harness.deliver(utilization_log=late_runs)) == [
        ("a", NOW, "zoe", NOW + 183 * DAY, 3),
        ("z", future_ts, "ann", future_ts + 183 * DAY, 1),
    ]


def test_late_arriving_run_updates_stored_warning(feed):
    harness = feed(RequestWarnings)
    requests = [
        request(1, ["a", "b"]),
        request(2, ["a"], report_type="E"),
        request(3, ["c"], thrudate="junk"),
    ]
    out_of_window_runs = [
        run("a", NOW + timedelta(microseconds=1)),
        run("a", NOW - 184 * DAY),
    ]
    assert (
        values(
            harness.deliver(
                report_requests=requests, utilization_log=out_of_window_runs
            )
        )
        == []
    )
    assert values(harness.deliver(utilization_log=[run("a", NOW - 183 * DAY)])) == [
        (1, "a", NOW - 183 * DAY, "ann")
    ]

    harness.crash_in(
        KeyedTable,
        "merge",
        finish=False,
        utilization_log=[run("b", NOW), run("c", NOW - DAY)],
    )
    warnings_df = harness.deliver(
        report_requests=[request(4, ["a"], submitted_ts=NOW - 100 * DAY)]
    )
    assert values(warnings_df, "set_id", "runts") == [
        (1, NOW),
        (3, NOW - DAY),
        (4, NOW - 183 * DAY),
    ]


def test_detects_duplicates_across_micro_batches(feed):
    harness = feed(LoadMonitor)
    row = posting(None, 10, None)
    late_claim = posting("a", 0, 7, loadts=NOW)
    harness.deliver(experience=[row, row, late_claim])
    harness.crash_in(
        KeyedTable,
        "merge",
        finish=False,
        experience=[row, row | {"inforcecerts": None}],
    )
    assert values(harness.deliver()) == [
        (date(2024, 2, 1), 4, 2, 0, 40, 0),
        (NOW.date(), 1, 0, 1, 0, 7),
    ]


def test_micro_batch_with_one_late_row_scans_two_days_of_postings(spark, output):
    monitor = LoadMonitor(spark, output, create_tables(spark))
    history = [
        posting("a", premium, 1, loadts=NOW - age * DAY)
        for age in range(0, 300, 10)
        for premium in range(1_000)
    ]
    monitor.apply(create_dataframe(spark, "experience", history), "history")

    days = monitor.seen.days_of(
        create_dataframe(spark, "experience", [history[0], history[-3_001]])
    )
    assert monitor.seen.on_days(days).count() == 2_000
    assert count_scanned_rows(monitor.seen.on_days(days)) == 2_000


def test_warnings_prune_partitions_outside_lookback_window(spark, output, monkeypatch):
    def apply_batch(label, requests, runs):
        job.apply(
            job.prepare(
                create_dataframe(spark, "report_requests", requests),
                create_dataframe(spark, "utilization_log", runs),
            ),
            label,
        )

    job = RequestWarnings(spark, output, create_tables(spark))
    scanned_dfs = []
    original_on_days = DatePartitionedTable.on_days
    apply_batch(
        "history", [], [run("a", NOW - age * DAY) for age in (100, 400, 700, 1_000)]
    )
    monkeypatch.setattr(
        DatePartitionedTable,
        "on_days",
        lambda *args: scanned_dfs.append(original_on_days(*args)) or scanned_dfs[-1],
    )
    apply_batch("today", [request(1, ["a"])], [])
    assert [count_scanned_rows(df) for df in scanned_dfs] == [2]
    assert values(job.read(), "runts") == [NOW - 100 * DAY]


def test_completed_micro_batch_leaves_no_state_store_or_temp_tables(
    spark, feed, tmp_path
):
    initial_mtimes = get_file_mtimes(spark.conf.get("spark.checkpoint.dir"))
    with pytest.MonkeyPatch.context() as patch:
        original_apply = LastRuns.apply
        patch.setattr(
            LastRuns,
            "apply",
            lambda job, batch_df, label: original_apply(
                job, materialize(batch_df), label
            ),
        )
        assert values(
            feed(LastRuns).deliver(utilization_log=[run("a", NOW)]), "run_count"
        ) == [1]
    assert get_file_mtimes(spark.conf.get("spark.checkpoint.dir")) == initial_mtimes
    assert not (tmp_path / "output" / "_progress" / "state").exists()


def test_each_upload_is_stored_once(feed):
    def make_upload(upload_id, payload):
        return {
            "upload_id": upload_id,
            "file_name": "a.json",
            "uploaded_ts": NOW,
            "payload": payload,
        }

    harness = feed(UploadedBatches)
    valid_upload = make_upload(
        1, json.dumps({"batchdata": [{"grpnums": "b", "runSeparate": True}, None]})
    )
    harness.crash_in(
        UploadedBatches, "apply", finish=True, batch_uploads=[valid_upload]
    )
    # The second upload is synthetic test data with intentionally truncated JSON.
    assert values(
        harness.deliver(
            batch_uploads=[
                valid_upload,
                make_upload(2, "{"),
                make_upload(3, '{"batchdata": []}'),
            ]
        )
    ) == [
        (1, None, 2, 1, 0, 10, 5, 0),
        (2, "bad_json", 0, 0, 0, 0, 0, 0),
        (3, None, 0, 0, 0, 0, 0, 0),
    ]
