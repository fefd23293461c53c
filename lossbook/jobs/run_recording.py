"""Record a batch's utilization runs so that later batches can warn about them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.dates import to_clock_column
from lossbook.operators.requests import (
    requested_numbers,
    route_sections,
    validate_requests,
)
from lossbook.plans.batch_plan import plan_batch
from lossbook.plans.book import Book
from lossbook.schemas import UTILIZATION_LOG
from lossbook.session import materialize_and_measure
from lossbook.stores.commits import CommitFolder, write_dataset

BATCH_USER = "batch"
_RUNS_DATASET = "runs"


class RunHistory:
    """A separate, append-only utilization log. The source system's log is never modified."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = CommitFolder(spark, root)

    def read(self) -> DataFrame:
        """Return all stored runs with the ``utilization_log`` schema."""
        return self.folder.read(_RUNS_DATASET, UTILIZATION_LOG)

    def start_from(self, log: DataFrame) -> None:
        """Seed the history from an existing log, unless it has already been seeded."""
        if not self.folder.find("start"):
            with self.folder.commit("start") as path:
                write_dataset(log, path, _RUNS_DATASET)

    def record(self, group_numbers: DataFrame, as_of: datetime, username: str) -> None:
        """Atomically append a run for each distinct ``grpnum``, skipping runs already recorded."""
        run_columns = {"runts": to_clock_column(as_of), "username": F.lit(username)}
        existing_runs = self.read().filter(
            (F.col("runts") == run_columns["runts"]) & (F.col("username") == username)
        )
        new_groups = (
            group_numbers.selectExpr("grpnum AS grplist")
            .distinct()
            .join(existing_runs, "grplist", "left_anti")
        )
        new_runs, metrics = materialize_and_measure(
            new_groups.withColumns(run_columns), count=F.count("*")
        )
        if metrics["count"]:
            with self.folder.commit(f"{username}-{as_of.isoformat()}") as path:
                write_dataset(new_runs, path, _RUNS_DATASET)


def record_utilization_runs(
    history: RunHistory,
    requests: DataFrame,
    book: Book,
    as_of: datetime,
    username: str = BATCH_USER,
) -> None:
    """Record every group number listed by a successful request with a utilization section."""
    validated = route_sections(validate_requests(requests, as_of), "utilization")
    succeeded = plan_batch(validated, book).statuses.filter("status = 'Success'")
    history.record(
        requested_numbers(validated.join(succeeded, "set_id", "left_semi")),
        as_of,
        username,
    )
