"""Archives of the documents and JSON run logs produced by batch runs and uploaded batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from lossbook.plans.run_log import LOG_ENTRY
from lossbook.schemas import BATCH_UPLOADS, INT, LONG, TEXT, schema
from lossbook.stores.commits import CommitFolder
from lossbook.stores.documents import DocumentStore

TIMESTAMP_FORMAT = "%y%m%d-%H%M%S"
LOG = "log"
RECEIPTS = "receipts"

# Preserve microsecond precision in log timestamps and fail on malformed records when reading.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}

_RECEIPT = StructType(
    [*BATCH_UPLOADS, *schema(refusal=TEXT, request_count=INT, undecoded=BinaryType())]
)
_UPLOAD_LOG = schema(upload_id=LONG, log=ArrayType(LOG_ENTRY))


class BatchArchive:
    """Output of one batch run, stored in ``<output>/<clock formatted as yyMMdd-HHmmss>``."""

    def __init__(self, spark: SparkSession, output: str, clock: datetime):
        self.clock = clock
        self.folder = CommitFolder(spark, f"{output}/{clock:{TIMESTAMP_FORMAT}}")
        self.documents = DocumentStore(spark, self.folder.root)

    @staticmethod
    def documents_for(
        spark: SparkSession, output: str, report_name: str
    ) -> DocumentStore:
        """Return the document store of the batch identified by the timestamp prefix of ``report_name``."""
        return DocumentStore(spark, f"{output}/{'-'.join(report_name.split('-')[:2])}")

    def log(self) -> DataFrame:
        """Read the stored log entries."""
        return self.folder.read(LOG, LOG_ENTRY, file_format="json", **_JSON_OPTIONS)

    def inventory(self) -> DataFrame:
        """Return the status, log entry count and document count for each request."""
        entries_df = self.log().selectExpr(
            "set_id", "if(report_id = -1, status, NULL) AS status", "true AS is_entry"
        )
        documents_df = self.documents.read().selectExpr("set_id", "NULL", "false")
        return (
            entries_df.union(documents_df)
            .groupBy("set_id")
            .agg(
                F.expr("max(status) AS status"),
                F.expr("count_if(is_entry) AS log_rows"),
                F.expr("count_if(NOT is_entry) AS documents"),
            )
        )


class UploadArchive:
    """Output of all uploads processed into one directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.folder = CommitFolder(spark, output)
        self.documents = DocumentStore(
            spark, output, scope=[BATCH_UPLOADS["upload_id"]]
        )

    def receipts(self) -> DataFrame:
        """Return one row per upload. Rejected uploads include ``refusal`` and their ``payload`` or ``undecoded`` bytes."""
        return self.folder.read(RECEIPTS, _RECEIPT)

    def logs(self) -> DataFrame:
        """Read the log entries of all uploads, each with its ``upload_id``."""
        return self.folder.read(
            LOG, _UPLOAD_LOG, file_format="json", **_JSON_OPTIONS
        ).selectExpr("upload_id", "inline(log)")


def write_run_log(log_df: DataFrame, commit_path: str) -> None:
    """Write a batch's log to a pending commit, one JSON object per entry."""
    log_df.write.options(**_JSON_OPTIONS).json(f"{commit_path}/{LOG}")


def write_upload_logs(
    log_df: DataFrame, receipts_df: DataFrame, commit_path: str
) -> None:
    """Write one JSON object ``{"upload_id": ..., "log": [...]}`` per accepted upload, including empty uploads.

    Uploads share JSON Lines files. Like the upload itself, each log is a single row.
    """
    entry_sql = f"struct({', '.join(LOG_ENTRY.names)})"
    comparator_sql = "(a, b) -> if(a.set_id = b.set_id, a.report_id - b.report_id, int(a.set_id - b.set_id))"
    entries_df = log_df.selectExpr("upload_id", f"{entry_sql} AS entry")
    entries_df = entries_df.unionByName(
        receipts_df.filter("refusal IS NULL").select("upload_id"),
        allowMissingColumns=True,
    )
    upload_logs_df = entries_df.groupBy("upload_id").agg(
        F.expr(f"array_sort(collect_list(entry), {comparator_sql}) AS log")
    )
    write_run_log(upload_logs_df, commit_path)
