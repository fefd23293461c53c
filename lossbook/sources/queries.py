"""Named queries that parse the JSON inputs in a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.sources import figure_files, legacy_configs, uploads
from lossbook.sources.tables import Tables


def validate_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the request count of each valid upload and the rejection reason of each invalid one."""
    validated_df = uploads.validate_uploads(
        Tables.in_folder(spark, sf_dir)["batch_uploads"]
    )
    return validated_df.select("upload_id", "refusal", "request_count")


def read_batch_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed, unvalidated requests from the uploaded files."""
    return uploads.read_batch_requests(
        Tables.in_folder(spark, sf_dir)["batch_uploads"]
    ).drop("uploaded_ts")


def read_legacy_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed, unvalidated requests from the legacy config files."""
    return legacy_configs.read_legacy_requests(
        Tables.in_folder(spark, sf_dir)["legacy_configs"]
    )


def read_report_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the experience, utilization and roster rows from the submitted figure files."""
    return figure_files.read_report_inputs(
        Tables.in_folder(spark, sf_dir)["report_inputs"]
    )
