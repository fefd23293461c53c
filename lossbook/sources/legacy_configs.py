"""Parse config files for the legacy experience-only command.

Requests are stored under ``config`` as a single object or an array. Without that key, a file may
contain one top-level request, which requires ``grpnum``, ``fromdate`` and ``thrudate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.json_values import as_list, get_field
from lossbook.session import spread
from lossbook.sources.files import with_parsed_json
from lossbook.sources.uploads import request_columns

LEGACY_REQUEST_KEY = ("config_id", "set_id")


def validate_legacy_configs(configs_df: DataFrame) -> DataFrame:
    """Add each file's rejection reason as ``refusal``: ``bad_json``, ``no_request``, or null if valid."""
    return _parse_configs(configs_df).select(*configs_df.columns, "refusal")


def read_legacy_requests(configs_df: DataFrame) -> DataFrame:
    """Return one unvalidated row per request; ``set_id`` is its zero-based position in the file."""
    exploded_df = _parse_configs(configs_df).selectExpr(
        "config_id", "has_config", "posexplode(requests) AS (position, request)"
    )
    columns = request_columns(F.col("request"), F.col("position"), numbers_key="grpnum")
    requests_df = spread(exploded_df).select("config_id", *columns, "has_config")
    # Top-level requests do not support separate reports.
    return requests_df.withColumn(
        "run_separate", F.expr("if(has_config, run_separate, NULL)")
    ).drop("has_config")


def _parse_configs(configs_df: DataFrame) -> DataFrame:
    config = get_field("document", "config")
    has_grpnum, has_fromdate, has_thrudate = (
        get_field("document", name).isNotNull()
        for name in ("grpnum", "fromdate", "thrudate")
    )
    requests = F.when(
        config.isNotNull(), F.coalesce(as_list(config), F.array(config))
    ).when(has_grpnum & has_fromdate & has_thrudate, F.array("document"))
    rejection_reason = F.when(F.isnull("document"), "bad_json").when(
        requests.isNull(), "no_request"
    )
    return with_parsed_json(configs_df, integers_are_text=True).withColumns(
        {
            "has_config": config.isNotNull(),
            "requests": requests,
            "refusal": rejection_reason,
        }
    )
