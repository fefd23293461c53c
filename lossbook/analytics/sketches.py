"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lossbook.analytics.book import group_years
from lossbook.functions.amounts import loss_ratio, totals
from lossbook.operators.families import filter_not_null
from lossbook.operators.requests import requested_numbers
from lossbook.schemas import INT, LONG, TEXT, schema
from lossbook.stores.keyed_table import KeyedTable

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
_BENEFIT_KEY = ("lob", "benefitdescription")
_BENEFIT_SKETCH_SCHEMA = schema(
    load_year=INT,
    lob=TEXT,
    benefitdescription=TEXT,
    utilization=LONG,
    groups=BinaryType(),
)

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

_MERGE_GROUPS = 64


def open_benefit_sketches(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of yearly benefit sketches. Upserting a year again overwrites its matching rows."""
    return KeyedTable(spark, root, _BENEFIT_SKETCH_SCHEMA, ["load_year", *_BENEFIT_KEY])


def build_benefit_sketches(utilization: DataFrame) -> DataFrame:
    """Compute total utilization and a HyperLogLog sketch of group numbers per load year, line and benefit."""
    valid_utilization = filter_not_null(utilization, "grpnum", *_BENEFIT_KEY).filter(
        "utilization > 0"
    )
    # Hash group numbers first because the sketch ignores empty strings.
    return valid_utilization.groupBy(
        F.year("loadts").alias("load_year"), *_BENEFIT_KEY
    ).agg(
        *totals("utilization"),
        F.hll_sketch_agg(F.xxhash64("grpnum"), _HLL_BITS).alias("groups"),
    )


def approx_distinct_groups(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches into exact utilization and an approximate distinct group count per benefit."""
    return sketches.groupBy(*_BENEFIT_KEY).agg(
        *totals("utilization"),
        F.hll_sketch_estimate(F.hll_union_agg("groups")).alias("approx_groups"),
    )


def approx_loss_ratio_percentiles(experience: DataFrame) -> DataFrame:
    """Estimate percentiles of group loss ratios per line and year."""
    ratios = (
        group_years(experience)
        .filter("earnedprem > 0")
        .select("lob", "expyr", loss_ratio())
    )
    estimates = F.percentile_approx(
        "loss_ratio", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentiles = ratios.groupBy("lob", "expyr").agg(
        F.count("*").alias("group_count"), estimates.alias("estimates")
    )
    return percentiles.selectExpr(
        "* EXCEPT (estimates)",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)),
    )


def approx_frequent_numbers(
    requests: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find requested group numbers that make up at least ``min_share`` of all occurrences, in a single pass.

    Each count's error is less than ``tolerance`` times the total, and no number with a share below
    ``min_share - tolerance`` is returned. Only sketches are shuffled, and they are merged in two stages
    so that no task receives a sketch from every input partition.
    """
    # A frequent-items sketch overcounts by at most 3.5 / num_counters of the total: here under half the tolerance.
    num_counters = math.ceil(8 / tolerance)
    share_threshold = min_share - tolerance / 2
    partial_sketches = (
        requested_numbers(requests, keep=())
        .groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(grpnum, {num_counters}) AS sketch"),
            F.expr("count(*) AS mentions"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unusable sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.expr("sum(mentions) AS total_mentions"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total_mentions"
        )
        .filter(f"count >= {share_threshold} * total_mentions")
        .selectExpr("item AS grpnum", "count AS approx_requests", "total_mentions")
    )
