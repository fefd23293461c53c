"""An aggregate table of yearly totals per group, updated incrementally with each load.

It has the posting columns that reports use, so it can replace the raw postings at a fraction of
the size.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.functions.dates import to_clock_column
from lossbook.operators.experience import EXPERIENCE_CELL
from lossbook.operators.families import filter_not_null
from lossbook.schemas import INT, LONG, MONEY_TOTAL, TEXT, TIME, schema
from lossbook.stores.keyed_table import KeyedTable

_KEY_COLUMNS = ("grpnum", *EXPERIENCE_CELL)
_TOTALS_SCHEMA = schema(
    grpnum=TEXT,
    lob=TEXT,
    lobdesc=TEXT,
    expyr=INT,
    earnedprem=MONEY_TOTAL,
    incclaims=MONEY_TOTAL,
    row_count=LONG,
    last_loadts=TIME,
    load_count=INT,
)


def open_experience_totals(spark: SparkSession, root: str) -> KeyedTable:
    """Open the totals table at ``root``; it is empty until a load is merged."""
    return KeyedTable(spark, root, _TOTALS_SCHEMA, _KEY_COLUMNS)


def merge_load(table: KeyedTable, load_name: str, postings: DataFrame) -> bool:
    """Merge a load into the totals. Skip it and return False if ``load_name`` was already merged."""
    load_totals = (
        filter_not_null(postings, *_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *totals(*MONEY_COLUMNS),
            F.expr("count(*) AS row_count"),
            F.expr("max(loadts) AS last_loadts"),
            F.expr("1 AS load_count"),
        )
    )
    merge_aggregates = [
        *totals(*MONEY_COLUMNS, "row_count"),
        F.expr("max(last_loadts) AS last_loadts"),
        F.expr("int(sum(load_count)) AS load_count"),
    ]
    return table.merge(load_totals, load_name, merge_aggregates)


def split_quarterly_loads(
    experience: DataFrame, since: datetime
) -> Iterator[tuple[str, DataFrame]]:
    """Split postings into named loads: all rows before ``since``, then one per calendar quarter, in order."""
    load_ts = F.col("loadts")
    yield f"before-{since:%Y-%m-%d}", experience.filter(
        load_ts < to_clock_column(since)
    )

    recent_postings = experience.filter(load_ts >= to_clock_column(since))
    quarters = (
        recent_postings.selectExpr("year(loadts)", "quarter(loadts)")
        .distinct()
        .collect()
    )
    for year, quarter in sorted(quarters):
        start = to_clock_column(datetime(year, 3 * quarter - 2, 1))
        in_quarter = (load_ts >= start) & (
            load_ts < start + F.expr("INTERVAL 3 MONTHS")
        )
        yield f"{year}-Q{quarter}", recent_postings.filter(in_quarter)
