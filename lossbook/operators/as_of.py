"""Point-in-time (as-of) cumulative aggregates over events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    aggregates: Mapping[str, str],
    *,
    forward: bool = False,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key at or before its timestamp.

    Both inputs must have non-null join keys ``on`` and a non-null timestamp ``at``. ``aggregates``
    maps event columns to ``sum``, ``min`` or ``max``; results are null when no events match. With
    ``forward``, events at or after the probe's timestamp are aggregated instead.

    A range join would pair every probe with every event of its key, and a plain window would sort
    a hot key in one task. Instead, each key's distinct timestamps are partitioned by day, and each
    day is seeded with the running aggregate of the preceding days.
    """
    key_sql, day_keys = ", ".join(on), [*on, "_day"]
    direction = "DESC" if forward else "ASC"

    def build_agg_exprs(window: str = "") -> list[Column]:
        return [
            F.expr(f"{function}({name}) {window} AS {name}")
            for name, function in aggregates.items()
        ]

    is_probed = F.expr("bool_or(_is_probed) AS _is_probed")
    per_timestamp = (
        probes.selectExpr(*on, "at", "true AS _is_probed")
        .unionByName(events.select(*on, "at", *aggregates), allowMissingColumns=True)
        .groupBy(*on, "at")
        .agg(F.expr("date(at) AS _day"), is_probed, *build_agg_exprs())
    )
    prior_days_window = f"OVER (PARTITION BY {key_sql} ORDER BY _day {direction} {_PRECEDING_ROWS_FRAME})"
    opening_values = (
        per_timestamp.groupBy(*day_keys)
        .agg(is_probed, *build_agg_exprs())
        .select(*day_keys, "_is_probed", *build_agg_exprs(prior_days_window))
        .filter("_is_probed")
        .drop("_is_probed")
    )
    # Opening rows have a null timestamp, so they sort first within their day.
    intraday_window = f"OVER (PARTITION BY {key_sql}, _day ORDER BY at {direction} NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    as_of_values = (
        per_timestamp.unionByName(opening_values, allowMissingColumns=True)
        .select(*on, "at", "_is_probed", *build_agg_exprs(intraday_window))
        .filter("_is_probed")
    )
    return probes.join(as_of_values, [*on, "at"]).select(*probes.columns, *aggregates)
