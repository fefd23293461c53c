"""Aggregate family totals for a large number of reports with minimal shuffle volume.

A family's totals are replicated to every report that covers it. They are shuffled as a single array,
with each cell's dimension values dictionary-encoded as an integer, then exploded and summed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import totals
from lossbook.operators.families import FAMILY_KEY
from lossbook.operators.skew import HotKeys, salted_join
from lossbook.session import task_count

# Maximum size of the broadcast cell dictionary. Above it, cells are shuffled unencoded with the totals.
MAX_NUMBERED_CELLS = 5_000


class PackedTotals:
    """Per-report aggregator for ``measures`` by family and ``cell``, none of which may be null."""

    def __init__(
        self, family_totals: DataFrame, cell: Sequence[str], measures: Sequence[str]
    ):
        self._family_totals = family_totals
        self._cell = list(cell)
        self._measures = list(measures)
        self._known_cells = _sorted_cells_literal(family_totals.select(*cell))

    def per_report(
        self,
        coverage: DataFrame,
        hot_families: HotKeys,
        key: Sequence[str],
        wanted: Callable[[Column], Column] | None = None,
        summed: DataFrame | None = None,
    ) -> DataFrame:
        """Sum over each report's families, returning one row per ``key`` and cell, partitioned by ``key`` only.

        ``coverage`` has one row per key and ``grpuid``. The ``wanted`` predicate filters the cells of each
        such row. ``summed`` adds pre-aggregated totals for other reports, with one row per key and cell.
        """
        families = self._as_totals(self._family_totals, FAMILY_KEY)
        packed = salted_join(coverage, families, FAMILY_KEY, hot_families, pack="total")
        filtered_totals = (
            F.filter("total", lambda total: wanted(self._texts(total["cell"])))
            if wanted
            else F.col("total")
        )
        packed = packed.select(*key, filtered_totals.alias("totals"))
        if summed is not None:
            packed = packed.union(
                self._as_totals(summed, key).select(*key, F.array("total"))
            )

        # Sorting before the explode is cheap and keeps each report's rows contiguous, speeding up later aggregations.
        partitioned = packed.repartition(
            task_count(packed.sparkSession), *key
        ).sortWithinPartitions(*key)
        sums = (
            partitioned.select(*key, F.inline("totals"))
            .groupBy(*key, "cell")
            .agg(*totals(*self._measures))
        )
        cell = self._texts(F.col("cell"))
        return sums.select(
            *key, *(cell[name].alias(name) for name in self._cell), *self._measures
        )

    def _as_totals(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        if self._known_cells is None:
            rows = rows.withColumn("cell", F.struct(*self._cell))
        else:
            cell_ids = rows.sparkSession.range(1, numPartitions=1).select(
                F.posexplode(self._known_cells)
            )
            rows = rows.join(
                F.broadcast(cell_ids.selectExpr("pos AS cell", "col.*")), self._cell
            )
        return rows.select(*key, F.struct("cell", *self._measures).alias("total"))

    def _texts(self, cell: Column) -> Column:
        return cell if self._known_cells is None else self._known_cells[cell]


def _sorted_cells_literal(cells: DataFrame) -> Column | None:
    """Return the distinct rows as a sorted array literal (strings byte-exact), or None if empty or too large."""
    binary_cells = cells.withColumns(
        {
            name: F.col(name).cast("binary")
            for name, dtype in cells.dtypes
            if dtype == "string"
        }
    )
    distinct_cells = (
        binary_cells.distinct().orderBy(*cells.columns).limit(MAX_NUMBERED_CELLS + 1)
    )
    json_rows = [
        row[0] for row in distinct_cells.selectExpr("to_json(struct(*))").collect()
    ]
    if not 0 < len(json_rows) <= MAX_NUMBERED_CELLS:
        return None
    array_literal = F.from_json(
        F.lit(f"[{','.join(json_rows)}]"),
        f"array<{binary_cells.schema.simpleString()}>",
    )
    return array_literal.cast(f"array<{cells.schema.simpleString()}>")
