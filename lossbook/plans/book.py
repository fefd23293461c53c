"""Family-level aggregates of the book of business, used for reporting."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook import schemas
from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.operators.experience import (
    EXPERIENCE_CELL,
    PERIOD,
    family_experience_totals,
)
from lossbook.operators.families import (
    prefilter_facts,
    family_members,
    primary_records,
    total_by_family,
    filter_not_null,
)
from lossbook.operators.requests import requested_numbers
from lossbook.operators.run_history import last_runs
from lossbook.operators.skew import HotKeys, lookup_join, materialize_hot_keys
from lossbook.operators.utilization import UTILIZATION_CELL, family_utilization_totals
from lossbook.session import (
    empty_table,
    map_concurrently,
    materialize,
    materialize_and_measure,
)
from lossbook.sources.tables import Tables

FACT_TABLES = ("experience", "utilization")

# Maximum count of group numbers worth pushing down to the source as an IN predicate.
MAX_FILTER_NUMBERS = 500

_PARTS = ("members", "primaries", "experience", "utilization", "last_runs")
# Maps each table to the flag column that indicates a request needs it.
_TABLE_DEMAND_FLAGS = {
    "experience": "wants_experience",
    "utilization": "wants_utilization",
    "utilization_log": "wants_utilization",
}
_DEMAND_AGGREGATES = {
    "wants_experience": "bool_or(wants_experience)",
    "wants_utilization": "bool_or(wants_utilization)",
    "first_year": "min(if(wants_experience, first_year, NULL))",
    "last_year": "max(if(wants_experience, last_year, NULL))",
}


class Book:
    """The source data needed for reports, aggregated to family level and planned lazily.

    Each fact table is scanned once, regardless of batch size. Requests that depend on a table
    listed in ``unreadable`` fail.
    """

    def __init__(self, tables: Tables, unreadable: Collection[str] = ()):
        self.tables = tables
        self.unreadable = unreadable
        self._stored: set[str] = set()

    @cached_property
    def members(self) -> DataFrame:
        """The member groups of each family."""
        return family_members(self.tables["group_control"])

    @cached_property
    def primaries(self) -> DataFrame:
        """The primary records of each family."""
        return primary_records(self.tables["group_control"])

    @cached_property
    def experience(self) -> DataFrame:
        """Premium and claims per family, line of business, description and year."""
        return family_experience_totals(
            self.tables["experience"], self._counted_members()
        )

    @cached_property
    def utilization(self) -> DataFrame:
        """Utilization per family, line of business, description and benefit."""
        return family_utilization_totals(
            self.tables["utilization"], self._counted_members()
        )

    @cached_property
    def last_runs(self) -> DataFrame:
        """The latest utilization run for each group list."""
        return last_runs(self.tables["utilization_log"])

    @cached_property
    def many_headed(self) -> HotKeys:
        """Hot keys for families with a very large number of primary records, computed on first access."""
        return materialize_hot_keys(self.primaries, "grpuid")

    def rolled_up(
        self,
        table_name: str,
        dimensions: Sequence[str],
        group_cols: Sequence[str],
        measures: Sequence[str],
    ) -> DataFrame:
        """Aggregate by family and a subset of ``dimensions``. As in reports, rows with any null dimension are dropped."""
        return total_by_family(
            filter_not_null(self.tables[table_name], *dimensions),
            self._counted_members(),
            group_cols,
            measures,
        )

    def source_error(self) -> Column:
        """Return an error message naming the unreadable tables a validated request needs, or null if there are none."""
        errors = (
            F.when(
                F.col(_TABLE_DEMAND_FLAGS[name]), f"The table {name} cannot be read."
            )
            for name in self.unreadable
        )
        return F.nullif(F.concat_ws(" ", *errors), F.lit(""))

    def precompute(self, *dataset_names: str) -> None:
        """Materialize the named datasets to scratch storage for reuse, skipping any already materialized."""
        pending = {
            name: getattr(self, name)
            for name in dataset_names
            if name not in self._stored
        }
        for name, df in zip(
            pending,
            map_concurrently(self.members.sparkSession, materialize, pending.values()),
        ):
            self._use_stored(name, df)

    def save(self, path: str) -> None:
        """Write all datasets to a new directory as Parquet, for reuse across batches."""
        datasets = {name: getattr(self, name) for name in _PARTS}
        spark = self.members.sparkSession
        map_concurrently(
            spark, lambda name: datasets[name].write.parquet(f"{path}/{name}"), datasets
        )

    def saved_in(self, path: str) -> Book:
        """Load the book that ``save`` wrote to ``path``. Reports built from it do not read the fact tables."""
        book = Book(self.tables)
        spark = self.members.sparkSession
        empty_book = Book(Tables(lambda name: empty_table(spark, schemas.TABLES[name])))
        for name in _PARTS:
            book._use_stored(
                name,
                spark.read.schema(getattr(empty_book, name).schema).parquet(
                    f"{path}/{name}"
                ),
            )
        return book

    def narrowed_to(self, validated_requests: DataFrame) -> Book:
        """Return a book that produces the same reports but aggregates only the requested families and years."""
        group_numbers = (
            requested_numbers(validated_requests, list(_DEMAND_AGGREGATES))
            .groupBy("grpnum")
            .agg(*_demand_columns())
        )
        return self.covering(
            lookup_join(self.tables["group_control"], group_numbers, ["grpnum"])
        )

    def covering(self, demand: DataFrame) -> Book:
        """Return a book covering ``demand``: rows of ``grpuid``, section flags and ``PERIOD``, as in a plan's coverage."""
        return self if self._stored else _FilteredBook(self, demand)

    def plus(self, increment: Book) -> Book:
        """Return this book merged with new fact rows that share the same group control rows.

        The aggregates are merged incrementally, so facts behind materialized totals are not rescanned.
        """
        return _MergedBook(self, increment)

    def as_far_as_readable(self, validated_requests: DataFrame) -> Book:
        """Check which required tables are readable, then apply ``narrowed_to``. Other tables are never opened."""
        if self._stored:
            return self
        spark = validated_requests.sparkSession
        demand = validated_requests.agg(*_demand_columns()).first()
        required_tables = [
            name for name, column in _TABLE_DEMAND_FLAGS.items() if demand[column]
        ]
        is_readable = dict(
            zip(
                required_tables,
                map_concurrently(spark, self.tables.is_readable, required_tables),
            )
        )
        # Successful requests never read these empty placeholders.
        placeholders = {
            name: empty_table(spark, schemas.TABLES[name])
            for name in _TABLE_DEMAND_FLAGS
            if not is_readable.get(name)
        }
        book = Book(
            self.tables.replaced(**placeholders),
            [name for name in required_tables if not is_readable[name]],
        )
        return book.narrowed_to(validated_requests.filter(book.source_error().isNull()))

    def _counted_members(self) -> DataFrame:
        return self.members

    def _use_stored(self, dataset_name: str, df: DataFrame) -> None:
        setattr(self, dataset_name, df)
        self._stored.add(dataset_name)


class _FilteredBook(Book):
    """A book filtered to the requested facts. Fact tables that no request needs are not opened.

    The year range is pushed down to the source. Unrequested groups are dropped during the scan,
    before aggregation, and the group filter is also pushed down when the list is small.
    """

    def __init__(self, source_book: Book, demand: DataFrame):
        super().__init__(Tables(self._open), source_book.unreadable)
        self._source = source_book.tables
        self._demand = demand

    @cached_property
    def _wanted(self) -> tuple[DataFrame, dict]:
        """The members of the requested families, with the member count per fact table and the year range."""
        members = lookup_join(
            self.members,
            self._demand.groupBy("grpuid").agg(*_demand_columns()),
            ["grpuid"],
        )
        counts = {name: F.count_if(_TABLE_DEMAND_FLAGS[name]) for name in FACT_TABLES}
        return materialize_and_measure(
            members,
            **counts,
            **{name: F.expr(_DEMAND_AGGREGATES[name]) for name in PERIOD},
        )

    def _counted_members(self) -> DataFrame:
        return self._wanted[0].select(*self.members.columns)

    def _open(self, name: str) -> DataFrame:
        if name not in FACT_TABLES:
            return self._source[name]
        members, metrics = self._wanted
        if not metrics[name]:
            return empty_table(members.sparkSession, schemas.TABLES[name])
        facts = self._source[name]
        groups = members.filter(_TABLE_DEMAND_FLAGS[name]).select("grpnum")
        if name == "experience":
            facts = facts.filter(
                F.col("expyr").between(metrics["first_year"], metrics["last_year"])
            )
        if metrics[name] <= MAX_FILTER_NUMBERS:
            facts = facts.filter(
                F.col("grpnum").isin([row.grpnum for row in groups.collect()])
            )
        return prefilter_facts(facts, groups)


class _MergedBook(Book):
    """The merged totals of two books. ``group_count`` is omitted because a group may appear in both."""

    def __init__(self, base: Book, increment: Book, demand: DataFrame | None = None):
        super().__init__(Tables(self._open), base.unreadable)
        self._earlier = base
        self._arrivals = increment
        self._demand = demand

    @cached_property
    def experience(self) -> DataFrame:
        return self._added("experience", EXPERIENCE_CELL, MONEY_COLUMNS)

    @cached_property
    def utilization(self) -> DataFrame:
        return self._added("utilization", UTILIZATION_CELL, ["utilization"])

    def covering(self, demand: DataFrame) -> Book:
        return _MergedBook(self._earlier.covering(demand), self._arrivals, demand)

    def _added(
        self, dataset_name: str, dimensions: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        df = getattr(self._earlier, dataset_name).unionByName(
            getattr(self._arrivals, dataset_name), allowMissingColumns=True
        )
        if self._demand is not None:
            families = (
                self._demand.filter(_TABLE_DEMAND_FLAGS[dataset_name])
                .select("grpuid")
                .distinct()
            )
            df = df.join(families, "grpuid")
        return df.groupBy("grpuid", *dimensions).agg(*totals(*measures, "row_count"))

    def _open(self, name: str) -> DataFrame:
        df = self._earlier.tables[name]
        return (
            df.unionByName(self._arrivals.tables[name]) if name in FACT_TABLES else df
        )


def _demand_columns() -> list[Column]:
    return [
        F.expr(aggregate).alias(name) for name, aggregate in _DEMAND_AGGREGATES.items()
    ]
