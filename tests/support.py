"""Helpers for building test tables and comparing query results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lossbook import schemas
from lossbook.definitions import SqlDefinitions
from lossbook.sources.tables import Tables

NOW = datetime(2025, 8, 15, 9, 30)
DEFINITIONS = SqlDefinitions()


def make_control_row(
    grpnum, grpuid, head=None, name="ACME", system="GEN", head_system=None
):
    """Build a ``group_control`` row. If ``head`` is omitted, the group is its own primary."""
    return {
        "grpsystem": system,
        "grpnum": grpnum,
        "grpuid": grpuid,
        "prmsystem": head_system or system,
        "prmgrpnum": head or grpnum,
        "prmgrpname": name,
    }


def posting(grpnum, premium, claims, year=2024, **overrides):
    return {
        "grpnum": grpnum,
        "lob": "DN",
        "lobdesc": "Dental",
        "expyr": year,
        "earnedprem": None if premium is None else Decimal(str(premium)),
        "incclaims": None if claims is None else Decimal(str(claims)),
        "incurreddate": date(2024, 1, 1),
        "inforcecerts": 4,
        "loadts": datetime(2024, 2, 1),
    } | overrides


def use(grpnum, benefit, count, **overrides):
    return {
        "grpnum": grpnum,
        "lob": "DN",
        "lobdesc": "Dental",
        "benefitdescription": benefit,
        "utilization": count,
        "loadts": datetime(2024, 2, 1),
    } | overrides


def run(grplist, runts, username="ann"):
    return {"grplist": grplist, "runts": runts, "username": username}


def request(set_id, grpnums, **fields):
    return {"set_id": set_id, "grpnums": grpnums, "submitted_ts": NOW} | fields


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def create_dataframe(spark, name, rows):
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(name, rows), schemas.TABLES[name])


def create_tables(spark, **rows):
    """Create ``Tables`` from the given rows. Unspecified tables are empty."""
    return Tables(lambda name: create_dataframe(spark, name, rows.get(name, [])))


def write_tables(folder, **rows):
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def records(result):
    """Collect a DataFrame's rows as dicts, including nested structs. Return other inputs unchanged."""
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def values(result, *columns):
    """Return the sorted rows as tuples, or as scalars if a single column is requested."""
    rows = [tuple(row[name] for name in columns or row) for row in records(result)]
    return [row[0] if len(columns) == 1 else row for row in sorted(rows, key=_sort_key)]


def query(folder, statement):
    """Run a DuckDB statement against the Parquet tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_reference_query(folder, name):
    """Run the reference SQL definition ``name`` and return its rows."""
    return query(folder, DEFINITIONS.statement(name))


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    for row, expected_row in zip(values(actual), values(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def precompute_query_results(request, queries):
    """Run a module's selected queries concurrently and yield their futures, keyed by (folder, name).

    Intended for module-scoped fixtures. On small tables, a single query leaves most cores idle.
    """

    def run_query(folder, name):
        return records(queries[name](spark, folder))

    spark = request.getfixturevalue("spark")
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_params = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (request.getfixturevalue(params["folder"]), params["name"])
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    """Sort nulls first and use floats only as tie-breakers, since they are inexact."""
    exact = [None if isinstance(value, float) else value for value in row]
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in (*exact, *row)
    ]
