"""Load text extracts of the source tables into typed tables."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook import schemas
from lossbook.session import map_concurrently
from lossbook.sources.tables import Tables, conform_table

# Reader options that preserve values as raw strings. In CSV, an unquoted empty field is null and a
# quoted one is an empty string; Spark only distinguishes them if nullValue is non-empty.
EXTRACT_FORMATS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\0",
        "enforceSchema": "false",
    },
    "json": {"primitivesAsString": "true"},
    "parquet": {},
}


def read_extract(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read an extract and conform it to ``schema``. A malformed record fails the job."""
    reader = spark.read.format(file_format).options(
        **EXTRACT_FORMATS[file_format], mode="FAILFAST"
    )
    return conform_table(reader.load(path), schema)


def load_extracts(
    spark: SparkSession, extracts_dir: str, output_dir: str, file_format: str
) -> Tables:
    """Load the four extracts at ``<extracts_dir>/<table>`` into typed Parquet tables in a new directory.

    All four are checked for missing columns before anything is written.
    """
    typed_dfs = {
        name: read_extract(spark, f"{extracts_dir}/{name}", schema, file_format)
        for name, schema in schemas.SOURCE_TABLES.items()
    }
    map_concurrently(
        spark,
        lambda name: typed_dfs[name].write.parquet(f"{output_dir}/{name}.parquet"),
        typed_dfs,
    )
    return Tables.in_folder(spark, output_dir)


def profile_tables(
    tables: Tables, table_names: Iterable[str] = tuple(schemas.SOURCE_TABLES)
) -> DataFrame:
    """Compute row, null and distinct counts per column, for reconciling a load with its source.

    Each column is scanned separately, which for columnar files costs no more than one full scan.
    """
    column_metadata = [
        (table_name, column, position)
        for table_name in table_names
        for position, column in enumerate(tables[table_name].columns, start=1)
    ]
    value_dfs = [
        tables[table_name].selectExpr(
            f"{index} AS column_id", f"string({column}) AS value", "1 AS rows"
        )
        for index, (table_name, column, _) in enumerate(column_metadata)
    ]
    # Zero-count placeholders ensure that the columns of an empty table still appear in the output.
    placeholders_df = (
        value_dfs[0]
        .sparkSession.range(len(column_metadata), numPartitions=1)
        .selectExpr("int(id)", "NULL", "0")
    )

    def lookup_metadata(field_index: int) -> Column:
        return F.get(
            F.lit([entry[field_index] for entry in column_metadata]), "column_id"
        )

    return (
        functools.reduce(DataFrame.union, [*value_dfs, placeholders_df])
        .groupBy("column_id", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("column_id")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(rows) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
        .select(
            lookup_metadata(0).alias("table_name"),
            lookup_metadata(1).alias("column_name"),
            lookup_metadata(2).alias("pos"),
            "row_count",
            "null_count",
            "distinct_count",
        )
    )
