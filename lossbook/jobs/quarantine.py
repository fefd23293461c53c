"""Separate valid fact rows from those that reports would silently drop."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.operators.families import known_group_numbers
from lossbook.operators.skew import hot_keys, salted_lookup
from lossbook.session import (
    map_concurrently,
    materialize,
    run_concurrently,
    temporary_tables,
)
from lossbook.sources.tables import Tables
from lossbook.stores.commits import CommitFolder, write_dataset

# Each fact table's last key column, and the validation status assigned when it is null.
_FINAL_CHECK_BY_TABLE = {
    "experience": ("expyr", "no_year"),
    "utilization": ("benefitdescription", "no_benefit"),
}


def quarantine_facts(tables: Tables, output: str) -> DataFrame:
    """Write all fact rows partitioned by validation status, and return row counts and totals per status.

    Each run replaces the previous one. Rows are written unchanged to ``<table>/zone=usable`` or
    ``<table>/zone=quarantine/verdict=...``, and ``<table>_unlisted`` holds the unknown group numbers.
    """
    known_groups = known_group_numbers(tables["group_control"])
    spark = known_groups.sparkSession
    with temporary_tables(spark), CommitFolder(spark, output).commit(
        "quarantine", snapshot=True
    ) as path:
        written_dfs = map_concurrently(
            spark,
            lambda name: _write_by_validation_status(
                tables[name], name, known_groups, path
            ),
            _FINAL_CHECK_BY_TABLE,
        )
    all_facts = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), written_dfs
    )
    return all_facts.groupBy("source_table", "verdict").agg(
        F.count("*").alias("row_count"), *totals(*MONEY_COLUMNS, "utilization")
    )


def _write_by_validation_status(
    facts: DataFrame, table_name: str, known_groups: DataFrame, commit_path: str
) -> DataFrame:
    # There are far fewer unknown group numbers than known ones. Writing them out gives Spark their size,
    # so it can usually broadcast them and avoid shuffling the fact rows.
    group_counts = materialize(facts.groupBy("grpnum").count())
    unknown_groups = group_counts.filter("grpnum IS NOT NULL").join(
        known_groups, "grpnum", "left_anti"
    )
    unknown_lookup, hot_keys_df = run_concurrently(
        facts.sparkSession,
        lambda: write_dataset(unknown_groups, commit_path, f"{table_name}_unlisted"),
        lambda: materialize(hot_keys(group_counts, "grpnum", weight="count")),
    )

    required_column, null_status = _FINAL_CHECK_BY_TABLE[table_name]
    status_sql = f"""
        CASE WHEN grpnum IS NULL THEN 'no_number'
             WHEN count IS NOT NULL THEN 'unlisted'
             WHEN lob IS NULL OR lobdesc IS NULL THEN 'no_line'
             WHEN {required_column} IS NULL THEN '{null_status}'
             ELSE 'usable'
        END
    """
    classified = salted_lookup(
        facts, unknown_lookup, "grpnum", hot_keys_df, "left"
    ).selectExpr(
        *facts.columns,
        f"{status_sql} AS verdict",
        "if(verdict = 'usable', 'usable', 'quarantine') AS zone",
    )
    path = f"{commit_path}/{table_name}"
    classified.write.partitionBy("zone", "verdict").parquet(path)
    return (
        facts.sparkSession.read.schema(classified.schema)
        .parquet(path)
        .withColumn("source_table", F.lit(table_name))
    )
