"""Storage-independent access to named tables, and schema enforcement."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lossbook import schemas

# Column aliases used by source systems, keyed by canonical name.
SOURCE_COLUMN_NAMES = {"grpsystem": "system"}


class Tables:
    """Catalog of one site's tables, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = functools.cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Create a catalog that reads each table from the file or directory ``<folder>/<name>.parquet``."""
        return cls(
            lambda name: spark.read.schema(schemas.TABLES[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create a catalog from existing DataFrames."""
        return cls(dataframes.__getitem__)

    def is_readable(self, name: str) -> bool:
        """Return whether the table can be loaded and read."""
        try:
            self[name].head(1)
        except (PySparkException, Py4JJavaError, OSError, KeyError):
            return False
        return True

    def replaced(self, **overrides: DataFrame) -> Tables:
        """Return a new catalog with ``overrides`` replacing the tables of the same names."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def filtered(self, condition: Column, *table_names: str) -> Tables:
        """Return a new catalog with the named tables filtered by ``condition``."""
        return Tables(
            lambda name: (
                self[name].filter(condition) if name in table_names else self[name]
            )
        )


def conform_table(source_df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast columns to match ``schema``, resolving source names case-insensitively.

    Extra columns are dropped. A missing column raises ``ValueError`` immediately, and a value that
    cannot be cast fails the job; both errors name the column.
    """
    source_fields = {field.name.lower(): field for field in source_df.schema}
    return source_df.select(
        *(_conform_column(source_fields, target_field) for target_field in schema)
    )


def _conform_column(
    source_fields: Mapping[str, StructField], target_field: StructField
) -> Column:
    source_field = source_fields.get(target_field.name) or source_fields.get(
        SOURCE_COLUMN_NAMES.get(target_field.name)
    )
    if source_field is None:
        raise ValueError(
            f"Column '{target_field.name}' is missing; the source has {sorted(source_fields)}."
        )
    value = F.col(source_field.name)
    if source_field.dataType != target_field.dataType:
        error_prefix = f"Column '{target_field.name}' holds a value that is no {target_field.dataType.simpleString()}: "
        cast_error = F.raise_error(F.concat(F.lit(error_prefix), value.cast("string")))
        value = F.coalesce(
            value.try_cast(target_field.dataType), F.when(value.isNotNull(), cast_error)
        )
    return value.alias(target_field.name)
