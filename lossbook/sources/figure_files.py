"""Parse figure files, which supply the data for one report as JSON objects of parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.json_values import (
    as_int,
    as_list,
    as_long,
    as_money,
    as_string,
    as_text,
    get_field,
)
from lossbook.sources.files import with_parsed_json

# JSON path and array fields of each section. The field names are uppercase in the files.
SECTIONS = {
    "experience": (
        "data.experience",
        ("lob", "lobdesc", "expyr", "earnedprem", "incclaims"),
    ),
    "utilization": (
        "data.utilization",
        ("lob", "lobdesc", "benefitdescription", "utilization"),
    ),
    "roster": ("groupData", ("grpuid", "prmsystem", "prmgrpnum", "prmgrpname")),
}

_FIELD_PARSERS = {
    "lob": as_string,
    "lobdesc": as_string,
    "expyr": as_int,
    "earnedprem": as_money,
    "incclaims": as_money,
    "benefitdescription": as_string,
    "utilization": as_long,
    "grpuid": as_long,
    "prmsystem": as_string,
    "prmgrpnum": as_string,
    "prmgrpname": as_string,
}
_HEADER = ("title", "fromdate", "thrudate")


def validate_report_inputs(inputs_df: DataFrame) -> DataFrame:
    """Add each file's rejection reason (``refusal``, null if valid), header fields and section presence flags."""
    return _parse_inputs(inputs_df).select(
        *inputs_df.columns,
        "refusal",
        *(as_text(get_field("document", name)).alias(name) for name in _HEADER),
        F.isnotnull("experience").alias("wants_experience"),
        F.isnotnull("utilization").alias("wants_utilization"),
    )


def read_report_inputs(inputs_df: DataFrame) -> DataFrame:
    """Return one typed row per valid file, ``section`` and zero-based array index ``pos``.

    Elements that do not match their column's type are null, as are the columns of other sections.
    """
    sections_sql = ", ".join(f"'{name}', {name}" for name in SECTIONS)
    arrays_sql = ", ".join(f"lists.{name}" for name in _FIELD_PARSERS)
    exploded_df = (
        _parse_inputs(inputs_df)
        .selectExpr(
            "input_id",
            f"explode(if(refusal IS NULL, map({sections_sql}), NULL)) AS (section, lists)",
        )
        .selectExpr(
            "input_id", "section", f"posexplode(arrays_zip({arrays_sql})) AS (pos, row)"
        )
    )
    typed_columns = (
        parse(F.col(f"row.{name}")).alias(name)
        for name, parse in _FIELD_PARSERS.items()
    )
    return exploded_df.select("input_id", "section", "pos", *typed_columns)


def _parse_inputs(inputs_df: DataFrame) -> DataFrame:
    """Add ``refusal`` and one struct of arrays per section (null if the section is missing)."""
    mismatch_sql = " OR ".join(_length_mismatch_sql(name) for name in SECTIONS)
    rejection_reason_sql = f"""
        CASE WHEN document IS NULL THEN 'bad_json'
             WHEN roster IS NULL THEN 'no_roster'
             WHEN experience IS NULL AND utilization IS NULL THEN 'no_figures'
             WHEN {mismatch_sql} THEN 'uneven_lists'
        END
    """
    sections_df = with_parsed_json(inputs_df).withColumns(
        {name: _section_lists(name) for name in SECTIONS}
    )
    return sections_df.withColumn("refusal", F.expr(rejection_reason_sql))


def _section_lists(section: str) -> Column:
    path, section_fields = SECTIONS[section]
    empty_array = F.expr("CAST(array() AS ARRAY<VARIANT>)")
    array_columns = (
        (
            as_list(get_field("document", f"{path}.{name.upper()}"))
            if name in section_fields
            else empty_array
        ).alias(name)
        for name in _FIELD_PARSERS
    )
    return F.when(get_field("document", path).isNotNull(), F.struct(*array_columns))


def _length_mismatch_sql(section: str) -> str:
    first_size, *other_sizes = (
        f"array_size({section}.{name})" for name in SECTIONS[section][1]
    )
    sizes_match_sql = " AND ".join(f"{first_size} = {size}" for size in other_sizes)
    return f"({section} IS NOT NULL AND ({sizes_match_sql}) IS NOT TRUE)"
