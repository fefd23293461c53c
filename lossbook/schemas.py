"""Schemas for the source tables and request inputs.

Group numbers are zero-padded strings and are never cast to numeric types. Timestamps are
timezone-naive. Nulls and duplicate rows are allowed everywhere, except for the IDs and arrival
timestamps of the request inputs and the ``loadts`` of the fact tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


GROUP_CONTROL = schema(
    grpsystem=TEXT,
    grpnum=TEXT,
    grpuid=LONG,
    prmsystem=TEXT,
    prmgrpnum=TEXT,
    prmgrpname=TEXT,
)
EXPERIENCE = schema(
    grpnum=TEXT,
    lob=TEXT,
    lobdesc=TEXT,
    expyr=INT,
    earnedprem=MONEY,
    incclaims=MONEY,
    incurreddate=DATE,
    inforcecerts=INT,
    loadts=TIME,
)
UTILIZATION = schema(
    grpnum=TEXT,
    lob=TEXT,
    lobdesc=TEXT,
    benefitdescription=TEXT,
    utilization=LONG,
    loadts=TIME,
)
UTILIZATION_LOG = schema(grplist=TEXT, runts=TIME, username=TEXT)
LARGE_CLAIMS = schema(
    claim_id=LONG, grpnum=TEXT, lob=TEXT, incurreddate=DATE, amount=MONEY, loadts=TIME
)

REPORT_REQUESTS = schema(
    set_id=LONG,
    grpnums=ArrayType(TEXT),
    fromdate=TEXT,
    thrudate=TEXT,
    title=TEXT,
    run_separate=BooleanType(),
    report_type=TEXT,
    submitted_ts=TIME,
)
BATCH_UPLOADS = schema(upload_id=LONG, file_name=TEXT, uploaded_ts=TIME, payload=TEXT)
LEGACY_CONFIGS = schema(config_id=LONG, payload=TEXT)
REPORT_INPUTS = schema(input_id=LONG, payload=TEXT)

SOURCE_TABLES = {
    "group_control": GROUP_CONTROL,
    "experience": EXPERIENCE,
    "utilization": UTILIZATION,
    "utilization_log": UTILIZATION_LOG,
}
TABLES = {
    **SOURCE_TABLES,
    "prior_group_control": GROUP_CONTROL,
    "large_claims": LARGE_CLAIMS,
    "report_requests": REPORT_REQUESTS,
    "batch_uploads": BATCH_UPLOADS,
    "legacy_configs": LEGACY_CONFIGS,
    "report_inputs": REPORT_INPUTS,
}
