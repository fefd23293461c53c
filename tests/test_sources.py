"""Tests for reading databases, extracts and JSON files."""

import json
import os
import uuid
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from lossbook import schemas
from lossbook.session import session_settings
from lossbook.sources import queries
from lossbook.sources.extracts import load_extracts, profile_tables, read_extract
from lossbook.sources.figure_files import validate_report_inputs
from lossbook.sources.legacy_configs import (
    read_legacy_requests,
    validate_legacy_configs,
)
from lossbook.sources.tables import Tables, conform_table
from lossbook.sources.uploads import decode_batch_files, read_batch_requests
from tests.support import (
    NOW,
    assert_same_rows,
    run_reference_query,
    create_dataframe,
    posting,
    run,
    create_tables,
    values,
)

POSTINGS = [
    *[posting("0000000001", "9999999999999999.99", "-0.01")] * 2,
    posting(
        "0000000001 ", None, 0, year=None, lobdesc="Sécurité 年", incurreddate=None
    ),
    posting(
        None, 1, 1, year=9999, lob="", loadts=datetime(2025, 1, 1, 1, 2, 3, 456789)
    ),
    *(
        posting("7", 1, 1, year=year, loadts=datetime(2020, 1, 1 + year))
        for year in range(9)
    ),
]


@pytest.fixture(scope="module")
def connection(spark):
    """Create an embedded Derby database in the driver JVM and return its JDBC options."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    postings_df = create_dataframe(spark, "experience", POSTINGS)
    postings_df.toDF(*(name.upper() for name in postings_df.columns)).coalesce(
        1
    ).write.jdbc(url, "POSTINGS")
    return {"url": url}


def test_csv_preserves_nulls_empty_strings_and_whitespace(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        'Extra,USERNAME,RunTs,GRPLIST\nx,"",2025-03-09 02:30:00.000001,007 \nx,,,"1,""2""\n3"\nx,é,,\n',
        "utf-8",
    )
    assert_same_rows(
        read_extract(spark, str(tmp_path), schemas.UTILIZATION_LOG, "csv"),
        [
            run("007 ", datetime(2025, 3, 9, 2, 30, 0, 1), ""),
            run('1,"2"\n3', None, None),
            run(None, None, "é"),
        ],
    )


def test_loaded_extracts_match_source_tables(spark, odd_folder, tmp_path, output):
    source_tables = Tables.in_folder(spark, odd_folder)
    for name in schemas.SOURCE_TABLES:
        columns = [
            f"string({column}) AS {column.upper()}"
            for column in reversed(source_tables[name].columns)
        ]
        extract_df = (
            source_tables[name]
            .selectExpr(*columns)
            .withColumnRenamed("GRPSYSTEM", "SYSTEM")
        )
        extract_df.write.json(str(tmp_path / name))
    loaded_tables = load_extracts(spark, str(tmp_path), output, "json")
    for name in schemas.SOURCE_TABLES:
        assert_same_rows(loaded_tables[name], source_tables[name])


def test_invalid_extract_errors_include_column_name(spark):
    source_df = spark.createDataFrame(
        [("1", "yesterday", "ann")], "GRPLIST string, RUNTS string, USERNAME string"
    )
    with pytest.raises(ValueError, match="'username' is missing"):
        conform_table(source_df.drop("USERNAME"), schemas.UTILIZATION_LOG)
    with pytest.raises(PySparkException, match="'runts' holds .* yesterday"):
        conform_table(source_df, schemas.UTILIZATION_LOG).collect()


def test_profile_counts_nulls_and_distinct_values_including_empty_tables(spark):
    tables = create_tables(
        spark,
        utilization_log=[run("1", NOW, None), run("1", NOW, ""), run("1 ", None, None)],
    )
    profile = values(profile_tables(tables, ["utilization_log", "group_control"]))
    assert profile[0] == ("group_control", "grpnum", 2, 0, 0, 0)
    assert [row[1:] for row in profile[6:]] == [
        ("grplist", 1, 3, 0, 2),
        ("runts", 2, 3, 1, 1),
        ("username", 3, 3, 2, 1),
    ]


def test_malformed_element_does_not_affect_other_elements(spark):
    mistyped = {"grpnums": [7, None, "é", 1.5], "title": 2024, "runSeparate": "true"}
    elements = [mistyped, '{"grpnums": "1"}', {"grpnums": "01"}]
    upload = {
        "upload_id": 1,
        "file_name": "A.Json",
        "uploaded_ts": NOW,
        "payload": json.dumps({"batchdata": elements}),
    }
    requests_df = read_batch_requests(
        create_dataframe(spark, "batch_uploads", [upload])
    )
    assert values(requests_df, "set_id", "grpnums", "title", "run_separate") == [
        (0, ["7", None, "é", None], "2024", None),
        (1, None, None, None),
        (2, ["01"], None, None),
    ]


def test_legacy_config_variants_are_parsed_or_rejected(spark):
    top_level_fields = {
        "grpnum": "top",
        "fromdate": "a",
        "thrudate": "b",
        "runSeparate": True,
    }
    contents = [
        top_level_fields | {"config": config}
        for config in (None, top_level_fields | {"grpnum": ["inner"]}, [])
    ]
    # The last payload is synthetic and intentionally truncated.
    payloads = [*map(json.dumps, contents), '{"grpnum": "1"}', "{"]
    configs_df = create_dataframe(
        spark,
        "legacy_configs",
        [{"config_id": n, "payload": text} for n, text in enumerate(payloads)],
    )
    requests_df = read_legacy_requests(configs_df)
    assert values(requests_df, "config_id", "grpnums", "run_separate") == [
        (0, ["top"], None),
        (1, ["inner"], True),
    ]
    rejected_df = validate_legacy_configs(configs_df).filter("refusal IS NOT NULL")
    assert values(rejected_df, "config_id", "refusal") == [
        (3, "no_request"),
        (4, "bad_json"),
    ]


def test_invalid_report_inputs_have_rejection_reason(spark):
    roster = dict.fromkeys(["GRPUID", "PRMSYSTEM", "PRMGRPNUM", "PRMGRPNAME"], [])
    utilization = dict.fromkeys(
        ["LOB", "LOBDESC", "BENEFITDESCRIPTION", "UTILIZATION"], []
    )
    contents = [
        {"groupData": roster, "data": {"utilization": utilization, "experience": None}},
        {"data": {"utilization": utilization}},
        {"groupData": roster, "data": {}},
        {"groupData": roster, "data": {"utilization": utilization | {"LOB": ["DN"]}}},
    ]
    # All payloads are synthetic; the last is intentionally empty.
    payloads = [*map(json.dumps, contents), ""]
    inputs_df = create_dataframe(
        spark,
        "report_inputs",
        [{"input_id": n, "payload": text} for n, text in enumerate(payloads)],
    )
    reasons = [None, "no_roster", "no_figures", "uneven_lists", "bad_json"]
    assert values(validate_report_inputs(inputs_df), "input_id", "refusal") == list(
        enumerate(reasons)
    )


def test_decode_batch_files_detects_encoding_and_rejects_corrupt_content(spark):
    text = ' {"batchdata": [{"title": "é\U0001d400"}]}'
    encodings = ["UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE"]
    valid = [
        (bom + text).encode(encoding)
        for bom in ("", "\ufeff")
        for encoding in encodings
    ]
    # Synthetic files, intentionally corrupted.
    lone_surrogate = text.replace("é", "\ud800").encode("utf-16-le", "surrogatepass")
    corrupt = [
        b"",
        text.encode("latin-1", "replace"),
        valid[1] + b" ",
        lone_surrogate,
        f"\ufeff\ufeff{text}".encode(),
    ]
    files_df = spark.createDataFrame(
        [
            (upload_id, "a.json", content)
            for upload_id, content in enumerate(valid + corrupt)
        ],
        "upload_id bigint, file_name string, content binary",
    )
    decoded_df = decode_batch_files(files_df).select(
        "upload_id", "refusal", "encoding", "requests.title"
    )
    expected = [(None, encoding, ["é\U0001d400"]) for encoding in encodings * 2] + [
        ("bad_json", None, None)
    ] * len(corrupt)
    assert [row[1:] for row in values(decoded_df)] == expected


def test_parsing_duplicate_keys_leaves_session_config_unchanged(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    upload = {
        "upload_id": 1,
        "file_name": "a.json",
        "payload": '{"batchdata": [{"title": "first", "title": "last"}]}',
    }
    with session_settings(spark, {config_key: "false"}):
        assert values(
            read_batch_requests(create_dataframe(spark, "batch_uploads", [upload])),
            "title",
        ) == ["last"]
        assert spark.conf.get(config_key) == "false"


@pytest.mark.parametrize(
    "name", ["read_batch_requests", "read_legacy_requests", "read_report_inputs"]
)
def test_readers_match_reference_without_recommended_session_config(
    spark, odd_folder, name
):
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert_same_rows(
            getattr(queries, name)(spark, odd_folder),
            run_reference_query(odd_folder, name),
        )


def test_arbitrary_length_integers_are_read_as_exact_strings(spark):
    digits = "9" * 39
    numbers = f'[{digits[1:]}, {digits}, -{digits}0, {digits}.5, 0.{digits}, "\\" {digits}", true]'
    padding = '{"grpnums": [1, "2"]}, ' * 20_000
    payloads = [
        f'{{"x": [{padding} 0], "batchdata": [{{"grpnums": {numbers}}}]}}',
        f'{{"batchdata": [{{{digits}: 1}}]}}',
    ]
    uploads_df = create_dataframe(
        spark,
        "batch_uploads",
        [{"file_name": "a.json", "payload": payload} for payload in payloads],
    )
    expected = [digits[1:], digits, f"-{digits}0", None, None, f'" {digits}', None]
    assert values(read_batch_requests(uploads_df), "grpnums") == [expected]
