"""End-to-end CLI tests, from input files to generated documents."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lossbook import schemas
from lossbook.cli import main
from lossbook.stores.archives import UploadArchive
from tests.pages import ParsedPage
from tests.support import (
    NOW,
    create_arrow_table,
    make_control_row,
    posting,
    request,
    run,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        group_control=[
            make_control_row("01", 1, name="Bolt/Nut"),
            make_control_row("02", 1, head="01"),
        ],
        experience=[posting("02", 200, 50)],
        report_requests=[request(0, ["02"])],
    )


@pytest.fixture
def files(tmp_path):
    def write_json_files(*payloads):
        (tmp_path / "in box").mkdir()
        for index, payload in enumerate(payloads):
            (tmp_path / "in box" / f"{index}.json").write_text(json.dumps(payload))
        return str(tmp_path / "in box")

    return write_json_files


def read_pages(folder):
    pages = [
        ParsedPage(path.read_text("utf-8")) for path in Path(folder).glob("*.html")
    ]
    return sorted(pages, key=lambda page: page.texts["h1"])


def test_fetch_returns_report_generated_by_batch(tables, output, tmp_path, capsys):
    (tmp_path / "layout.toml").write_text("page = '<h1>$title to $thrudate</h1>'")
    options = [
        "--tables",
        tables,
        "--output",
        output,
        "--clock",
        str(NOW),
        "--layout",
        str(tmp_path / "layout.toml"),
    ]
    main(["batch", f"{tables}/report_requests.parquet", *options])
    assert "/reports/250815-093000-0-bolt-nut-0" in capsys.readouterr().out

    main(["fetch", "/reports/250815-093000-0-bolt-nut-0", "--output", output])
    assert capsys.readouterr().out == "<h1>Bolt Nut to 2025-06-30</h1>\n"
    with pytest.raises(SystemExit, match="no report"):
        main(["fetch", "990101-000000-0-x-0", "--output", output])


def test_uploads_processes_valid_files_and_rejects_invalid_files(
    spark, tables, files, output, capsys
):
    upload_dir = files(
        {
            "DSN": "ignored",
            "batchdata": [{"grpnums": ["01"], "thrudate": "2024-12-31"}],
        },
        [],
    )
    Path(upload_dir, "0.json").write_text(
        Path(upload_dir, "0.json").read_text(), "utf-16"
    )
    Path(upload_dir, "2.json").write_text('{"batchdata": []}', "utf-8-sig")
    Path(upload_dir, "3.json").write_text('{"batchdata": [], "by": "Zoé"}', "latin-1")
    Path(upload_dir, "ünfilled 100%.json").touch()
    main(
        [
            "uploads",
            upload_dir,
            "--tables",
            tables,
            "--output",
            output,
            "--html",
            f"{output}-html",
        ]
    )
    (page,) = read_pages(f"{output}-html")
    assert page.tables[0][-1] == ["Loss Ratio", "25.00%"]
    assert values(UploadArchive(spark, output).receipts(), "file_name", "refusal") == [
        ("0.json", None),
        ("1.json", "no_batch_list"),
        ("2.json", None),
        ("3.json", "bad_json"),
        ("ünfilled 100%.json", "bad_json"),
    ]
    undecoded_receipts = (
        UploadArchive(spark, output).receipts().dropna(subset="undecoded")
    )
    assert values(undecoded_receipts, "undecoded") == [
        Path(upload_dir, "3.json").read_bytes()
    ]

    document = UploadArchive(spark, output).documents.read().first()
    assert f"/reports/{document.report_name}" in capsys.readouterr().out
    main(
        [
            "fetch",
            document.report_name,
            "--upload",
            str(document.upload_id),
            "--output",
            output,
        ]
    )
    assert capsys.readouterr().out == document.html + "\n"


def test_legacy_writes_one_document_per_accepted_request(spark, tables, files, output):
    config = [
        {"grpnum": "01"},
        {"grpnum": "02"},
        {"grpnum": ["01"], "title": "Given"},
        {"grpnum": []},
        {"title": "?"},
    ]
    configs = files({"config": config}, {"grpnum": "01"})
    main(
        [
            "legacy",
            configs,
            "--tables",
            tables,
            "--output",
            output,
            "--clock",
            str(NOW),
            "--html",
            f"{output}-html",
        ]
    )

    pages = read_pages(f"{output}-html")
    assert [(*page.texts["h1"], len(page.tables)) for page in pages] == [
        ("Bolt Nut", 2),
        ("Given", 2),
        ("Multiple Groups", 1),
        ("Unknown Group", 2),
    ]
    rejected_files = spark.read.parquet(f"{output}/0*/refused_files")
    assert values(rejected_files, "file_name", "refusal") == [("1.json", "no_request")]
    assert values(spark.read.parquet(f"{output}/0*/requests"), "reject_reason") == [
        None
    ] * 4 + ["missing_grpnums"]


def test_legacy_run_separate_writes_one_document_per_member(
    spark, tables, files, output
):
    configs = files({"config": {"grpnum": "01", "title": "Whole", "runSeparate": True}})
    main(
        [
            "legacy",
            configs,
            "--tables",
            tables,
            "--output",
            output,
            "--clock",
            str(NOW),
            "--html",
            f"{output}-html",
        ]
    )

    member_page, combined_page = read_pages(f"{output}-html")
    assert (member_page.texts["h1"], combined_page.texts["h1"]) == (
        ["Unknown Group"],
        ["Whole"],
    )
    assert member_page.tables[0][1:] == [
        ["2024-01-01", "$200.00", "$50.00", "25.00%", "4"]
    ]
    assert values(
        spark.read.parquet(f"{output}/0*/member_figures"), "grpnum", "earnedprem"
    ) == [("02", 200)]


def test_single_renders_report_from_figures_file(files, output):
    figures = {
        "title": "Handed <in>",
        "fromdate": "spring",
        "thrudate": "autumn",
        "data": {
            "experience": {
                "LOB": ["VS", "VS", "VS"],
                "LOBDESC": ["Vision"] * 3,
                "EXPYR": [2022, 2021, 2022],
                "EARNEDPREM": [800, -1234.5, 0],
                "INCCLAIMS": [10_000, 0, None],
            },
            "utilization": {
                "LOB": ["VS"] * 4,
                "LOBDESC": ["Vision"] * 4,
                "BENEFITDESCRIPTION": ["Frames", "Lenses", "Frames", "Laser"],
                "UTILIZATION": [3, 8, 2, 4],
            },
        },
        "groupData": {
            "GRPUID": [5, None],
            "PRMSYSTEM": ["WYN"] * 2,
            "PRMGRPNUM": ["09"] * 2,
            "PRMGRPNAME": ["O'K", None],
        },
    }
    main(["single", files(figures), "--output", output, "--html", f"{output}-html"])
    (page,) = read_pages(f"{output}-html")
    assert (page.texts["h1"], page.texts["p"]) == (
        ["Handed <in>"],
        ["spring through autumn"],
    )
    assert page.tables[0] == [
        ["", "2021", "2022", "2022"],
        ["Earned Premium", "$-1,234.50", "$800.00", "$0.00"],
        ["Incurred Claims", "$0.00", "$10,000.00", "$0.00"],
        ["Loss Ratio", "-0.00%", "1,250.00%", "n/a"],
    ]
    assert page.tables[1][1:] == [["WYN", "09", "O'K", "5"], ["WYN", "09", "", ""]]
    assert page.tables[2][1:] == [["Lenses", "8"], ["Frames", "5"], ["Other", "4"]]


def test_stream_processes_pending_input_files(tables, output, tmp_path, capsys):
    (tmp_path / "utilization_log").mkdir()
    pq.write_table(
        create_arrow_table("utilization_log", [run("01", NOW, "zoe")]),
        tmp_path / "utilization_log" / "1.parquet",
    )
    main(["stream", "last-runs", str(tmp_path), "--tables", tables, "--output", output])
    assert "zoe" in capsys.readouterr().out


def test_query_saves_result_as_parquet(spark, tables, output):
    main(["query", "book_experience", "--tables", tables, "--save", output])
    assert values(spark.read.parquet(output), "grpuid", "loss_ratio") == [(1, 0.25)]


def test_batch_runs_in_parts_from_jdbc_source(
    spark, tables, output, tmp_path, monkeypatch
):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    for name in schemas.SOURCE_TABLES:
        source = spark.read.parquet(f"{tables}/{name}.parquet").withColumnRenamed(
            "grpsystem", "system"
        )
        source.toDF(*map(str.upper, source.columns)).write.jdbc(
            "jdbc:derby:memory:cli;create=true", f"T_{name}"
        )
    monkeypatch.setenv("BOOK_DATABASE", "cli")
    table_config = "".join(f"{name} = 'T_{name}'\n" for name in schemas.SOURCE_TABLES)
    # Disable predicate pushdown: Derby stores these strings in a type that it cannot compare.
    connection = "url = 'jdbc:derby:memory:$BOOK_DATABASE'\npushDownPredicate = false"
    (tmp_path / "book.toml").write_text(
        f"connections = 2\n[connection]\n{connection}\n[tables]\n{table_config}"
    )

    options = [
        "--tables",
        str(tmp_path / "book.toml"),
        "--output",
        output,
        "--clock",
        str(NOW),
    ]
    main(
        [
            "batch",
            f"{tables}/report_requests.parquet",
            *options,
            "--parts",
            "2",
            "--html",
            f"{output}-html",
        ]
    )
    (page,) = read_pages(f"{output}-html")
    assert page.tables[0][1] == ["Earned Premium", "$200.00"]


def test_load_converts_csv_extracts_to_parquet(output, tmp_path):
    for name, schema in schemas.SOURCE_TABLES.items():
        (tmp_path / name).mkdir()
        rows = "007,2025-01-01 08:00:00,ann\n" if name == "utilization_log" else ""
        (tmp_path / name / "extract.csv").write_text(
            ",".join(schema.names).upper() + "\n" + rows
        )
    main(["load", str(tmp_path), "--output", output])
    assert pq.read_table(f"{output}/utilization_log.parquet")[
        "grplist"
    ].to_pylist() == ["007"]
