"""Tests for commit folders, keyed tables and file exports."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lossbook.schemas import LONG, TEXT, schema
from lossbook.stores.commits import CommitFolder, write_dataset
from lossbook.stores.documents import DocumentStore
from lossbook.stores.exports import export_html
from lossbook.stores.keyed_table import MAX_VERSIONS, KeyedTable
from tests.support import get_physical_plan, count_scanned_rows, values

NAME_AMOUNT_SCHEMA = schema(name=TEXT, amount=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NAME_AMOUNT_SCHEMA)


def test_reads_only_committed_data(spark, pairs, output):
    folder = CommitFolder(spark, output)
    assert values(folder.read("rows", NAME_AMOUNT_SCHEMA)) == []
    with folder.commit("load 2025/01: a.b") as path:
        write_dataset(pairs(("a", 1)), path, "rows")
        assert values(folder.read("rows", NAME_AMOUNT_SCHEMA)) == []
    with pytest.raises(KeyboardInterrupt), folder.commit("stopped") as aborted_path:
        write_dataset(pairs(("b", 2)), aborted_path, "rows")
        raise KeyboardInterrupt

    assert values(folder.read("rows", NAME_AMOUNT_SCHEMA)) == [("a", 1)]
    assert [commit.label for commit in folder.history()] == ["load 2025/01: a.b"]
    Path(output, "2024-someone-elses").mkdir()
    assert folder.unused_folders() == [aborted_path]


def test_snapshot_replaces_earlier_commits_but_keeps_their_labels(spark, pairs, output):
    folder = CommitFolder(spark, output)
    for label, is_snapshot in (("a", False), ("b", True), ("c", False)):
        with folder.commit(label, snapshot=is_snapshot) as path:
            write_dataset(pairs((label, 1)), path, "rows")
    assert values(folder.read("rows", NAME_AMOUNT_SCHEMA), "name") == ["b", "c"]
    assert folder.unused_folders() == [folder.find("a").path]


def test_concurrent_write_conflict_aborts_commit(spark, output):
    folder = CommitFolder(spark, output)
    with pytest.raises(RuntimeError, match="Another job"), folder.commit("slow"):
        with CommitFolder(spark, output).commit("fast"):
            pass
    assert [commit.label for commit in folder.history()] == ["fast"]


@pytest.mark.parametrize("max_versions", [2, 16])
def test_upsert_replaces_all_rows_for_matching_keys(spark, pairs, output, max_versions):
    table = KeyedTable(
        spark, output, NAME_AMOUNT_SCHEMA, ["name"], max_versions=max_versions
    )
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)), "first")
    table.upsert(pairs(("a", 5)), "second")
    table.upsert(pairs(("b", 6), ("b", 7), ("d", 8)), "third")
    table.upsert(pairs(("d", 9)), "fourth")
    assert not table.upsert(pairs(("a", 0)), "first")

    assert (
        max(
            Counter(
                Path(file).parent.name for file in table.read().inputFiles()
            ).values()
        )
        <= max_versions
    )
    assert values(table.read()) == [("a", 5), ("b", 6), ("b", 7), ("c", 4), ("d", 9)]
    assert values(table.lookup(pairs(("a", 0), ("c", 0), ("z", 0)).select("name"))) == [
        ("a", 5),
        ("c", 4),
    ]


def test_merging_one_key_reads_and_compacts_one_bucket(spark, pairs, output):
    table = KeyedTable(
        spark, output, NAME_AMOUNT_SCHEMA, ["name"], buckets=10, max_versions=2
    )
    table.upsert(
        spark.range(10_000).selectExpr("string(id) AS name", "id AS amount"), "all"
    )
    for label in ("once", "twice"):
        assert count_scanned_rows(table.lookup(pairs(("7", 0)))) < 1_200
        table.merge(pairs(("7", 1)), label, [F.sum("amount").alias("amount")])
        assert len(list(Path(table.folder.find(label).path).glob("rows/bucket=*"))) == 1

    assert values(table.written_by(table.folder.find("twice").path)) == [("7", 9)]
    assert values(table.read().agg(F.count("*"), F.sum("amount"))) == [
        (10_000, sum(range(10_000)) + 2)
    ]
    assert table.unused_folders() == [table.folder.find("once").path]


def test_fetch_scan_stays_bounded_after_forty_updates(spark, output):
    def create_documents(count, html):
        return spark.range(count, numPartitions=1).selectExpr(
            "string(id) AS report_name", f"'{html}' AS html"
        )

    store = DocumentStore(spark, output)
    store.store(create_documents(4_000, "first"))
    for version in range(40):
        store.store(create_documents(1, version))
    fetched_df = store.fetch(create_documents(1, "").drop("html"))
    assert (
        get_physical_plan(fetched_df).count("FileScan") == 2
        and len(fetched_df.inputFiles()) <= MAX_VERSIONS
    )
    assert count_scanned_rows(fetched_df) < 1_200
    assert values(fetched_df) == [("0", True, "39")]


def test_export_preserves_content_for_long_and_unsafe_names(spark, tmp_path):
    documents = [
        ("short", "<p>é\r\n</p>"),
        ("x" * 300 + "1", "one"),
        ("x" * 300 + "2", "two"),
        ("x/../../y", "up"),
    ]
    df = spark.createDataFrame(documents, "report_name string, html string")
    export_dir = str(tmp_path / "für alle")
    assert export_html(df, export_dir) == 4
    assert Path(export_dir, "short.html").read_bytes().decode() == "<p>é\r\n</p>"
    assert sorted(path.read_text() for path in Path(export_dir).glob("x*.html")) == [
        "one",
        "two",
        "up",
    ]
    manifest = values(
        spark.read.json(f"{export_dir}/manifest"), "report_name", "file_name"
    )
    assert [
        (name, Path(export_dir, file).read_bytes().decode()) for name, file in manifest
    ] == sorted(documents)
    with pytest.raises(FileExistsError):
        export_html(df, export_dir)
