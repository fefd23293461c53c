"""Tests for skew-handling operators and the query plans that the jobs rely on."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lossbook.catalog import discover_queries
from lossbook.operators.as_of import aggregate_as_of
from lossbook.operators.families import family_members, resolve_families
from lossbook.operators.graphs import connected_components, follow_pointers
from lossbook.operators.requests import validate_requests
from lossbook.operators.skew import ROWS_PER_SALT, hot_keys, lookup_join, salted_join
from lossbook.plans.book import Book
from lossbook.session import (
    materialize,
    run_concurrently,
    session_settings,
    task_count,
    temporary_tables,
)
from lossbook.sources.tables import Tables
from tests.support import (
    NOW,
    assert_same_rows,
    run_reference_query,
    get_file_mtimes,
    create_dataframe,
    make_control_row,
    get_physical_plan,
    posting,
    request,
    run,
    use,
    values,
    write_tables,
)

QUERIES = discover_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def create_skewed_dataframe(spark, row_count, hot_row_count, value_column):
    return spark.range(row_count, numPartitions=8).selectExpr(
        f"if(id < {hot_row_count}, 0, id) AS key", f"id AS {value_column}"
    )


@pytest.mark.parametrize(
    ("hot_left_rows", "hot_right_rows"), [(900, 3), (3, 900), (300, 300)]
)
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, hot_left_rows, hot_right_rows
):
    left_df = create_skewed_dataframe(spark, 1_000, hot_left_rows, "a")
    right_df = create_skewed_dataframe(spark, 1_000, hot_right_rows, "b")
    joined_df = salted_join(
        left_df,
        right_df,
        ["key"],
        hot_keys(left_df, "key", 10),
        hot_keys(right_df, "key", 10),
    )
    assert values(joined_df) == values(left_df.join(right_df, "key"))
    rows_per_partition = Counter(
        values(joined_df.select(F.spark_partition_id().alias("task")), "task")
    )
    assert max(rows_per_partition.values()) < 0.55 * rows_per_partition.total()


def test_aqe_splits_skewed_lookup_join_against_aggregate(spark):
    with session_settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        skewed_df = create_skewed_dataframe(spark, 50_000, 45_000, "a")
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_aqe_splits_requests_skewed_by_group_number(spark):
    with session_settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        requests_df = create_skewed_dataframe(
            spark, 50_000, 45_000, "set_id"
        ).selectExpr("set_id", "array(string(key)) AS grpnums")
        resolved_df = resolve_families(
            requests_df,
            family_members(
                create_dataframe(spark, "group_control", [make_control_row("0", 1)])
            ),
        )
        assert len(resolved_df.collect()) == 45_000
        assert "skew=true" in get_physical_plan(resolved_df)


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    """Write a skewed dataset: one group number is in most requests, and another family has most control rows."""
    ids = range(2 * ROWS_PER_SALT + 1)
    members = [make_control_row(f"m{n}", 3) for n in ids]
    hot_key_requests = [
        request(n, ["hot", "b"][: 1 + n % 2], run_separate=True) for n in ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        group_control=[
            make_control_row("hot", 1),
            make_control_row("b", 2),
            *members,
            make_control_row("m0", 2, "b"),
        ],
        experience=[
            posting("hot", 3, 1),
            posting("b", 5, 2),
            *(posting(f"m{n}", n, 1) for n in ids),
        ],
        utilization=[
            use("hot", "Exam", 3),
            use("b", "Exam", 5),
            *(use(f"m{n}", "Crown", 1) for n in ids),
        ],
        report_requests=[request(-1, ["m0"]), *hot_key_requests],
    )


@pytest.mark.parametrize(
    "name",
    [
        "assemble_reports",
        "family_experience",
        "family_utilization",
        "reconcile_report_totals",
    ],
)
def test_results_match_reference_with_hot_keys_and_broadcast_disabled(
    spark, hot_folder, name
):
    with session_settings(spark, NO_BROADCAST):
        assert_same_rows(
            QUERIES[name](spark, hot_folder), run_reference_query(hot_folder, name)
        )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_aggregates_match_range_join(spark, forward):
    rng = random.Random(3)

    def make_random_runs(count):
        return [
            run(rng.choice("abc"), NOW + timedelta(hours=7 * rng.randrange(30)), str(n))
            for n in range(count)
        ]

    probes = make_random_runs(60)
    events = make_random_runs(40)
    expected = []
    for probe in probes:
        offsets = [
            (event, event["runts"] - probe["runts"])
            for event in events
            if event["grplist"] == probe["grplist"]
        ]
        matches = [
            int(event["username"])
            for event, offset in offsets
            if (offset if forward else -offset) >= timedelta(0)
        ]
        expected.append(
            (
                probe["username"],
                sum(matches) if matches else None,
                max(matches, default=None),
            )
        )

    events_df = create_dataframe(spark, "utilization_log", events)
    actual_df = aggregate_as_of(
        create_dataframe(spark, "utilization_log", probes).withColumnRenamed(
            "runts", "at"
        ),
        events_df.selectExpr(
            "grplist", "runts AS at", "int(username) AS total", "total AS top"
        ),
        ["grplist"],
        {"total": "sum", "top": "max"},
        forward=forward,
    )
    assert values(actual_df, "username", "total", "top") == sorted(expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert values(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected)


def test_follow_pointers_handles_long_chains_cycles_and_dangling_pointers(spark):
    chain = {node: max(node - 1, 0) for node in range(70)}
    cyclic = {node: node + 1 for node in range(100, 140)} | {140: 130}
    dangling = {node: node + 1 for node in range(200, 240)} | {300: None, 301: 300}
    pointers = chain | cyclic | dangling
    paths_df = follow_pointers(
        spark.createDataFrame(list(pointers.items()), "node long, target long")
    )
    assert values(
        paths_df.filter("outcome = 'resolved'"), "node", "target", "hops"
    ) == [(node, 0, node) for node in chain]
    assert values(paths_df.filter("outcome = 'cycle'"), "node") == list(cyclic)
    assert values(paths_df.filter("outcome = 'broken'"), "node") == list(dangling)


@pytest.mark.parametrize("count", [1, 5_000])
def test_batch_of_any_size_aggregates_only_requested_families_and_years(
    spark, tmp_path, count
):
    folder = write_tables(
        tmp_path,
        group_control=[
            make_control_row(f"g{number}", number // 2) for number in range(12_000)
        ],
        experience=[
            posting(f"g{number}", 1, 1, year)
            for number in range(12_000)
            for year in (2022, 2023)
        ],
        report_requests=[
            request(family, [f"g{2 * family}"], report_type="E")
            for family in range(count)
        ],
    )
    source_tables = Tables.in_folder(spark, folder)
    tables = Tables.of(
        group_control=source_tables["group_control"],
        experience=source_tables["experience"],
    )
    book = Book(tables).narrowed_to(
        validate_requests(source_tables["report_requests"], NOW)
    )

    assert values(book.experience, "grpuid", "expyr", "earnedprem") == [
        (family, 2023, 2) for family in range(count)
    ]
    assert values(book.utilization) == []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = (
            line
            for line in get_physical_plan(book.tables["experience"]).splitlines()
            if "experience.parquet" in line
        )
    assert "GreaterThanOrEqual(expyr,2023), LessThanOrEqual(expyr,2025)" in scan
    assert ("In(grpnum" in scan) == (count == 1)


def test_postings_are_scanned_once_with_column_pruning(spark, tiny_folder):
    plan = get_physical_plan(QUERIES["experience_summary"](spark, tiny_folder))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "earnedprem" in line
    ]
    assert len(scans) == 1
    assert "loadts" not in scans[0]


def test_render_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, tiny_folder
):
    plan = get_physical_plan(QUERIES["render_reports"](spark, tiny_folder))
    for forbidden in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit_unless_kept(
    spark, tmp_path
):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), temporary_tables(spark) as keep:
            (intermediate_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3, numPartitions=1))
            )
            retained_df = keep(intermediate_df)
            assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert [
        path.as_uri() for path in get_file_mtimes(tmp_path) if path.suffix == ".parquet"
    ] == retained_df.inputFiles()
    assert values(retained_df, "id") == [0, 1, 2]


def test_task_count_is_at_least_spark_default_when_shuffle_partitions_unset(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert task_count(spark) == 3
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert task_count(spark) == max(200, spark.sparkContext.defaultParallelism)
