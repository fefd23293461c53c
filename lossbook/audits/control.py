"""Data quality checks for the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import totals
from lossbook.operators.families import IS_PRIMARY, mark_shared, filter_not_null
from lossbook.operators.graphs import connected_components, follow_pointers
from lossbook.operators.skew import lookup_join
from lossbook.rules import CURRENT_SYSTEMS
from lossbook.session import materialize


def audit_group_control(control: DataFrame) -> DataFrame:
    """Check each family for issues that cause report failures, missing roster entries or double counting."""
    group_stats = (
        control.filter("grpuid IS NOT NULL")
        .groupBy("grpuid", "grpnum")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({IS_PRIMARY}) AS primary_count"),
            F.expr(
                f"count_if({IS_PRIMARY} AND prmgrpname IS NULL) AS unnamed_primaries"
            ),
            F.count_if(F.col("grpsystem").isin(*CURRENT_SYSTEMS)).alias("current_rows"),
        )
    )
    family_stats = (
        mark_shared(group_stats)
        .groupBy("grpuid")
        .agg(
            *totals("row_count"),
            F.expr("count(grpnum) AS number_count"),
            *totals("primary_count", "unnamed_primaries"),
            F.expr(
                "count_if(grpnum IS NOT NULL AND row_count > 1) AS repeated_numbers"
            ),
            F.expr("count_if(is_shared) AS shared_numbers"),
            F.expr("bool_or(grpnum IS NOT NULL AND current_rows > 0) AS reachable"),
        )
    )
    issue_count_sql = "unnamed_primaries + repeated_numbers + shared_numbers"
    return family_stats.selectExpr(
        "*", f"reachable AND primary_count = 1 AND {issue_count_sql} = 0 AS sound"
    )


def cluster_linked_families(control: DataFrame) -> DataFrame:
    """Cluster families into connected components linked by shared group numbers."""
    listings = materialize(
        mark_shared(
            filter_not_null(control, "grpuid").select("grpuid", "grpnum").distinct()
        )
    )
    # Link each family to the group number's first family to avoid generating all pairwise edges.
    components = connected_components(
        listings.selectExpr("grpuid AS a", "first_grpuid AS b")
    )
    # Count each group number only under its first family, so it is counted once per cluster.
    families = (
        listings.groupBy("grpuid")
        .agg(
            F.expr("count(grpnum) FILTER (WHERE grpuid = first_grpuid) AS number_count")
        )
        .join(components.withColumnRenamed("node", "grpuid"), "grpuid", "left")
        .selectExpr("grpuid", "coalesce(root, grpuid) AS cluster_id", "number_count")
    )
    clusters = families.groupBy("cluster_id").agg(
        F.count("*").alias("family_count"), *totals("number_count")
    )
    return lookup_join(families.drop("number_count"), clusters, ["cluster_id"]).select(
        "grpuid", *clusters.columns
    )


def resolve_ultimate_primary(control: DataFrame) -> DataFrame:
    """Resolve each record's root primary by following parent pointers, flagging broken chains and cycles.

    A record with multiple parents points to itself if it is one of them, otherwise to the smallest.
    """
    edges = filter_not_null(control, "grpsystem", "grpnum").selectExpr(
        "struct(grpsystem AS system, grpnum AS number) AS node",
        "if(prmsystem IS NULL OR prmgrpnum IS NULL, NULL,"
        " struct(prmsystem AS system, prmgrpnum AS number)) AS head",
    )
    parent_pointers = edges.groupBy("node").agg(
        F.expr("if(bool_or(head = node), node, min(head)) AS target")
    )
    return follow_pointers(parent_pointers).selectExpr(
        "node.system AS grpsystem",
        "node.number AS grpnum",
        "outcome",
        "if(outcome = 'resolved', target.system, NULL) AS root_system",
        "if(outcome = 'resolved', target.number, NULL) AS root_grpnum",
        "if(outcome = 'resolved', int(hops), NULL) AS hops",
    )
