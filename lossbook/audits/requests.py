"""Audits for unmatched group numbers and duplicate report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import normalize_group_number
from lossbook.operators.families import known_group_numbers
from lossbook.operators.requests import requested_numbers
from lossbook.operators.skew import lookup_join


def unmatched_numbers(requests: DataFrame, control: DataFrame) -> DataFrame:
    """Find requested group numbers that match no family, suggesting the normalized number if it is known."""
    known_numbers = known_group_numbers(control).selectExpr(
        "grpnum AS spelling", "grpnum AS known"
    )
    exploded = requests.selectExpr(
        "set_id", "posexplode(grpnums) AS (pos, grpnum)"
    ).filter("grpnum IS NOT NULL")
    unmatched = (
        lookup_join(
            exploded.selectExpr("*", "grpnum AS spelling"),
            known_numbers,
            ["spelling"],
            "left",
        )
        .selectExpr("*", "count(known) OVER (PARTITION BY set_id) = 0 AS request_empty")
        .filter("known IS NULL")
        .select(
            "set_id",
            "pos",
            "grpnum",
            "request_empty",
            normalize_group_number("grpnum").alias("spelling"),
        )
    )
    return lookup_join(unmatched, known_numbers, ["spelling"], "left").selectExpr(
        "set_id", "pos", "grpnum", "known AS suggestion", "request_empty"
    )


def equivalent_requests(validated: DataFrame, members: DataFrame) -> DataFrame:
    """Group accepted requests that must produce the same combined figures.

    Requests are equivalent if they have the same families, report type and, when they include
    experience, years. Family sets are compared in full rather than by hash; each is about the size
    of the request's roster.
    """
    accepted = validated.filter("reject_reason IS NULL")
    family_sets = (
        requested_numbers(accepted)
        .join(members, "grpnum")
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_set(grpuid)) AS families"))
    )
    normalized_requests = accepted.join(family_sets, "set_id", "left").selectExpr(
        "set_id",
        "report_type",
        "coalesce(families, array()) AS families",
        "if(wants_experience, array(year(fromdate), year(thrudate)), array()) AS years",
    )
    equivalence_key = ["report_type", "families", "years"]
    equivalence_classes = normalized_requests.groupBy(*equivalence_key).agg(
        F.expr("min(set_id) AS first_set_id"), F.expr("count(*) AS equivalent_count")
    )
    return lookup_join(
        normalized_requests, equivalence_classes, equivalence_key
    ).selectExpr(
        "set_id",
        "bigint(size(families)) AS family_count",
        "first_set_id",
        "equivalent_count",
    )
