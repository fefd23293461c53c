"""Account family membership, primary records and member rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.amounts import totals
from lossbook.functions.text import clean_group_name
from lossbook.operators.requests import REQUEST_KEY, requested_numbers
from lossbook.operators.skew import HotKeys, hot_keys, lookup_join, salted_join
from lossbook.rules import CURRENT_SYSTEMS

FAMILY_KEY = ("grpuid",)
IS_PRIMARY = "grpnum = prmgrpnum AND grpsystem = prmsystem"
_HASH_BUCKETS = 1 << 21


def family_members(
    control: DataFrame, systems: Sequence[str] = CURRENT_SYSTEMS
) -> DataFrame:
    """Return one row per family and member group.

    ``listings`` is the number of control rows for the pair. Facts have no system column, so a group
    that is listed twice counts twice in its family's totals. ``in_current_system`` is true if any
    listing is in ``systems``.
    """
    is_current = F.col("grpsystem").isin(*systems).eqNullSafe(True)
    return (
        control.filter("grpnum IS NOT NULL AND grpuid IS NOT NULL")
        .groupBy("grpnum", "grpuid")
        .agg(
            F.count("*").alias("listings"),
            F.bool_or(is_current).alias("in_current_system"),
        )
    )


def mark_shared(members: DataFrame) -> DataFrame:
    """Flag groups in multiple families with ``is_shared``, and add their minimum ``grpuid`` as ``first_grpuid``."""
    shared = (
        members.groupBy("grpnum")
        .agg(F.min("grpuid").alias("smallest"), F.max("grpuid").alias("largest"))
        .filter("smallest < largest")
    )
    return lookup_join(members, shared, ["grpnum"], "left").selectExpr(
        *members.columns,
        "smallest IS NOT NULL AS is_shared",
        "coalesce(smallest, grpuid) AS first_grpuid",
    )


def first_families(members: DataFrame) -> DataFrame:
    """Return the minimum ``grpuid`` for each group."""
    return members.groupBy("grpnum").agg(F.min("grpuid").alias("grpuid"))


def known_group_numbers(control: DataFrame) -> DataFrame:
    """Return the distinct group numbers that belong to a family."""
    return (
        control.filter("grpnum IS NOT NULL AND grpuid IS NOT NULL")
        .select("grpnum")
        .distinct()
    )


def primary_records(control: DataFrame) -> DataFrame:
    """Return the control rows that reference themselves as their family's primary, with a cleaned display name."""
    return control.filter(IS_PRIMARY).select(
        "grpsystem",
        "grpnum",
        "grpuid",
        "prmgrpname",
        clean_group_name("prmgrpname").alias("clean_name"),
    )


def resolve_families(
    requests: DataFrame, members: DataFrame, keep: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Map requested group numbers to their families, returning one row per request and family.

    ``keep`` lists the request key and any pass-through columns. ``members`` is not partitioned by
    ``grpnum`` alone, so adaptive query execution can split skewed partitions in the join.
    """
    return (
        requested_numbers(requests, keep)
        .join(members, "grpnum")
        .groupBy(*keep, "grpuid")
        .agg(
            F.count("*").alias("matched_numbers"),
            F.bool_or("in_current_system").alias("via_current_system"),
        )
    )


def hot_family_keys(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Find the hot keys among the requested families."""
    request_counts = requested_numbers(requests, keep=()).groupBy("grpnum").count()
    return hot_keys(
        lookup_join(members, request_counts, ["grpnum"]), "grpuid", weight="count"
    )


def group_roster(
    requests: DataFrame,
    members: DataFrame,
    primaries: DataFrame,
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Return the numbered primary records of the families that each request matches in a current system."""
    matched = resolve_families(requests, members, key).filter("via_current_system")
    roster = join_primaries(
        matched.select(*key, "grpuid"),
        primaries,
        hot_family_keys(requests, members),
        hot_keys(primaries, "grpuid"),
    )
    window = Window.partitionBy(*key).orderBy(
        "grpuid", "grpsystem", "grpnum", F.asc_nulls_last("prmgrpname")
    )
    position = F.row_number().over(window).alias("pos")
    return roster.select(*key, position, "grpuid", "grpsystem", "grpnum", "prmgrpname")


def join_primaries(
    families: DataFrame,
    primaries: DataFrame,
    family_hot_keys: HotKeys,
    primary_hot_keys: HotKeys,
) -> DataFrame:
    """Join each row to all primary records of its family; ``prmgrpname`` holds the cleaned display name."""
    # Collapse duplicates to a count and re-expand after the join, since identical rows would get the same salt.
    deduplicated = primaries.groupBy(
        "grpuid", "grpsystem", "grpnum", F.col("clean_name").alias("prmgrpname")
    ).agg(F.count("*").alias("_copies"))
    joined = salted_join(
        families, deduplicated, FAMILY_KEY, family_hot_keys, primary_hot_keys
    )
    return joined.withColumn("_copies", F.expr("explode(sequence(1, _copies))")).drop(
        "_copies"
    )


def prefilter_facts(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefilter facts to ``groups`` with a broadcast semi join, without shuffling the facts.

    Only hash bucket IDs are broadcast, so the size is bounded regardless of the number of groups.
    Hash collisions cause false positives: any other group in a matching bucket keeps all its facts too.
    """
    bucket = F.expr(f"pmod(hash(grpnum), {_HASH_BUCKETS})")
    group_buckets = groups.select(bucket.alias("_slot")).distinct()
    return facts.join(F.broadcast(group_buckets), bucket == F.col("_slot"), "left_semi")


def total_by_member(
    facts: DataFrame, members: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute each member group's contribution to its family's totals, per ``by`` key.

    Rows with a null in ``by`` are excluded. The result has the ``measures`` and ``row_count``,
    each multiplied by the member's listings. Facts are pre-aggregated per group before the join to
    the control table, so even the largest group contributes only a few rows to the join.
    """
    per_group = (
        filter_not_null(facts, "grpnum", *by)
        .groupBy("grpnum", *by)
        .agg(*totals(*measures), F.count("*").alias("row_count"))
    )
    return weight_by_listings(per_group, members, [*measures, "row_count"])


def weight_by_listings(
    per_group: DataFrame, members: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Join each group's totals to its families, multiplying ``measures`` by ``listings``."""
    weighted = {name: F.expr(f"{name} * listings") for name in measures}
    return per_group.join(members, "grpnum").withColumns(weighted)


def total_by_family(
    facts: DataFrame, members: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per family and ``by`` key, with the contributing ``row_count`` and ``group_count``."""
    return (
        total_by_member(facts, members, by, measures)
        .groupBy("grpuid", *by)
        .agg(*totals(*measures, "row_count"), F.count("*").alias("group_count"))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def mark_requested(
    df: DataFrame, requests: DataFrame, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Add a ``requested`` flag that is true if the row's ``grpnum`` is explicitly listed in its request."""
    requested_groups = requested_numbers(requests, key).withColumn(
        "requested", F.lit(True)
    )
    return df.join(requested_groups, [*key, "grpnum"], "left").fillna(
        False, "requested"
    )
