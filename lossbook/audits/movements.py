"""Family membership changes between two snapshots of the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.amounts import MONEY_COLUMNS, totals
from lossbook.operators.families import prefilter_facts, filter_not_null
from lossbook.operators.skew import lookup_join
from lossbook.schemas import MONEY_TOTAL
from lossbook.session import materialize


def family_movements(
    old: DataFrame, new: DataFrame, experience: DataFrame, years: tuple[int, int]
) -> DataFrame:
    """Diff listing counts per family and group between two control tables, and compute the financial impact.

    ``movement`` is ``relisted`` (count changed within the family), ``joined`` (from ``other_families``),
    ``left`` (for ``other_families``), ``new`` or ``closed``. The effect columns are the group's premium
    and claims over ``years`` multiplied by the change in its listing count, so they sum to the change
    in the family's reported totals.
    """
    snapshots = old.withColumn("is_old", F.lit(True)).unionByName(
        new.withColumn("is_old", F.lit(False))
    )
    listings = materialize(
        filter_not_null(snapshots, "grpuid", "grpnum")
        .groupBy("grpuid", "grpnum")
        .agg(
            F.expr("count_if(is_old) AS old_listings"),
            F.expr("count_if(NOT is_old) AS new_listings"),
        )
    )
    changed_listings = listings.filter("old_listings != new_listings")
    families_by_group = (
        listings.join(changed_listings.select("grpnum"), "grpnum", "left_semi")
        .groupBy("grpnum")
        .agg(
            *(
                F.expr(
                    f"sort_array(collect_list(grpuid) FILTER (WHERE {snapshot}_listings > 0)) AS {snapshot}_families"
                )
                for snapshot in ("old", "new")
            )
        )
    )
    postings = filter_not_null(experience, "lob", "lobdesc").filter(
        F.col("expyr").between(*years)
    )
    group_totals = (
        prefilter_facts(postings, changed_listings)
        .groupBy("grpnum")
        .agg(*totals(*MONEY_COLUMNS))
    )

    movement_sql = """
        CASE WHEN old_listings = 0 THEN if(size(old_families) > 0, 'joined', 'new')
             WHEN new_listings = 0 THEN if(size(new_families) > 0, 'left', 'closed')
             ELSE 'relisted'
        END
    """
    other_families_sql = "CASE WHEN old_listings = 0 THEN old_families WHEN new_listings = 0 THEN new_families ELSE array() END"
    effect_template = f"CAST((new_listings - old_listings) * coalesce({{}}, 0) AS {MONEY_TOTAL.simpleString()})"
    return lookup_join(
        changed_listings,
        families_by_group.join(group_totals, "grpnum", "left"),
        ["grpnum"],
    ).selectExpr(
        *listings.columns,
        f"{movement_sql} AS movement",
        f"{other_families_sql} AS other_families",
        f"{effect_template.format('earnedprem')} AS premium_effect",
        f"{effect_template.format('incclaims')} AS claims_effect",
    )
