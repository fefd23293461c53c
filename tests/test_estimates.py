"""Test the accuracy of approximate queries against exact results."""

import math
import random
import re
import string
from itertools import combinations

from lossbook.analytics import queries, sketches
from lossbook.audits.names import find_similar_family_names
from lossbook.operators.skew import ROWS_PER_SALT
from lossbook.sources.tables import Tables
from tests.support import (
    DEFINITIONS,
    create_dataframe,
    make_control_row,
    query,
    records,
    values,
)


def test_approx_distinct_groups_is_within_five_percent(spark, folder):
    exact_counts = query(
        folder,
        """
        SELECT lob, benefitdescription, sum(u.utilization)::BIGINT AS uses, count(DISTINCT grpnum) AS groups
        FROM utilization AS u
        WHERE grpnum IS NOT NULL AND lob IS NOT NULL AND benefitdescription IS NOT NULL AND u.utilization > 0
        GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        values(queries.approx_distinct_groups(spark, folder)),
        values(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_sketches_have_bounded_size_and_deduplicate_groups_across_years(spark):
    utilization = spark.range(200_000).selectExpr(
        "string(id DIV 2) AS grpnum",
        "'DN' AS lob",
        "'Exam' AS benefitdescription",
        "1L AS utilization",
        "make_timestamp_ntz(int(2023 + id % 2), 1, 1, 0, 0, 0) AS loadts",
    )
    yearly_sketches = sketches.build_benefit_sketches(utilization)
    assert [len(sketch) < 20_000 for sketch in values(yearly_sketches, "groups")] == [
        True,
        True,
    ]
    assert (
        abs(
            sketches.approx_distinct_groups(yearly_sketches).first().approx_groups
            - 100_000
        )
        < 5_000
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_ratios = query(
        folder,
        f"""
        SELECT lob, expyr, list_sort(list(incclaims::DOUBLE / earnedprem::DOUBLE)) AS ratios
        FROM ({DEFINITIONS.statement("group_years")}) WHERE earnedprem > 0 GROUP BY ALL
        """,
    )
    approx_percentiles = values(queries.approx_loss_ratio_percentiles(spark, folder))
    for (*key, ratios), actual in zip(
        values(exact_ratios), approx_percentiles, strict=True
    ):
        count, estimates = len(ratios), actual[3:]
        assert actual[:3] == (*key, count)
        assert sorted(estimates) == list(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert ratios[min_rank - 1] <= estimate <= ratios[max_rank - 1]


def check_frequent_numbers(result, exact_counts):
    total = sum(exact_counts.values())
    actual = values(result)
    assert {
        grpnum for grpnum, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in actual}
    for grpnum, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[grpnum] >= 0.001 * total
        assert abs(estimate - exact_counts[grpnum]) <= 0.001 * total


def test_frequent_numbers_have_no_false_negatives(spark, folder):
    counts = query(
        folder,
        f"SELECT grpnum, count(*) FROM ({DEFINITIONS.statement('requested_numbers')}) GROUP BY ALL",
    )
    check_frequent_numbers(
        queries.approx_frequent_numbers(spark, folder), dict(values(counts))
    )


def test_frequent_numbers_when_cardinality_exceeds_sketch_capacity(spark):
    grpnum_expr = "string(if(id % 3 = 0, -floor(sqrt(id) / 4), id))"
    requests = spark.range(150_000, numPartitions=7).selectExpr(
        f"array({grpnum_expr}, {grpnum_expr}, NULL) AS grpnums"
    )
    exact_counts = dict(
        values(requests.selectExpr("grpnums[0] AS grpnum").groupBy("grpnum").count())
    )
    assert max(exact_counts.values()) >= 0.0015 * 150_000
    check_frequent_numbers(sketches.approx_frequent_numbers(requests), exact_counts)
    assert (
        sketches.approx_frequent_numbers(requests.filter("size(grpnums) = 0")).count()
        == 0
    )


def find_similar_pairs_brute_force(control_rows):
    """Compare all family pairs and return those whose names have a trigram Jaccard similarity of at least 0.8."""
    names_by_family = {}
    for row in control_rows:
        if row["grpuid"] is not None and row["prmgrpname"] is not None:
            names_by_family.setdefault(row["grpuid"], []).append(row["prmgrpname"])
    trigrams_by_family = {}
    for family, spellings in names_by_family.items():
        name = re.sub(r"\([A-Za-z]{2}\)", "", min(spellings))
        chars = [
            c.upper() if c.isascii() else c
            for c in name
            if c.isalnum() or not c.isascii()
        ]
        trigrams_by_family[family] = set(zip(chars, chars[1:], chars[2:]))
    families = sorted(
        (family, trigrams)
        for family, trigrams in trigrams_by_family.items()
        if trigrams
    )
    scored_pairs = (
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(families, 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


def check_similar_names(control):
    actual = values(find_similar_family_names(control))
    expected = find_similar_pairs_brute_force(records(control))
    missing = expected - set(actual)
    assert expected and len(actual) == len(expected) - len(missing)
    assert len(missing) <= 0.01 * len(expected)
    assert all(similarity < 1 for _, _, similarity in missing)


def test_similar_names_against_brute_force(spark, folder):
    check_similar_names(Tables.in_folder(spark, folder)["group_control"])


def test_similar_names_near_threshold_and_with_many_duplicates(spark):
    rng = random.Random(11)
    alphabet = string.ascii_uppercase + "é\U0001d400"
    stems = [
        "".join(rng.choices(alphabet, k=rng.randrange(10, 30))) for _ in range(150)
    ]
    names = [
        name
        for stem in stems
        for name in (stem, stem[:-2], stem + "xyz", f"(ab) {stem[1:]}")
    ]
    names += [stems[0]] * 40 + [stems[0] + "Q"] * 30 + ["AB", "", "..."] * 2
    check_similar_names(
        create_dataframe(
            spark,
            "group_control",
            [make_control_row("1", n, name=name) for n, name in enumerate(names)],
        )
    )


def test_similar_names_with_common_prefix(spark):
    rng = random.Random(13)
    suffixes = [
        "".join(rng.choices("0123456789", k=rng.randrange(2, 9))) for _ in range(300)
    ]
    names = [f"CONSOLIDATED FREIGHTWAYS {suffix}" for suffix in suffixes]
    check_similar_names(
        create_dataframe(
            spark,
            "group_control",
            [make_control_row("1", n, name=name) for n, name in enumerate(names)],
        )
    )


def test_similar_names_returns_all_pairs_for_skewed_name(spark):
    duplicate_count = ROWS_PER_SALT + 100
    names = ["NORTHERN DAIRY COOPERATIVE"] * duplicate_count + [
        "Northern Dairy Co-operatives"
    ] * 2
    control = create_dataframe(
        spark,
        "group_control",
        [make_control_row("1", n, name=name) for n, name in enumerate(names)],
    )
    pair_counts = find_similar_family_names(control).selectExpr(
        "count(*)", "count(DISTINCT grpuid_a, grpuid_b)"
    )
    assert tuple(pair_counts.first()) == (math.comb(len(names), 2),) * 2
