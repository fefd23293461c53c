"""Test the comparison of two batch runs against reference SQL evaluated at each snapshot between them."""

from collections import Counter

from lossbook.jobs import queries
from lossbook.rules import AS_OF, PRIOR_AS_OF
from tests.support import DEFINITIONS, assert_same_rows, query

TOTAL_COLUMNS = ("earnedprem", "incclaims", "utilization")
# (load cutoff, as-of timestamp, control table), ordered from the old run to the new run.
SNAPSHOTS = [
    (PRIOR_AS_OF, PRIOR_AS_OF, "prior_group_control"),
    ("infinity", PRIOR_AS_OF, "prior_group_control"),
    ("infinity", AS_OF, "prior_group_control"),
    ("infinity", AS_OF, "group_control"),
]


def run_reference_query_at_snapshot(snapshot, folder, name):
    cutoff, as_of, control_table = snapshot
    fact_ctes = (
        f"{table} AS (FROM main.{table} WHERE loadts <= '{cutoff}')"
        for table in ("experience", "utilization")
    )
    query_body = (
        DEFINITIONS.statement(name).removeprefix("WITH").replace(str(AS_OF), str(as_of))
    )
    return query(
        folder,
        f"WITH group_control AS (FROM main.{control_table}), {', '.join(fact_ctes)}, {query_body}",
    )


def get_snapshot_log(snapshot, folder):
    families = {
        (row["set_id"], row["report_id"]): row["grpuid"]
        for row in run_reference_query_at_snapshot(snapshot, folder, "report_index")
    }
    entries = run_reference_query_at_snapshot(snapshot, folder, "log_outcomes")
    return {
        (row["set_id"], families.get((row["set_id"], row["report_id"]))): row
        for row in entries
    }


def classify_change(old, new):
    if not old or not new:
        return "added" if new else "removed"
    change_types = {"status": "status", "title": "title"} | dict.fromkeys(
        TOTAL_COLUMNS, "totals"
    )
    return next(
        (
            change_type
            for column, change_type in change_types.items()
            if old[column] != new[column]
        ),
        "same",
    )


def compute_expected_comparison(folder):
    logs = [get_snapshot_log(snapshot, folder) for snapshot in SNAPSHOTS]
    fields = ("set_id", "grpuid", "grpsystem", "grpnum", "prmgrpname")
    old_roster, new_roster = (
        Counter(
            tuple(map(row.get, fields))
            for row in run_reference_query_at_snapshot(snapshot, folder, "group_roster")
        )
        for snapshot in (SNAPSHOTS[0], SNAPSHOTS[-1])
    )
    changed_keys = sorted(
        {record[:2] for record in (old_roster - new_roster) + (new_roster - old_roster)}
    )
    for set_id, grpuid in logs[0].keys() | logs[-1].keys():
        old, *_, new = history = [log.get((set_id, grpuid), {}) for log in logs]
        row = {"set_id": set_id, "grpuid": grpuid, "change": classify_change(old, new)}
        for column in ("report_id", "status", "title", *TOTAL_COLUMNS):
            row |= {f"old_{column}": old.get(column), f"new_{column}": new.get(column)}
        row["changed_families"] = [
            family
            for changed_set_id, family in changed_keys
            if changed_set_id == set_id and grpuid in (None, family)
        ]
        both_succeeded = old.get("status") == new.get("status") == "Success"
        for column in TOTAL_COLUMNS:
            for cause, start, end in zip(
                ("postings", "period", "members"), history, history[1:]
            ):
                row[f"{column}_by_{cause}"] = (
                    end[column] - start[column] if both_succeeded else None
                )
        yield row


def test_change_attribution_matches_reference(spark, odd_folder):
    expected = list(compute_expected_comparison(odd_folder))
    assert len({row["change"] for row in expected}) >= 5
    assert_same_rows(queries.compare_batches(spark, odd_folder), expected)
