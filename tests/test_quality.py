"""Quality checks against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, compare_with_sql
from costbook.operators import quality as Q
from costbook.plans import quality as P

CASES = [
    (P.audit_constraints, Q.AUDIT_CONSTRAINTS_SQL),
    (P.find_orphans, Q.FIND_ORPHANS_SQL),
    (P.referenced_keys, Q.REFERENCED_KEYS_SQL),
    (P.duplicate_purchases, Q.DUPLICATE_PURCHASES_SQL),
    (P.task_project_mismatch, Q.TASK_PROJECT_MISMATCH_SQL),
    (P.overlapping_shifts, Q.OVERLAPPING_SHIFTS_SQL),
    (P.unit_cost_outliers, Q.UNIT_COST_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_on_odd_rows(spark, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


def test_overlaps_small_case(spark):
    sessions = spark.createDataFrame([(1, "2024-01-02"), (2, "2024-01-02"), (3, "2024-01-03")], "id long, d string") \
        .selectExpr("id", "cast(d as date) as work_date")
    entries = spark.createDataFrame(
        [
            (10, 1, 7, "08:00", "12:00"),
            (11, 2, 7, "11:30", "13:00"),   # overlaps 10 by 30 minutes
            (12, 2, 7, "12:00", "12:30"),   # touches 10's end: no overlap; overlaps 11
            (13, 3, 7, "08:00", "12:00"),   # another day
            (14, 1, 8, "08:00", "12:00"),   # another laborer
            (15, 1, 7, "7:5", "09:00"),     # unreadable
            (16, 1, 7, "09:00:30", "09:00:45"),  # inside 10
        ],
        "id long, work_session_id long, laborer_id long, clock_in_time string, clock_out_time string",
    )
    got = [tuple(r) for r in Q.overlapping_shifts(entries, sessions).collect()]
    import datetime as dt

    d = dt.date(2024, 1, 2)
    assert_same_rows(got, [(10, 11, 7, d, 30.0), (11, 12, 7, d, 30.0), (10, 16, 7, d, 0.25)])
