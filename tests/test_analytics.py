"""Material, task-name and estimate jobs: reference SQL, brute force and error bounds."""

from __future__ import annotations

import math
import re

import pytest

from conftest import compare_with_sql, duck
from costbook.operators import estimates as E
from costbook.operators import materials as M
from costbook.operators import tasks as TK
from costbook.plans import analytics as P

CASES = [
    (P.material_description_groups, M.MATERIAL_DESCRIPTION_GROUPS_SQL),
    (P.approx_distinct_materials_by_vendor, M.APPROX_DISTINCT_MATERIALS_BY_VENDOR_SQL),
    (P.classify_task_names, TK.CLASSIFY_TASK_NAMES_SQL),
    (P.predefined_task_durations, TK.PREDEFINED_TASK_DURATIONS_SQL),
    (P.estimate_material_cost, E.ESTIMATE_MATERIAL_COST_SQL),
    (P.estimate_labor_cost, E.ESTIMATE_LABOR_COST_SQL),
    (P.estimate_project_total, E.ESTIMATE_PROJECT_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


def test_unit_cost_trend_matches_sql(spark, sf001):
    compare_with_sql(P.unit_cost_trend(spark, sf001), sf001, M.UNIT_COST_TREND_SQL, rel=1e-6)


def _key(text):
    return re.sub(r"\s+", " ", text.strip()).lower()


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_median_within_rank_error(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT material_description, CAST(unit_cost AS DOUBLE) FROM material_purchases WHERE archived_at IS NULL"
    ).fetchall()
    groups = {}
    for desc, cost in rows:
        groups.setdefault(_key(desc), []).append(cost)
    got = {r.material_key: r for r in P.approx_median_unit_cost(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].purchases == len(values)
        assert _rank_ok(values, got[key].approx_median_unit_cost, 0.5)


def test_approx_task_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        "SELECT c.name, (epoch_us(t.end_datetime) - epoch_us(t.start_datetime)) / 3600000000.0 FROM tasks t "
        "JOIN task_catalog c ON lower(trim(c.name)) = lower(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g')) "
        "WHERE t.archived_at IS NULL"
    ).fetchall()
    groups = {}
    for name, hours in rows:
        groups.setdefault(name, []).append(hours)
    got = {r.catalog_name: r for r in P.approx_task_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        assert got[name].tasks == len(values)
        assert _rank_ok(values, got[name].p50_hours, 0.5)
        assert _rank_ok(values, got[name].p90_hours, 0.9)


def _brute_clusters(keys, threshold=0.8):
    keys = sorted(keys)
    words = {k: set(k.split(" ")) for k in keys}
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(words[a] & words[b])
            union = len(words[a] | words[b])
            if union and inter >= threshold * union:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for k in keys:
        comp.setdefault(find(k), []).append(k)
    return {k: (min(members), len(members)) for members in comp.values() for k in members}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_brute_force(spark, folder):
    import os

    tables_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    descs = [r[0] for r in duck(tables_dir).execute("SELECT DISTINCT material_description FROM material_purchases").fetchall()]
    expected = _brute_clusters({_key(d) for d in descs})
    got = {r.material_key: (r.cluster_key, r.cluster_size) for r in P.material_description_clusters(spark, tables_dir).collect()}
    assert got == expected


def test_clusters_chain_transitively(spark):
    # Made-up descriptions: a chain a~b~c where a and c alone are not similar enough.
    rows = [
        ("w1 w2 w3 w4 w5",),
        ("w1 w2 w3 w4 w5 w6",),
        ("w1 w2 w3 w4 w5 w6 w7",),
        ("W1  w2 w3 w4 w5",),
        ("other thing",),
    ]
    df = spark.createDataFrame(rows, "material_description string")
    got = {r.material_key: (r.cluster_key, r.cluster_size) for r in M.material_description_clusters(df).collect()}
    assert got["w1 w2 w3 w4 w5 w6 w7"] == ("w1 w2 w3 w4 w5", 3)
    assert got["other thing"] == ("other thing", 1)


def test_estimate_example(spark):
    # 8 units at a mean of 20, one task with a mean of 5 hours at 40 an hour, mean delivery 15.
    plans = spark.createDataFrame(
        [(1, 1, "material", "Brick", 8.0, None), (1, 2, "labor", "Wall", None, 40.0), (2, 1, "material", "Unknown", 3.0, None)],
        "scenario_id long, line_no long, kind string, name string, quantity double, hourly_rate double",
    ).selectExpr("scenario_id", "line_no", "kind", "name", "cast(quantity as decimal(18,4)) quantity",
                 "cast(hourly_rate as decimal(18,4)) hourly_rate")
    purchases = spark.createDataFrame(
        [(1, "Brick", 10.0, 15.0), (2, "Brick", 30.0, 15.0)], "id long, material_description string, u double, d double"
    ).selectExpr("id", "material_description", "cast(u as decimal(18,4)) unit_cost", "cast(d as decimal(18,4)) delivery_cost",
                 "cast(null as timestamp_ntz) archived_at")
    tasks = spark.createDataFrame([(7, "Wall")], "id long, name string").selectExpr("id", "name", "cast(null as timestamp_ntz) archived_at")
    sessions = spark.createDataFrame([(70, 7, 9)], "id long, task_id long, project_id long").selectExpr(
        "id", "task_id", "project_id", "date'2024-01-01' work_date", "cast(null as timestamp_ntz) archived_at")
    entries = spark.createDataFrame([(700, 70, 1, "08:00", "13:00")],
                                    "id long, work_session_id long, laborer_id long, clock_in_time string, clock_out_time string")
    got = {r.scenario_id: r for r in E.estimate_project_total(plans, purchases, tasks, sessions, entries).collect()}
    assert (got[1].material_cost, got[1].labor_cost, got[1].delivery_cost, got[1].total_cost) == (160.0, 200.0, 15.0, 375.0)
    assert got[1].unpriced_lines == 0 and got[2].unpriced_lines == 1 and got[2].total_cost == 0.0


def test_components_follow_chains_of_any_length(spark):
    from costbook.operators.materials import connected_components

    links = spark.range(1, 150).selectExpr("id AS a", "id + 1 AS b")
    labels = connected_components(spark.range(1, 152).selectExpr("id AS v"), links).collect()
    assert {r.v: r.label for r in labels} == {**dict.fromkeys(range(1, 151), 1), 151: 151}
