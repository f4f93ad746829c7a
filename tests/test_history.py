"""Known mean costs before a project began, and pay rates over time, against plain Python on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from conftest import compare_with_sql

from costbook.operators.backtest import MATERIAL_ESTIMATE_BACKTEST_SQL, material_estimate_backtest
from costbook.operators.rates import laborer_rate_history
from costbook.plans.analytics import material_estimate_backtest as backtest_job
from costbook.plans.changes import laborer_rate_history as history_job
from costbook.schema import CHANGE_REQUESTS, LABORERS, PURCHASES, Tables, read_table
from costbook.sources.requests import parse_change_requests


def test_backtest_on_the_stored_purchases(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        compare_with_sql(backtest_job(spark, folder), folder, MATERIAL_ESTIMATE_BACKTEST_SQL)


def test_backtest_with_a_description_that_most_purchases_have(spark):
    pick = random.Random(4)
    day = dt.date(2024, 1, 1)
    rows = []
    for i in range(600):
        project = pick.randint(1, 40)
        item = "Nails" if pick.random() < 0.7 else pick.choice(["nails", "Glue", "Tape "])
        archived = dt.datetime(2024, 1, 1) if pick.random() < 0.1 else None
        date = day + dt.timedelta(days=project * 3 + pick.randint(0, 60))
        rows.append((i, project, None, 1, item, Decimal(pick.randint(0, 999)) / 100, Decimal(pick.randint(0, 50)), Decimal(0), None, date, archived))
    live = [r for r in rows if r[10] is None]
    expected = {}
    for project in {r[1] for r in live}:
        own = [r for r in live if r[1] == project]
        cutoff = min(r[9] for r in own)
        priced, estimated, paid = 0, Decimal(0), Decimal(0)
        for r in own:
            known = [p[5] for p in live if p[4] == r[4] and p[9] < cutoff]
            if known:
                priced += 1
                estimated += r[6] * (sum(known) / len(known)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
                paid += r[5] * r[6]
        ratio = pytest.approx(float(estimated / paid - 1)) if paid else None
        costs = [pytest.approx(float(x)) if priced else None for x in (estimated, paid)]
        expected[project] = (cutoff, len(own), priced, *costs, ratio)
    got = {r.project_id: tuple(r)[1:] for r in material_estimate_backtest(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert got == expected


def test_rates_over_time(spark, odd_dir):
    pick = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    laborers = [(i, f"L{i}", Decimal(i), None, start if i == 3 else None) for i in range(1, 6)]
    log = []
    for seq in range(1, 200):
        laborer = 1 if pick.random() < 0.6 else pick.randint(1, 7)
        rates = pick.choice([{"hourly_rate": seq}, {"daily_rate": str(seq)}, {"hourly_rate": seq, "daily_rate": None}, {}, {"hourly_rate": -1}])
        received = start + dt.timedelta(minutes=seq // 3 - (pick.randint(0, 30) if pick.random() < 0.2 else 0))
        log.append((seq, received, "laborers", pick.choice(["update", "update", "update", "archive"]), laborer, json.dumps({"name": "x", **rates})))
    log += log[::17]
    pick.shuffle(log)

    accepted = {}
    for seq, received, _, action, laborer, body in log:
        rates = {k: Decimal(v) for k, v in json.loads(body).items() if k != "name" and v is not None}
        if action == "update" and laborer < 6 and rates and min(rates.values()) >= 0:
            accepted[seq] = (laborer, received, rates.get("hourly_rate"), rates.get("daily_rate"))
    expected = set()
    for laborer, _, hourly, daily, _ in laborers:
        own = {seq: x for seq, x in accepted.items() if x[0] == laborer}
        periods = [(None, None, hourly, daily)]
        for moment in sorted({x[1] for x in own.values()}):
            seq = max(s for s, x in own.items() if x[1] <= moment)
            if seq != periods[-1][0]:
                periods.append((seq, moment, *own[seq][2:]))
        ends = [p[1] for p in periods[1:]] + [None]
        expected |= {(laborer, seq, since, end, *rates) for (seq, since, *rates), end in zip(periods, ends)}
    tables = Tables.read(spark, odd_dir).with_tables(laborers=spark.createDataFrame(laborers, LABORERS))
    requests = spark.createDataFrame(log, CHANGE_REQUESTS).repartition(3)
    got = laborer_rate_history(tables, parse_change_requests(requests), requests.select("seq", "received_at")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_every_stored_laborer_has_a_history_without_gaps(spark, sf001):
    tables_dir = f"{sf001.rsplit('/', 1)[0]}/sf0.001"
    periods = {}
    for row in history_job(spark, tables_dir).collect():
        periods.setdefault(row.laborer_id, []).append(row)
    assert set(periods) == {r.id for r in read_table(spark, tables_dir, "laborers").collect()}
    for rows in periods.values():
        rows.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        assert rows[0].seq is None and rows[-1].valid_to is None
        assert [r.valid_to for r in rows[:-1]] == [r.valid_from for r in rows[1:]]
