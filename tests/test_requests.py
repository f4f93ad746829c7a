"""Request decoding and validation on bodies made up for these tests, each with the message it must get."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from costbook.plans import requests as P

ONLY_NAME = "Missing required fields: name."
START = "start_date must be YYYY-MM-DD."
END = "end_date must be YYYY-MM-DD."
CASES = {
    "projects": (
        P.validate_project_requests,
        [
            ('{"name": "Roof"}', None),
            ('{"name": " "}', ONLY_NAME),
            ('{"name": 0}', None),
            ('{"start_date": "x"}', ONLY_NAME),
            ('{"name": "Roof", "start_date": ""}', None),
            ('{"name": "Roof", "start_date": null}', None),
            ('{"name": "Roof", "start_date": "2024-02-29"}', None),
            ('{"name": "Roof", "start_date": "2023-02-29"}', START),
            ('{"name": "Roof", "start_date": "2024-02-29\\n"}', START),
            ('{"name": "Roof", "start_date": 0}', START),
            ('{"name": "Roof", "start_date": false}', START),
            ('{"name": "Roof", "end_date": "2024-2-1"}', END),
            ('{"name": "Roof", "start_date": "2024-02-02", "end_date": "2024-02-01"}', "end_date must be on or after start_date."),
            ('{"name": "Roof", "start_date": "2024-02-02", "end_date": "2024-02-02"}', None),
        ],
    ),
    "vendors": (P.validate_vendor_requests, [('{"name": " Depot "}', None), ('{"name": null}', ONLY_NAME), ('{"name": []}', None), ("{}", ONLY_NAME)]),
    "laborers": (
        P.validate_laborer_requests,
        [
            ('{"hourly_rate": 5}', ONLY_NAME),
            ('{"name": "Ada"}', "Provide hourly_rate or daily_rate."),
            ('{"name": "Ada", "hourly_rate": 0}', None),
            ('{"name": "Ada", "hourly_rate": " 12.5 "}', None),
            ('{"name": "Ada", "hourly_rate": "x"}', "hourly_rate must be a number."),
            ('{"name": "Ada", "hourly_rate": NaN}', "hourly_rate must be a number."),
            ('{"name": "Ada", "hourly_rate": true}', "hourly_rate must be a number."),
            ('{"name": "Ada", "hourly_rate": -1}', "hourly_rate must be non-negative."),
            ('{"name": "Ada", "hourly_rate": 1, "daily_rate": -1}', "daily_rate must be non-negative."),
        ],
    ),
}
REQUEST = "seq long, received_at timestamp_ntz, resource string, action string, target_id long, body string"


def tables_with_requests(spark, sf_dir, folder, requests):
    """A tables folder like `sf_dir` but for its change requests (resource, action, target_id, body)."""
    import os

    for name in os.listdir(sf_dir):
        if name != "change_requests.parquet":
            os.symlink(f"{sf_dir}/{name}", folder / name)
    rows = [(i, dt.datetime(2026, 1, 1), *r) for i, r in enumerate(requests)]
    spark.createDataFrame(rows, REQUEST).write.parquet(str(folder / "change_requests.parquet"))
    return str(folder)


@pytest.mark.parametrize("resource", list(CASES))
def test_first_error_of_each_body(spark, sf001, resource, tmp_path):
    job, cases = CASES[resource]
    folder = tables_with_requests(spark, sf001, tmp_path, [(resource, "create", None, body) for body, _ in cases] + [(resource, "update", -1, cases[0][0])])
    got = {r.seq: r.error for r in job(spark, folder).collect()}
    last = cases[0][1] or "Not found."
    assert [got[i] for i in range(len(got))] == [error for _, error in cases] + [last]


def test_bodies_that_are_not_usable_objects(spark, sf001, tmp_path):
    long_name = "k" * 60_000
    cases = [
        (None, "Request body required.", None),
        ("", "Request body required.", None),
        ("{'a': 1}", "Invalid JSON payload.", None),
        ('{"a": 1} x', "Invalid JSON payload.", None),
        ("[1]", "JSON body must be an object.", None),
        (json.dumps({"a": "x" * 2_097_152}), "Request body must be 2097152 bytes or less.", None),
        ('{"b": 1, "a": NaN, "b": 2}', None, ["a", "b"]),
        (json.dumps({"name": "Depot", long_name: 1}), None, [long_name, "name"]),
    ]
    folder = tables_with_requests(spark, sf001, tmp_path, [("vendors", "create", None, body) for body, _, _ in cases])
    got = {r.seq: (r.error, r.fields) for r in P.parse_change_requests(spark, folder).collect()}
    assert [got[i] for i in range(len(cases))] == [(e, f) for _, e, f in cases]
    checked = {r.seq: r.error for r in P.validate_vendor_requests(spark, folder).collect()}
    assert checked[7] is None


def test_lookup_targets(spark, sf001):
    rows = P.lookup_targets(spark, sf001).collect()
    keys = {(r.resource, r.target_id) for r in rows}
    assert len(keys) == len(rows)
    for r in rows:
        assert (r.archived is None) == (not r.found)
