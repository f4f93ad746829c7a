"""Listings against their reference SQL, and paging laws."""

from __future__ import annotations

import pytest
from costbook.operators.paging import with_positions


def _session_rows(rows):
    out = []
    for r in rows:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(r)
        d["entries"] = [tuple(sorted(e.items())) for e in d["entries"]]
        out.append(tuple(sorted((k, v if not isinstance(v, list) else tuple(v)) for k, v in d.items())))
    return sorted(out, key=str)


def test_positions_partition_and_match_row_number(spark):
    # A hot group holding most rows, several small groups and NULL-free ids.
    rows = [(i, 1 if i % 3 else (i % 7)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, g long").repartition(5)
    got = {r.id: r.position for r in with_positions(df, "id", ["g"], num_partitions=6).collect()}
    expected = {}
    for g in {g for _, g in rows}:
        ids = sorted(i for i, gg in rows if gg == g)
        expected.update({i: n + 1 for n, i in enumerate(ids)})
    assert got == expected
