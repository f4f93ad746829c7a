"""Loading the cost tables from text files made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costbook.plans.backups import load_text_baseline
from costbook.schema import STORED_TABLES, Tables
from costbook.sources.baseline import header_columns, read_baseline

ROWS = {
    "projects": ["id,name,description,start_date,end_date", '1," Dach, ""Süd""\n\\n ","",2024-02-29,', "2,NULL,,,2024-03-01"],
    "tasks": ["name,id,project_id,end_datetime,start_datetime", "Roof,5,1,2024-03-31 02:30:00.123456,2024-03-30 23:00:00"],
    "material_vendors": ["id,name,archived_at", "9,Depot,2024-01-01 00:00:00"],
    "laborers": ["id,name,hourly_rate,daily_rate", '3,"  Ana ",12.3456,'],
    "work_sessions": ["id,project_id,task_id,work_date", "7,1,5,2024-03-30"],
    "work_session_entries": ["id,work_session_id,laborer_id,clock_in_time,clock_out_time", "8,7,3,08:00,7:5"],
}
PURCHASES = {
    "a.csv": ["id,project_id,task_id,vendor_id,material_description,unit_cost,quantity,purchase_date", "1,1,5,9,Nails,0.3333,3,2024-03-01"],
    "b.csv": ["purchase_date,delivery_cost,quantity,unit_cost,material_description,vendor_id,task_id,project_id,id", "2024-03-02,,99999999999999.9999,99999999999999.9999,'',9,,1,2", "2024-03-02,1.5,0,1,\"\",9,,1,3"],
    "c.csv": ["﻿id,project_id,vendor_id,material_description,unit_cost,quantity,purchase_date", "4,1,9,Glue,2,2,2024-03-03"],
}


@pytest.fixture
def folder(tmp_path):
    for table, lines in ROWS.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "rows.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "material_purchases").mkdir()
    for name, lines in PURCHASES.items():
        (tmp_path / "material_purchases" / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return tmp_path


def test_csv_files_with_different_columns(spark, folder):
    tables = read_baseline(spark, str(folder))
    projects = {r.id: r for r in tables.projects.collect()}
    assert tuple(projects[1]) == (1, ' Dach, "Süd"\n\\n ', "", dt.date(2024, 2, 29), None, None)
    assert tuple(projects[2]) == (2, "NULL", None, None, dt.date(2024, 3, 1), None)
    assert tables.tasks.first().end_datetime == dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    assert tables.material_vendors.first().archived_at == dt.datetime(2024, 1, 1)
    assert tuple(tables.laborers.first())[1:4] == ("  Ana ", Decimal("12.3456"), None)
    bought = {r.id: (r.material_description, r.task_id, r.delivery_cost, r.total_material_cost) for r in tables.material_purchases.collect()}
    assert bought == {
        1: ("Nails", 5, Decimal(0), Decimal("0.9999")),
        2: ("''", None, None, Decimal("9999999999999999980000000000.00000001")),
        3: ("", None, Decimal("1.5"), Decimal(0)),
        4: ("Glue", None, Decimal(0), Decimal(4)),
    }


def test_the_same_tables_from_json(spark, folder, tmp_path_factory):
    tables = read_baseline(spark, str(folder))
    target = tmp_path_factory.mktemp("json")
    for name in STORED_TABLES:
        rows = tables.get(name).drop("archived_at" if name != "material_vendors" else "", "total_material_cost")
        rows.write.option("ignoreNullFields", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(str(target / name / "part"))
    (target / "material_purchases" / "more.json").write_text('{"id": 50, "project_id": 1, "vendor_id": 9, "material_description": "x", "unit_cost": 1.10, "quantity": "12345678901234.5678", "purchase_date": "2024-01-01"}\n')
    again = read_baseline(spark, str(target), "json")
    for name in STORED_TABLES:
        more = [r for r in again.get(name).collect() if r.id != 50]
        assert sorted(more, key=lambda r: r.id) == sorted(tables.get(name).collect(), key=lambda r: r.id)
    extra = again.material_purchases.where("id = 50").first()
    assert (extra.delivery_cost, extra.quantity, extra.unit_cost) == (Decimal(0), Decimal("12345678901234.5678"), Decimal("1.1"))


def test_faulty_files_stop_the_load(spark, folder):
    for header in ("id,name,colour", "id", "id,name,name"):
        with pytest.raises(ValueError, match="has the header"):
            header_columns("material_vendors", header)
    (folder / "laborers" / "rows.csv").write_text("id,name,hourly_rate\n1,Ana,twelve\n")
    with pytest.raises(Exception, match="laborers.hourly_rate can't be decimal"):
        load_text_baseline(spark, str(folder))


def test_written_tables_are_typed(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("out") / "run")
    purchases = load_text_baseline(spark, str(folder), out_dir=out)
    assert purchases.count() == 4
    assert Tables.read(spark, f"{out}/tables").projects.count() == 2
