"""Roster jobs against a plain-Python parse of the same export lines."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest

from fieldreports.jobs import delivery
from tests.conftest import folder

FIELDS = {"Geo ID": "geo_id", "Geo Name": "geo_name", "Role": "role", "First Name": "first_name",
          "Last Name": "last_name", "Business Email Address": "email", "Start Date": "start_date"}


def _expected_roster(data_dir: str) -> list[dict]:
    lines = pq.read_table(f"{data_dir}/roster_exports.parquet").to_pylist()
    files = {}
    for r in lines:
        if re.fullmatch(r"Field Roster .*\.csv", r["file_name"]):
            files.setdefault(r["file_name"], r["created_at"])
            files[r["file_name"]] = max(files[r["file_name"]], r["created_at"])
    current = max(files, key=lambda f: (files[f], f))
    rows = {r["line_no"]: r["line"] for r in lines if r["file_name"] == current}
    header = next(csv.reader([rows[11]]))
    out = []
    for no in sorted(n for n in rows if n > 11 and rows[n] != ""):
        values = next(csv.reader([rows[no]]))
        rec = {"line_no": no}
        for title, name in FIELDS.items():
            i = header.index(title) if title in header else None
            v = values[i] if i is not None and i < len(values) else None
            rec[name] = v if v != "" else None
        out.append(rec)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_load_roster_matches_python_csv(spark, dataset):
    data = folder(dataset)
    got = [r.asDict() for r in delivery.load_roster(spark, data).orderBy("line_no").collect()]
    assert got == _expected_roster(data)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_recipients_by_geo_id_take_first_record(spark, dataset):
    data = folder(dataset)
    first = {}
    for rec in _expected_roster(data):
        first.setdefault(rec["geo_id"], rec["email"])
    zips = pq.read_table(f"{data}/zip_alignment.parquet").to_pylist()
    areas = {("district", z["district"], z["dist_number"]) for z in zips} | {
        ("territory", z["territory"], z["terr_number"]) for z in zips}
    expected = set()
    for level, name, number in areas:
        if name:
            email = first.get(number)
            expected.add((level, name, number, (email,) if email and len(email) >= 4 else None))
    expected.add(("national", None, None, ("pcp-national@example.com", "sales-ops@example.com")))
    got = {(r.level, r.area, r.number, tuple(r.to) if r.to is not None else None)
           for r in delivery.recipients_by_geo_id(spark, data).collect()}
    assert got == expected


def test_call_plan_outbox_messages_every_addressed_workbook(spark, out_dir):
    data = folder("sf0.001")
    recipients = {(r.level, r.area) for r in delivery.recipients_by_geo_id(spark, data).collect() if r.to is not None}
    outbox = delivery.call_plan_outbox(spark, data, out_dir).collect()
    assert {(r.level, r.area) for r in outbox} == recipients
    assert all(r.cc == [] and r.attachment for r in outbox)
    national = [r for r in outbox if r.level == "national"]
    assert len(national) == 1 and national[0].attachment.startswith("national-")
