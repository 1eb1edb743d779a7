"""Wide rosters, exact totals and call streams across corrections and restarts."""

from __future__ import annotations

from fieldreports.operators.metrics import exact_sum
from fieldreports.sources.roster import ROSTER_FIELDS, load_roster
from fieldreports.streaming.sources import stream_locations


def test_roster_of_forty_columns(spark):
    titles = [f"Note {i}" for i in range(33)] + [title for title, _ in ROSTER_FIELDS]
    values = [""] * 33 + ["0101", '"North, ""upper"""', "Rep", "", "Doe", "a@example.com", "2026-01-01"]
    lines = [("r.csv", 0, ",".join(titles)), ("r.csv", 1, ",".join(values)), ("r.csv", 2, "")]
    exports = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows = load_roster(exports, exports.select("file_name").distinct(), header_line=0).collect()
    assert [tuple(r) for r in rows] == [(1, "0101", 'North, "upper"', "Rep", None, "Doe", "a@example.com", "2026-01-01")]


def test_roster_field_of_any_length(spark):
    note = 'a, ""b"" ' * 12_000
    exports = spark.createDataFrame(
        [("r.csv", 0, "Geo ID,Role,First Name"), ("r.csv", 1, f'01,"{note}",Ann')], "file_name string, line_no int, line string")
    row = load_roster(exports, exports.select("file_name").distinct(), header_line=0).first()
    assert (row.geo_id, row.role, row.first_name) == ("01", note.replace('""', '"'), "Ann")


def test_equal_totals_are_equal_in_any_order(spark):
    parts = [0.1, 0.7, 2.999, 0.003, 1.1, 0.2, 5.397]
    rows = [("a", x) for x in parts] + [("b", x) for x in reversed(parts)] + [("c", 10.499)]
    sums = spark.createDataFrame(rows, "k string, trx double").coalesce(1).groupBy("k").agg(exact_sum("trx").alias("t"))
    assert {r.t for r in sums.collect()} == {10.499}


def test_stream_checkpoint_is_beside_its_table(spark, out_dir):
    table, checkpoint = stream_locations(spark, "/inputs", "call_log", out_dir)
    assert checkpoint.startswith(f"{out_dir}/streams/") and (table, checkpoint) == stream_locations(
        spark, "/inputs", "call_log", out_dir)
