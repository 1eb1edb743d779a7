"""Merging deliveries week by week gives what resolving everything would, and leaves other weeks alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldreports.jobs import facts
from fieldreports.sources.sinks import write_table
from tests.conftest import canon_rows, folder


def deliver(data: str, rows: list[tuple]) -> None:
    """Add a file of made-up deliveries (record, week, TRx, day of loading)."""
    os.makedirs(f"{data}/rx_weekly.parquet", exist_ok=True)
    schema = pq.read_schema(f"{folder('sf0.001')}/rx_weekly.parquet")
    made = [{"record_id": i, "rel_id": "r", "outlet_id": 1, "product": "INHAVIA", "week_ending": week, "trx": trx, "nrx": 0.0,
             "loaded_at": dt.datetime(2026, 8, day, tzinfo=dt.timezone.utc)} for i, week, trx, day in rows]
    files = len(os.listdir(f"{data}/rx_weekly.parquet"))
    pq.write_table(pa.Table.from_pylist(made, schema=schema), f"{data}/rx_weekly.parquet/part-{files}.parquet")


def files_of(out_dir: str) -> dict[str, set[str]]:
    found = {}
    for f in glob.glob(f"{out_dir}/resolved_facts/week_ending=*/*.parquet"):
        found.setdefault(f.split("week_ending=")[1][:10], set()).add(os.path.basename(f))
    return found


def test_only_affected_weeks_are_rewritten(spark, out_dir):
    data = f"{out_dir}/in"
    os.makedirs(data)
    shutil.copy(f"{folder('sf0.001')}/week_calendar.parquet", data)
    w = [dt.date(2026, 7, 31) - dt.timedelta(weeks=k) for k in range(6)]
    steps = [
        ([(i, w[i % 5], 1.0, 1) for i in range(20)], None),
        ([], set()),  # nothing new
        ([(100, w[0], 2.0, 2), (5, w[0], 7.0, 2)], {w[0]}),  # a new record and a restatement
        ([(5, w[0], 7.0, 2)], {w[0]}),  # a repeated row
        ([(6, w[5], 3.0, 3)], {w[5], w[1]}),  # a restatement that moves a record to another week
        ([(6, w[1], 4.0, 2)], {w[5], w[1]}),  # an older version that arrives late
        ([(6, w[0], 4.0, 4)], None),  # the moved record was the only one of its week
    ]
    for number, (rows, affected) in enumerate(steps):
        if rows:
            deliver(data, rows)
        before = files_of(out_dir)
        merged = canon_rows(facts.load_rx_deliveries(spark, data, out_dir).collect())
        assert merged == canon_rows(facts.load_rx_deliveries(spark, data, f"{out_dir}/whole-{number}").collect())
        if affected is not None:
            after = files_of(out_dir)
            assert {d for d in after if after[d] != before.get(d)} == {str(d) for d in affected}


def test_a_stopped_merge_is_made_up_for(spark, out_dir):
    data = f"{out_dir}/in"
    os.makedirs(data)
    shutil.copy(f"{folder('sf0.001')}/week_calendar.parquet", data)
    week = dt.date(2026, 7, 31)
    deliver(data, [(i, week - dt.timedelta(weeks=i % 3), 1.0, 1) for i in range(9)])
    whole = canon_rows(facts.load_rx_deliveries(spark, data, out_dir).collect())
    shutil.rmtree(f"{out_dir}/resolved_facts_log")  # as if stopped before the log was written
    shutil.rmtree(f"{out_dir}/resolved_facts/week_ending={week}")
    assert canon_rows(facts.load_rx_deliveries(spark, data, out_dir).collect()) == whole


def test_other_deliveries_replace_the_table(spark, out_dir):
    for name in ("sf0.001", "odd", "sf0.001"):
        found = facts.load_rx_deliveries(spark, folder(name), out_dir)
        assert canon_rows(found.collect()) == canon_rows(facts.load_rx_deliveries(spark, folder(name), f"{out_dir}/{name}").collect())


def test_rows_dealt_by_hash_are_computed_once(spark, out_dir):
    made = spark.sparkContext.accumulator(0)

    def number(i: int) -> int:
        made.add(1)
        return i

    rows = spark.range(400).select(F.udf(number, "long")("id").alias("record_id"), (F.col("id") % 2).alias("week"))
    write_table(rows, f"{out_dir}/dealt", ("week",), ("record_id",), tasks=8, pieces=3)
    assert made.value == 400
    assert sorted(spark.read.parquet(f"{out_dir}/dealt").collect()) == sorted((i, i % 2) for i in range(400))
    assert all(1 < len(glob.glob(f"{out_dir}/dealt/week={w}/*.parquet")) <= 3 for w in (0, 1))
