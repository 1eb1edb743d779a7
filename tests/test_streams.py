"""Streams end equal to the batch jobs, whatever the arrival order, replays or restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldreports.jobs import facts, streams
from fieldreports.streaming.merged import merge_batch, read_merged
from tests.conftest import assert_same, canon_rows, folder


def _split_source(name: str, key: str, parts: int = 3) -> str:
    """A data folder whose ``name`` table is a folder of files: newest versions first, one file replayed."""
    src = folder("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-src-")
    for t in ("week_calendar", "prescribers"):
        shutil.copy(f"{src}/{t}.parquet", f"{work}/{t}.parquet")
    table = pq.read_table(f"{src}/{name}.parquet").to_pandas()
    if "loaded_at" in table.columns:
        table = table.sort_values(["loaded_at", key], ascending=[False, True])
    else:
        table = table.sample(frac=1.0, random_state=5)
    os.makedirs(f"{work}/{name}.parquet")
    chunks = [table.iloc[i::parts] for i in range(parts)] + [table.iloc[0::parts]]
    schema = pq.read_schema(f"{src}/{name}.parquet")
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False),
                       f"{work}/{name}.parquet/part-{i:03d}.parquet")
    return work


def test_rx_stream_matches_batch_and_survives_restart(spark, out_dir):
    data = _split_source("rx_weekly", "record_id")
    first = streams.stream_rx_deliveries(spark, data, out_dir, max_files_per_trigger=1)
    batch = facts.load_rx_deliveries(spark, data, f"{out_dir}/batch")
    assert canon_rows(first.collect()) == canon_rows(batch.collect())
    again = streams.stream_rx_deliveries(spark, data, out_dir, max_files_per_trigger=1)
    assert canon_rows(again.collect()) == canon_rows(batch.collect())


def test_rx_stream_keeps_no_state_beside_its_table(spark, out_dir):
    data = _split_source("rx_weekly", "record_id")
    streams.stream_rx_deliveries(spark, data, out_dir)
    folders = [f for _, names, _ in os.walk(f"{out_dir}/streams/_checkpoints") for f in names]
    assert "commits" in folders and "state" not in folders


def stream_of(spark, out_dir, name, batches, columns):
    """A made-up input folder that gets one more file before each run of the stream; yields the folder after each."""
    data = f"{out_dir}/in"
    os.makedirs(data)
    shutil.copyfile(f"{folder('sf0.001')}/week_calendar.parquet", f"{data}/week_calendar.parquet")  # writable, even if the given table is not
    schema = pq.read_schema(f"{folder('sf0.001')}/{name}.parquet")
    os.makedirs(f"{data}/{name}.parquet")
    for number, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema=schema)
        pq.write_table(table, f"{data}/{name}.parquet/part-{number}.parquet")
        yield data


def test_counts_follow_the_data_week(spark, out_dir):
    day = dt.datetime(2026, 7, 20, 10)
    batches = [
        [("c1", "A", "Submitted", day), ("c2", "A", "Submitted", day), ("c3", "B", "Submitted", day), ("c4", "B", "Planned", day)],
        [("c1", "B", "Submitted", day), ("c2", "A", "Submitted", day), ("c5", "A", "Submitted", None)],  # moved, repeated, undated
        [("c3", "B", "Cancelled", day), ("c4", "B", "Submitted", day - dt.timedelta(days=40)), ("c5", "A", "Submitted", day)],
    ]
    expected = [{"A": 2, "B": 1}, {"A": 1, "B": 2}, {"A": 2, "B": 2}]
    columns = ("call_id", "account_id", "call_status", "call_date_time")
    for data, counts in zip(stream_of(spark, out_dir, "call_log", batches, columns), expected):
        assert {r.account_id: r.calls for r in streams.stream_call_counts(spark, data, out_dir).collect()} == counts
    for weeks, counts in ((7, {"A": 2, "B": 1}), (26, {})):  # the week moves on without new calls
        end = dt.date(2026, 7, 31) + dt.timedelta(weeks=weeks)
        calendar = pa.table({"week_number": [52.0], "week_ending": [end.strftime("%Y%m%d")]})
        pq.write_table(calendar, f"{data}/week_calendar.parquet")
        assert {r.account_id: r.calls for r in streams.stream_call_counts(spark, data, out_dir).collect()} == counts


def test_call_changes_in_any_order(spark, out_dir):
    for part, name in enumerate(("sf0.001", "odd")):
        for order in (1, -1):
            data = f"{out_dir}/{part}{order}"
            os.makedirs(f"{data}/call_changes.parquet")
            shutil.copy(f"{folder(name)}/call_log.parquet", data)
            changes = pq.read_table(f"{folder(name)}/call_changes.parquet")
            changes = changes.sort_by([("changed_at", "ascending" if order > 0 else "descending")])
            third = len(changes) // 3 + 1
            for i in (0, 1, 2, 0):  # the first part comes twice
                files = len(os.listdir(f"{data}/call_changes.parquet"))
                pq.write_table(changes.slice(i * third, third), f"{data}/call_changes.parquet/part-{files}.parquet")
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            con.execute(f"CREATE VIEW call_log AS SELECT * FROM read_parquet('{data}/call_log.parquet')")
            con.execute(f"CREATE VIEW call_changes AS SELECT * FROM read_parquet('{data}/call_changes.parquet/*')")
            assert_same(streams.stream_call_changes(spark, data, out_dir, 1 if order > 0 else 2), con, streams.STREAM_CALL_CHANGES_SQL)
            assert_same(streams.stream_call_changes(spark, data, out_dir), con, streams.STREAM_CALL_CHANGES_SQL)


def test_a_replayed_merge_survives_a_lost_partition(spark, out_dir):
    """A stop between removing a bucket and putting its new rows in place is mended by the replay."""
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])

    def largest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = f"{out_dir}/merged"
    for number, rows in enumerate([[(c, 1) for c in "abcdefgh"], [("a", 2), ("b", 0)]]):
        merge_batch(spark.createDataFrame(rows, schema), number, table, schema, "k", largest, buckets=2)
    expected = [("a", 2), *((c, 1) for c in "bcdefgh")]
    assert sorted((r.k, r.v) for r in read_merged(spark, table, schema).collect()) == expected
    shutil.rmtree(f"{table}/bucket=0")
    merge_batch(spark.createDataFrame([("a", 2), ("b", 0)], schema), 1, table, schema, "k", largest, buckets=2)
    assert sorted((r.k, r.v) for r in read_merged(spark, table, schema).collect()) == expected


def test_table_generation_is_stable_per_table_and_fresh_for_new_ones(spark):
    from fieldreports.streaming.sources import table_generation

    root = tempfile.mkdtemp(prefix="stream-out-")
    first = table_generation(spark, f"{root}/a")
    assert table_generation(spark, f"{root}/a") == first
    assert table_generation(spark, f"{root}/b") != first
    assert any(name.startswith("_generation_") for name in os.listdir(f"{root}/a"))
