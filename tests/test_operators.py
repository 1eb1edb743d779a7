"""Edge cases of the operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from fieldreports.functions.text import clean_email, safe_name, text_guard, week_label, zip5
from fieldreports.operators import facts as facts_ops
from fieldreports.operators import metrics
from fieldreports.operators.calls import call_counts
from fieldreports.operators.ordering import rank_within, row_number_within, sum_before
from fieldreports.operators.weeks import age_of, month_relabel
from fieldreports.plans.ranked import on_sheet
from fieldreports.spec import DEFAULT_SPEC

DW = dt.date(2026, 7, 31)


def test_trend_boundaries_are_exact(spark):
    pairs = [(103, 300, "Growing"), (102, 300, "Flat"), (98, 300, "Flat"), (97, 300, "Declining"),
             (0, 300, "Gone"), (0, 0, "Gone"), (5, 0, "Growing"), (-1, 5, "Gone"),
             (103.0004, 300.0, "Growing"), (102.9996, 300.0004, "Growing"), (102.9994, 300.0, "Flat")]
    df = spark.createDataFrame([(float(c), float(p), want) for c, p, want in pairs], "c double, p double, want string")
    got = df.select("want", metrics.trend_label(F.col("c"), F.col("p"), DEFAULT_SPEC).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def _weeks(spark, rows):
    """prescriber_weeks rows: (rel_id, age, focal_trx, market_trx)."""
    data = [
        (rel, DW - dt.timedelta(days=7 * age), float(f), 0.0, float(m), 1, 1 if f is not None else 0, age)
        for rel, age, f, m in rows
    ]
    return spark.createDataFrame(
        data,
        "rel_id string, week_ending date, focal_trx double, focal_nrx double, market_trx double, facts long, "
        "focal_facts long, age int",
    )


def test_new_writers_lookback_edges(spark):
    weeks = _weeks(spark, [
        ("only0", 0, 2, 2), ("also103", 0, 1, 1), ("also103", 103, 1, 1), ("also104", 0, 1, 1),
        ("also104", 104, 3, 3), ("only1", 1, 4, 4), ("half", 0, 0.5, 0.5), ("reversed", 0, 2, 2),
        ("reversed", 5, 1, 1), ("reversed", 5, -1, -1),
    ])
    got = {r.rel_id for r in metrics.new_writers(weeks, DEFAULT_SPEC).collect()}
    assert got == {"only0", "also104", "reversed"}


def test_share_and_zero_market(spark):
    sums = ", ".join(f"{c} double" for c in ("focal_trx", "market_trx", "recent_focal", "prior_focal", "recent_market", "prior_market"))
    df = spark.createDataFrame([("a", 5.0, 20.0, *[1.0] * 4), ("b", 0.0, 0.0, *[0.0] * 4)], f"rel_id string, {sums}")
    got = {r.rel_id: r.share for r in metrics.with_share_and_trends(df, DEFAULT_SPEC).collect()}
    assert got == {"a": 0.25, "b": None}


def test_geo_ranks_ties_and_non_writers(spark):
    df = spark.createDataFrame(
        [("a", 9.0), ("b", 9.0), ("c", 4.0), ("d", 0.0)], "rel_id string, focal_trx double"
    ).select("rel_id", "focal_trx", F.lit("R").alias("region"), F.lit("D").alias("district"), F.lit("T").alias("territory"))
    ranks = {r.rel_id: r.terr_rank for r in metrics.geo_ranks(df).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def _random_groups(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about half the rows, so it spans several range partitions.
        g = "hot" if rnd.random() < 0.5 else rnd.choice(["g1", "g2", "g3", None])
        rows.append((f"id{i:04d}", g, float(rnd.randint(0, 40)), rnd.random()))
    return spark.createDataFrame(rows, "id string, grp string, v double, w double")


def test_rank_within_matches_window(spark):
    df = _random_groups(spark)
    got = rank_within(df, ["grp"], "v", "r", tiebreak="id", partitions=5)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.col("v").desc())))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_row_number_within_matches_window(spark):
    df = _random_groups(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = row_number_within(df, ["grp"], order, "n", start=2, partitions=5)
    want = df.withColumn("n", (F.row_number().over(Window.partitionBy("grp").orderBy(*order)) + 1).cast("long"))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_sum_before_matches_window(spark):
    df = _random_groups(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sum_before(df, [], order, "w", "b", total_out="t", partitions=5).select("id", "b", "t").collect()
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum("w").over(w), F.lit(0.0)).alias("b")).collect()
    total = sum(r.w for r in df.collect())
    got_map = {r.id: (r.b, r.t) for r in got}
    for r in want:
        assert got_map[r.id][0] == pytest.approx(r.b)
        assert got_map[r.id][1] == pytest.approx(total)


def test_market_deciles_volume_bands(spark):
    # Ten writers of equal volume fall one per decile; non-writers get 0.
    rows = [(f"r{i}", 10.0) for i in range(10)] + [("zero", 0.0), ("neg", -3.0)]
    totals = spark.createDataFrame(rows, "rel_id string, market_trx double")
    got = {r.rel_id: r.decile for r in metrics.market_deciles(totals).collect()}
    assert [got[f"r{i}"] for i in range(10)] == list(range(10, 0, -1))
    assert got["zero"] == 0 and got["neg"] == 0


def test_selection_thresholds(spark):
    df = spark.createDataFrame(
        [("a", 0.0, None), ("b", 0.5, 9999), ("c", 3.0, 10000), ("d", 1.0, None)],
        "rel_id string, focal_trx double, terr_rank int",
    )
    placed = df.withColumn("level", F.explode(F.array(F.lit("region"), F.lit("district"), F.lit("territory"))))
    listed = {(r.level, r.rel_id) for r in placed.where(on_sheet(DEFAULT_SPEC)).collect()}
    assert listed == {(level, who) for level in ("region", "district") for who in "bcd"} | {("territory", "b")}


def test_call_window_edges(spark):
    def at(days, hour=12):
        return dt.datetime.combine(DW - dt.timedelta(days=days), dt.time(hour))

    rows = [("c0", "a", "Submitted", at(0, 23)), ("c90", "a", "Submitted", at(90, 0)), ("c91", "a", "Submitted", at(91)),
            ("later", "a", "Submitted", at(-1)), ("null", "a", "Submitted", None), ("saved", "a", "Saved", at(3)),
            ("c0", "a", "Submitted", at(0, 23)), ("other", "b", "Submitted", at(5))]
    calls = spark.createDataFrame(rows, "call_id string, account_id string, call_status string, call_date_time timestamp_ntz")
    got = {r.account_id: r.calls for r in call_counts(calls, DW, DEFAULT_SPEC).collect()}
    assert got == {"a": 2, "b": 1}


def test_resolution_latest_wins_and_copies_count_once(spark):
    t0 = dt.datetime(2026, 8, 1, 8, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 9, 1, 8, tzinfo=dt.timezone.utc)
    rows = [
        (1, "p", 10, "INHAVIA", DW, 5.0, 1.0, t1),
        (1, "p", 10, "INHAVIA", DW, 3.0, 1.0, t0),
        (1, "p", 10, "INHAVIA", DW, 3.0, 1.0, t0),
        (2, "q", 11, "UNKNOWN", DW + dt.timedelta(days=7), None, None, t0),
        (2, "q", 11, "UNKNOWN", DW + dt.timedelta(days=7), None, None, t0),
    ]
    rx = spark.createDataFrame(rows, "record_id long, rel_id string, outlet_id long, product string, week_ending date, "
                                     "trx double, nrx double, loaded_at timestamp")
    got = {r.record_id: r for r in facts_ops.resolve_deliveries(rx.orderBy(F.rand(3)), DW).collect()}
    assert got[1].trx == 5.0 and got[1].version_count == 2 and got[1].age == 0
    assert got[2].trx is None and got[2].version_count == 1 and got[2].age == -1


def test_age_rounds_down(spark):
    df = spark.createDataFrame([(DW,), (DW - dt.timedelta(days=6),), (DW - dt.timedelta(days=7),), (DW + dt.timedelta(days=3),)], "d date")
    assert [r.a for r in df.select(age_of("d", DW).alias("a")).collect()] == [0, 0, 1, -1]


def test_labels_and_guards(spark):
    df = spark.createDataFrame([("00501", "20260731", "A/B", "n/a"), (None, None, "A B", " A.B@EXAMPLE.COM ")],
                               "zip string, wk string, name string, email string")
    rows = df.select(text_guard("zip").alias("g"), week_label("wk").alias("l"), safe_name("name").alias("s"),
                     clean_email("email").alias("e"), zip5("zip").alias("z")).collect()
    assert rows[0] == Row(g="'00501", l="2026-07-31", s="A-B", e=None, z="00501")
    assert rows[1] == Row(g=None, l=None, s="A B", e=" A.B@EXAMPLE.COM ", z=None)


def test_month_headers_newest_first(spark):
    months = spark.createDataFrame([(m,) for m in ["202510", "202508", "202509"]], "month string")
    headers = spark.createDataFrame([(1, "INHAVIA C1"), (3, "INHAVIA c3")], "n int, header string")
    got = {r.n: r.label for r in month_relabel(headers, months, count=3).collect()}
    assert got == {1: "INHAVIA 202510", 3: "INHAVIA 202508"}


def test_conform_schema_renames_casts_and_fills(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from fieldreports.sources.tables import conform_schema

    raw = spark.createDataFrame([("001", "7"), (None, "x")], "`terr number` string, tier string")
    schema = StructType([StructField("terr_number", StringType()), StructField("tier", DoubleType()),
                         StructField("district", StringType())])
    got = conform_schema(raw, schema, {"terr number": "terr_number"}).collect()
    assert [tuple(r) for r in got] == [("001", 7.0, None), (None, None, None)]


def test_rank_within_spreads_one_huge_tie(spark):
    # Most rows share one value, so the tie block spans several range partitions.
    rows = [(f"id{i:04d}", "g", 7.0 if i % 10 else float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, grp string, v double")
    got = rank_within(df, ["grp"], "v", "r", tiebreak="id", partitions=6)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.col("v").desc())))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


@pytest.mark.parametrize("descending", [True, False])
def test_ranks_of_ties_that_cross_several_segments(spark, descending):
    values = [7.0] * 40 + [5.0] * 200 + [3.0] * 3 + [2.0] * 90 + [None] * 30
    rows = [(f"id{i:04d}", g, v) for g in ("a", None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, grp string, v double")
    got = {(r.id, r.grp): r.r for r in rank_within(df, ["grp"], "v", "r", tiebreak="id", descending=descending, partitions=12).collect()}
    order = [v for v in values if v is not None]
    places = sorted(order, reverse=True) + [None] * 30 if descending else [None] * 30 + sorted(order)
    assert got == {(i, g): places.index(v) + 1 for i, g, v in rows}
