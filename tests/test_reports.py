"""Report-level behaviour: roster parsing, orderings, invariants, reruns and plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldreports.jobs import ranked as ranked_jobs
from fieldreports.operators.addresses import resolve_address
from fieldreports.operators.ordering import row_number_within
from fieldreports.plans import ranked as ranked_plan
from fieldreports.plans.context import RunContext
from fieldreports.sources.roster import latest_roster_file, load_roster
from fieldreports.sources.sinks import read_written_week, write_week
from tests.conftest import folder

T0 = dt.datetime(2026, 7, 1, 9, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 7, 2, 9, tzinfo=dt.timezone.utc)


def _exports(spark, files):
    rows = []
    for name, created, lines in files:
        rows += [(name, created, created, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, created_at timestamp, modified_at timestamp, line_no int, line string")


# Made-up roster export for the test: invented names and example.com addresses.
PREAMBLE = [f"preamble {i}" for i in range(11)]
HEADER = "Geo ID,Geo Name,Role,First Name,Last Name,Business Email Address,Start Date"
LINES = PREAMBLE + [
    HEADER,
    '010101,"North, East",Rep,Ann,"O""Neil",ann@example.com,2024-01-02',
    "",
    "10102,Lost Zero,Rep,Bo,Li,,2024-02-03",
    "010103,Open,Rep,,,tbd,",
]


def test_latest_roster_file_rules(spark):
    exports = _exports(spark, [
        ("Field Roster 2026-07-01.csv", T0, LINES),
        ("Field Roster 2026-07-01 b.csv", T0, LINES),
        ("Field Roster 2026-07-02.csv.bak", T1, LINES),
        ("Copy of Field Roster 2026-07-02.csv", T1, LINES),
    ])
    got = latest_roster_file(exports, r"Field Roster .*\.csv").collect()
    assert [(r.file_name, r.line_count) for r in got] == [("Field Roster 2026-07-01.csv", len(LINES))]


def test_latest_roster_file_fails_without_match(spark):
    exports = _exports(spark, [("Other.csv", T0, LINES)])
    with pytest.raises(Exception, match="no roster export matches"):
        latest_roster_file(exports, r"Field Roster .*\.csv").collect()


def test_load_roster_parses_quotes_and_keeps_text(spark):
    exports = _exports(spark, [("Field Roster 2026-07-01.csv", T0, LINES)])
    rows = load_roster(exports, latest_roster_file(exports, r"Field Roster .*\.csv")).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [12, 14, 15]
    assert rows[0].geo_id == "010101" and rows[0].geo_name == "North, East" and rows[0].last_name == "O\"Neil"
    assert rows[1].geo_id == "10102" and rows[1].email is None
    assert rows[2].first_name is None and rows[2].email == "tbd" and rows[2].start_date is None


def test_resolve_address_never_mixes_sources(spark):
    people = spark.createDataFrame(
        [("a", "1 Main", "Suite 2", "Town", "CA", "90001"), ("b", "2 Oak", None, "City", "NY", "10001")],
        "rel_id string, address1 string, address2 string, city string, state string, zip string",
    )
    plan = spark.createDataFrame([("a", "9 Plan Rd", None, "TX", None), ("z", "x", "y", "z", "w")],
                                 "rel_id string, address string, city string, state string, zip string")
    got = {r.rel_id: r for r in resolve_address(people, plan).collect()}
    assert (got["a"].address1, got["a"].address2, got["a"].city, got["a"].zip, got["a"].address_source) == (
        "9 Plan Rd", None, None, None, "call_plan")
    assert (got["b"].address1, got["b"].city, got["b"].address_source) == ("2 Oak", "City", "vendor")
    assert set(got) == {"a", "b"}


def test_restricted_only_sheet_starts_at_row_two_in_name_order(spark):
    detail = spark.createDataFrame(
        [("r1", "Zed", "Amy"), ("r2", "Abe", None), ("r3", None, "Cy")], "rel_id string, last_name string, first_name string"
    ).select("*", F.lit("restricted").alias("privacy"), F.lit(None).cast("int").alias("region_rank"),
             F.lit("territory").alias("level"), F.lit("T").alias("area"))
    got = row_number_within(detail, ["level", "area"], ranked_plan._sheet_order(F.col("privacy") == "restricted"),
                            "row_no", start=2).orderBy("row_no").collect()
    assert [(r.rel_id, r.row_no) for r in got] == [("r3", 2), ("r2", 3), ("r1", 4)]


@pytest.fixture(scope="module")
def small_run(spark):
    ctx = RunContext(spark, folder("sf0.001"))
    detail = ranked_plan.ranked_detail(ctx)
    return ctx, detail


def test_months_sum_to_year_and_share_is_bounded(small_run):
    ctx, detail = small_run
    months = sum(F.col(f"focal_{m}") for m in ctx.months)
    bad = detail.where(F.abs(months - F.col("focal_trx")) > 1e-6).count()
    assert bad == 0
    out_of_range = detail.where(
        (F.col("focal_trx") >= 0) & (F.col("market_trx") > 0) & (F.col("market_trx") >= F.col("focal_trx"))
        & ((F.col("share") < 0) | (F.col("share") > 1))
    ).count()
    assert out_of_range == 0


@pytest.mark.parametrize("policy", ["standard", "strict"])
def test_masked_values_never_show(small_run, policy):
    ctx, detail = small_run
    sheets = ranked_plan.ranked_sheets(ctx, detail, policy)
    restricted = sheets.where(F.col("pdrp_indicator") == "Y")
    cols = ["region_rank", "district_rank", "terr_rank", "focal_trx_this_week", "focal_trx", "market_trx",
            *[f"focal_{m}" for m in ctx.months]] + (["share", "trend", "trend_market"] if policy == "strict" else [])
    assert restricted.where(F.greatest(*[F.col(c).isNotNull() for c in cols])).count() == 0
    numbers = sheets.groupBy("level", "area").agg(F.min("row_no").alias("lo"), F.max("row_no").alias("hi"),
                                                  F.count(F.lit(1)).alias("n"))
    assert numbers.where((F.col("lo") != 2) | (F.col("hi") != F.col("n") + 1)).count() == 0


def test_strict_order_ignores_hidden_values(spark, small_run):
    ctx, detail = small_run
    restricted_ids = [r.rel_id for r in detail.where("pdrp_indicator = 'Y' AND focal_trx > 0").collect()]
    if len(restricted_ids) < 2:
        pytest.skip("needs two restricted writers")
    a, b = restricted_ids[:2]
    hidden = ["focal_trx", "region_rank"]
    va = detail.where(F.col("rel_id") == a).select(*hidden).first()
    vb = detail.where(F.col("rel_id") == b).select(*hidden).first()
    swapped = detail
    for c in hidden:
        swapped = swapped.withColumn(c, F.when(F.col("rel_id") == a, F.lit(vb[c])).when(F.col("rel_id") == b, F.lit(va[c]))
                                     .otherwise(F.col(c)))
    def key(df):
        return sorted((r.level, r.area, r.row_no, r.rel_id) for r in ranked_plan.ranked_sheets(ctx, df, "strict")
                      .where("level IN ('region', 'district')").collect())
    assert key(detail) == key(swapped)


def test_child_sheet_repeats_in_parent_bundle(spark):
    bundles = ranked_jobs.report_bundles(spark, folder("sf0.001"))
    own = bundles.where("sheet_no = 1").select("sheet_level", "sheet_area", "row_no", "rel_id")
    as_child = bundles.where("sheet_no > 1 AND sheet_kind = 'main'").select("sheet_level", "sheet_area", "row_no", "rel_id")
    assert own.where("sheet_level <> 'region'").exceptAll(as_child).count() == 0
    assert as_child.exceptAll(own).count() == 0


def test_week_rewrite_replaces_only_that_week(spark, out_dir):
    root = f"{out_dir}/table"
    week, other = dt.date(2026, 7, 31), dt.date(2026, 7, 24)
    first = spark.createDataFrame([("A", 1), ("B", 2)], "bundle string, v int")
    write_week(first, root, week, ("bundle",))
    write_week(first, root, other, ("bundle",))
    write_week(spark.createDataFrame([("A", 3)], "bundle string, v int"), root, week, ("bundle",))
    assert sorted(tuple(r) for r in read_written_week(spark, root, week).select("bundle", "v").collect()) == [("A", 3)]
    assert sorted(tuple(r) for r in read_written_week(spark, root, other).select("bundle", "v").collect()) == [("A", 1), ("B", 2)]


def test_ranked_report_rerun_is_identical(spark, out_dir):
    data = folder("sf0.001")
    first = sorted(tuple(r) for r in ranked_jobs.ranked_report(spark, data, out_dir).collect())
    second = sorted(tuple(r) for r in ranked_jobs.ranked_report(spark, data, out_dir).collect())
    assert first == second and len(first) > 0
    assert os.path.isdir(f"{out_dir}/sheet_manifest") and os.path.isdir(f"{out_dir}/ranked_outbox")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["ranked_sheets", "new_writer_sheets", "area_summary"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, job):
    text = _plan_text(getattr(ranked_jobs, job)(spark, folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_region_owner_from_roster_falls_back_to_fixed_list(spark):
    from fieldreports.plans import delivery as delivery_ops
    from fieldreports.spec import DEFAULT_SPEC

    data = folder("sf0.001")
    ctx = RunContext(spark, data, DEFAULT_SPEC.with_(region_owner_from_roster=True))
    regions = {r.area: r.to for r in delivery_ops.recipients_by_level(ctx).where("level = 'region'").collect()}
    owners = {r.code: r.email for r in delivery_ops.first_match(ctx.tables.roster_alignment).where("level = 'REGN'").collect()}
    numbers = {r.name: r.number for r in ctx.tables.zip_alignment.select(
        F.col("region").alias("name"), F.col("reg_number").alias("number")).distinct().collect()}
    for area, to in regions.items():
        owner = owners.get(numbers[area])
        assert to == ([owner] if owner else list(DEFAULT_SPEC.region_to))


def test_only_small_sides_get_a_broadcast_hint(spark):
    from fieldreports.operators.joins import dimension

    table = spark.range(3)
    assert "broadcast" in dimension(table)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in dimension(table, limit=10)._jdf.queryExecution().logical().toString().lower()


def test_weekly_read_prunes_weeks_and_columns(spark, out_dir):
    from fieldreports.jobs.facts import write_resolved_facts
    from fieldreports.operators.metrics import prescriber_weeks

    first = RunContext(spark, folder("sf0.001"))
    resolved = write_resolved_facts(first, out_dir)
    ctx = RunContext(spark, folder("sf0.001"), facts=resolved, data_week=first.data_week)
    text = prescriber_weeks(ctx.basket, ctx.data_week)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_ending" in text
    assert "In(product, [" in text
    assert "ReadSchema: struct<rel_id:string,product:string,trx:double,nrx:double>" in text
