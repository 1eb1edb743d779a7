"""The weekly ranked report: detail table, sheets, new-writer sheets, bundles and manifest.

One plan covers every region, district and territory: rows are fanned out
to the areas that enclose them and numbered per (level, area) by a
range-partitioned operator, so the job count does not depend on the number
of areas and no area is sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreports.operators import calls as calls_ops
from fieldreports.operators import geography as geo
from fieldreports.operators import metrics
from fieldreports.operators import privacy
from fieldreports.operators.addresses import resolve_address
from fieldreports.operators.joins import dimension
from fieldreports.operators.ordering import row_number_within
from fieldreports.plans.context import RunContext
from fieldreports.spec import ReportSpec

IDENTITY = (
    "pdrp_indicator", "last_name", "first_name", "middle_initial", "title", "address1", "address2",
    "city", "state", "zip", "specialty", "tier",
)


def detail_columns(months: list[str]) -> list[str]:
    return [
        "rel_id", "region", "district", "territory", "region_rank", "district_rank", "terr_rank",
        *IDENTITY, "share", "trend", "trend_market", "focal_trx_this_week", "focal_trx", "market_trx",
        *[f"focal_{m}" for m in months], "npi", "data_week",
    ]


def sheet_columns(months: list[str]) -> list[str]:
    cols = detail_columns(months)
    return ["level", "area", "row_no", *cols[:7], "calls", *cols[7:]]


def prescriber_totals(ctx: RunContext) -> DataFrame:
    """Trailing totals, month columns, share and trends per prescriber (no geography)."""
    return metrics.with_share_and_trends(metrics.prescriber_metrics(ctx.weeks, ctx.months, ctx.spec), ctx.spec)


def ranked_detail(ctx: RunContext) -> DataFrame:
    """Per-prescriber metrics every ranked sheet reads; nothing is masked here.

    Ranks and detail both read the prescriber totals, which are recomputed
    cheaply from the checkpointed prescriber-week sums rather than from facts.
    """
    t = ctx.tables
    aligned = geo.align_by_zip(t.prescribers, t.zip_alignment, ctx.spec.unassigned, keep=(*IDENTITY, "npi"))
    base = aligned.join(prescriber_totals(ctx), "rel_id", "inner")
    ranks = metrics.geo_ranks(base.select("rel_id", "focal_trx", *geo.LEVELS))
    detail = base.join(ranks, "rel_id", "left").withColumn("data_week", F.lit(ctx.data_week))
    return detail.select(*detail_columns(ctx.months))


def report_areas(ctx: RunContext) -> DataFrame:
    return geo.report_area_names(ctx.tables.zip_alignment, ctx.spec.unassigned)


def _sheet_order(restricted: Column) -> list[Column]:
    """Visible rows by region rank then id; restricted rows after, by name then id."""
    return [
        F.when(restricted, F.lit(1)).otherwise(F.lit(0)).asc(),
        F.when(~restricted, F.col("region_rank")).asc_nulls_first(),
        F.when(restricted, F.col("last_name")).asc_nulls_first(),
        F.when(restricted, F.col("first_name")).asc_nulls_first(),
        F.col("rel_id").asc_nulls_first(),
    ]


def on_sheet(spec: ReportSpec) -> Column:
    """Whether a placed row is listed: writers on region and district sheets, ranked ones on territory sheets."""
    return (F.col("level").isin("region", "district") & (F.col("focal_trx") > 0)) | (
        (F.col("level") == "territory") & (F.col("terr_rank") < F.lit(spec.rank_limit)))


def ranked_sheets(ctx: RunContext, detail: DataFrame, policy: str | None = None) -> DataFrame:
    """Rows of every main sheet, privacy applied, numbered in sheet order from row 2."""
    spec = ctx.spec
    policy = policy or spec.policy
    counts = calls_ops.call_counts(ctx.tables.call_log, ctx.data_week, spec)
    with_calls = calls_ops.attach_calls(detail, counts)
    placed = geo.fan_out(with_calls, report_areas(ctx), tuple(spec.ranked_levels))
    classified = privacy.split_privacy(placed.where(on_sheet(spec)))
    restricted = F.col("privacy") == F.lit("restricted")
    if policy == "strict":
        classified = classified.where(~restricted | privacy.eligible(spec))
    masked = privacy.mask_restricted(classified, ctx.months, policy)
    numbered = row_number_within(masked, ["level", "area"], _sheet_order(restricted), "row_no", start=spec.first_row)
    return numbered.select(*sheet_columns(ctx.months)).withColumn("row_no", F.col("row_no").cast("int"))


NTW_COLUMNS = (
    "level", "area", "row_no", "region", "district", "territory", "rel_id", "pdrp_indicator", "last_name",
    "first_name", "middle_initial", "title", "address1", "address2", "city", "state", "zip",
    "address_source", "specialty", "npi", "focal_trx_this_week",
)


def listable_prescribers(ctx: RunContext) -> DataFrame:
    """Prescribers a list may name: everyone, or under 'strict' everyone but restricted ones."""
    people = ctx.tables.prescribers
    if ctx.spec.policy == "strict":
        people = people.where(~F.col("pdrp_indicator").eqNullSafe(F.lit("Y")))
    return people


def new_writer_geography(ctx: RunContext) -> DataFrame:
    """New writers present in the prescriber master, with their geography."""
    t = ctx.tables
    aligned = geo.align_by_zip(listable_prescribers(ctx), t.zip_alignment, ctx.spec.unassigned)
    return metrics.new_writers(ctx.weeks, ctx.spec).join(aligned, "rel_id", "inner").select(
        "rel_id", "region", "district", "territory", "focal_trx_this_week"
    )


def new_writers_by_area(ctx: RunContext) -> DataFrame:
    placed = geo.fan_out(new_writer_geography(ctx), report_areas(ctx), tuple(ctx.spec.ranked_levels))
    return placed.select("level", "area", "rel_id", "focal_trx_this_week")


def new_writer_sheets(ctx: RunContext) -> DataFrame:
    """Rows of each area's new-writer sheet with names and the resolved mailing address."""
    t = ctx.tables
    people = t.prescribers.select(
        "rel_id", "pdrp_indicator", "last_name", "first_name", "middle_initial", "title", "specialty", "npi"
    )
    addresses = resolve_address(t.prescribers, t.call_plan)
    placed = geo.fan_out(new_writer_geography(ctx), report_areas(ctx), tuple(ctx.spec.ranked_levels))
    rows = placed.join(people, "rel_id", "inner").join(addresses, "rel_id", "inner")
    order = [F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(), F.col("rel_id").asc_nulls_first()]
    numbered = row_number_within(rows, ["level", "area"], order, "row_no", start=ctx.spec.first_row)
    return numbered.select(*NTW_COLUMNS).withColumn("row_no", F.col("row_no").cast("int"))


def bundle_sheets(ctx: RunContext, ntw_areas: DataFrame) -> DataFrame:
    """The sheet list of every bundle: own sheet, new-writer sheet if any, then children by ordinal.

    Area-level only (bounded by the alignment), so it is small and broadcast
    when joined to sheet rows.
    """
    spec = ctx.spec
    ordinals = geo.area_ordinals(ctx.tables.zip_alignment, spec.unassigned)
    areas = ordinals.select("level", "name").distinct()
    has_ntw = ntw_areas.select(
        F.col("level").alias("_l"), F.col("area").alias("_a"), F.lit(True).alias("has_ntw")
    ).distinct()
    flagged = areas.join(
        dimension(has_ntw), (areas["level"] == has_ntw["_l"]) & (areas["name"] == has_ntw["_a"]), "left"
    ).select("level", "name", F.coalesce("has_ntw", F.lit(False)).alias("has_ntw"))
    own = flagged.select(
        F.col("level").alias("bundle_level"), F.col("name").alias("bundle_area"), F.lit(1).alias("sheet_no"),
        F.lit("main").alias("sheet_kind"), F.col("level").alias("sheet_level"), F.col("name").alias("sheet_area"),
    )
    ntw = flagged.where("has_ntw").select(
        F.col("level").alias("bundle_level"), F.col("name").alias("bundle_area"), F.lit(2).alias("sheet_no"),
        F.lit("new_writers").alias("sheet_kind"), F.col("level").alias("sheet_level"),
        F.col("name").alias("sheet_area"),
    )
    child_level = F.when(F.col("p_level") == "region", F.lit("district")).when(
        F.col("p_level") == "district", F.lit("territory")
    )
    parents = flagged.select(F.col("level").alias("p_level"), F.col("name").alias("p_name"), "has_ntw")
    children = ordinals.select(
        F.col("level").alias("c_level"), F.col("name").alias("c_name"), F.col("parent").alias("c_parent"), "ordinal"
    ).distinct()
    linked = parents.join(
        children, (child_level == children["c_level"]) & (parents["p_name"] == children["c_parent"]), "inner"
    ).select(
        F.col("p_level").alias("bundle_level"), F.col("p_name").alias("bundle_area"),
        (F.lit(2) + F.col("has_ntw").cast("int") + F.col("ordinal")).alias("sheet_no"),
        F.lit("main").alias("sheet_kind"), F.col("c_level").alias("sheet_level"), F.col("c_name").alias("sheet_area"),
    )
    return own.unionByName(ntw).unionByName(linked).distinct().withColumn("sheet_no", F.col("sheet_no").cast("int"))


def report_bundles(sheets: DataFrame, main_rows: DataFrame, ntw_rows: DataFrame) -> DataFrame:
    """One row per sheet row of every bundle; a child's sheet rows repeat in its parent's bundle."""
    rows = main_rows.select(F.lit("main").alias("sheet_kind"), "level", "area", "row_no", "rel_id").unionByName(
        ntw_rows.select(F.lit("new_writers").alias("sheet_kind"), "level", "area", "row_no", "rel_id")
    )
    joined = rows.join(
        dimension(sheets),
        (rows["sheet_kind"] == sheets["sheet_kind"])
        & (rows["level"] == sheets["sheet_level"])
        & (rows["area"] == sheets["sheet_area"]),
        "inner",
    )
    return joined.select(
        "bundle_level", "bundle_area", "sheet_no", sheets["sheet_kind"], "sheet_level", "sheet_area", "row_no",
        "rel_id",
    )


def sheet_manifest(sheets: DataFrame, main_rows: DataFrame, ntw_rows: DataFrame) -> DataFrame:
    """Every sheet of every bundle with its row count (0 for an empty main sheet)."""
    counts = main_rows.groupBy(F.lit("main").alias("_k"), F.col("level").alias("_l"), F.col("area").alias("_a")).agg(
        F.count(F.lit(1)).alias("rows")
    ).unionByName(
        ntw_rows.groupBy(F.lit("new_writers").alias("_k"), F.col("level").alias("_l"), F.col("area").alias("_a")).agg(
            F.count(F.lit(1)).alias("rows")
        )
    )
    joined = sheets.join(
        counts,
        (sheets["sheet_kind"] == counts["_k"]) & (sheets["sheet_level"] == counts["_l"])
        & (sheets["sheet_area"] == counts["_a"]),
        "left",
    )
    return joined.select(
        "bundle_level", "bundle_area", "sheet_no", "sheet_kind", "sheet_level", "sheet_area",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def sunset_writers(ctx: RunContext) -> DataFrame:
    """Per area, prescribers still writing a retired product in the data week."""
    from fieldreports.operators.facts import facts_in_ages

    t = ctx.tables
    retired = t.products.where(F.col("discontinued_on") <= F.lit(ctx.data_week)).select("product").distinct()
    this_week = facts_in_ages(ctx.facts, ctx.data_week, 0, 0).join(dimension(retired), "product", "left_semi")
    per = this_week.groupBy("rel_id").agg(
        metrics.exact_sum(F.coalesce("trx", F.lit(0.0))).alias("retired_trx_this_week")
    ).where(F.col("retired_trx_this_week") > 0)
    aligned = geo.align_by_zip(listable_prescribers(ctx), t.zip_alignment, ctx.spec.unassigned)
    placed = geo.fan_out(per.join(aligned, "rel_id", "inner"), report_areas(ctx), tuple(ctx.spec.ranked_levels))
    return placed.select("level", "area", "rel_id", "retired_trx_this_week")
