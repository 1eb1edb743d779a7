"""One data week end to end, and the run switches that gate it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.jobs.call_plan import write_call_plan_report
from fieldreports.jobs.facts import write_resolved_facts
from fieldreports.jobs.ranked import RankedOutputs, persist_detail, write_ranked_report
from fieldreports.operators.joins import dimension
from fieldreports.plans import call_plan as plan
from fieldreports.plans import delivery
from fieldreports.plans import ranked as ranked_plan
from fieldreports.plans.context import RunContext
from fieldreports.session import output_root
from fieldreports.spec import DEFAULT_SPEC, ReportSpec

LISTING_COLUMNS = ("report", "level", "area", "artifact_name", "sheets", "rows", "has_message")


def _ranked_listing(manifest: DataFrame, names: DataFrame, messages: DataFrame) -> DataFrame:
    bundles = manifest.groupBy("bundle_level", "bundle_area").agg(
        F.count(F.lit(1)).cast("int").alias("sheets"), F.sum("rows").cast("long").alias("rows")
    )
    named = bundles.join(
        dimension(names.where(F.col("report") == "ranked").select(
            F.col("level").alias("bundle_level"), F.col("name").alias("bundle_area"), "artifact_name"
        )),
        ["bundle_level", "bundle_area"], "left",
    )
    sent = messages.select(F.col("level").alias("bundle_level"), F.col("area").alias("bundle_area"),
                           F.lit(True).alias("_sent")).distinct()
    return named.join(dimension(sent), ["bundle_level", "bundle_area"], "left").select(
        F.lit("ranked").alias("report"), F.col("bundle_level").alias("level"), F.col("bundle_area").alias("area"),
        "artifact_name", "sheets", "rows", F.coalesce("_sent", F.lit(False)).alias("has_message"),
    )


def _call_plan_listing(rows: DataFrame, names: DataFrame, messages: DataFrame) -> DataFrame:
    per_area = rows.groupBy("level", "area").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    national = F.col("level") == "national"
    keyed = per_area.withColumn("_name", F.when(~national, F.col("area")))
    plan_names = names.where(F.col("report") == "call_plan").select(
        F.col("level").alias("_nl"), F.col("name").alias("_nn"), "artifact_name"
    )
    named = keyed.join(
        dimension(plan_names), (F.col("level") == F.col("_nl")) & F.col("_name").eqNullSafe(F.col("_nn")), "left"
    )
    sent = messages.select(F.col("level").alias("_ml"), F.col("area").alias("_ma"), F.lit(True).alias("_sent")).distinct()
    flagged = named.join(
        dimension(sent), (F.col("level") == F.col("_ml")) & F.col("_name").eqNullSafe(F.col("_ma")), "left"
    )
    return flagged.select(
        F.lit("call_plan").alias("report"), "level", "area", "artifact_name", F.lit(1).alias("sheets"), "rows",
        F.coalesce("_sent", F.lit(False)).alias("has_message"),
    )


def weekly_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the week: resolve facts, write both reports and both outboxes, list the workbooks.

    Every output is written with replace semantics for its week, so a run
    stopped midway and started again ends with the outputs of one run.
    """
    first = RunContext(spark, data_dir, spec)
    root = output_root(spark, out_dir)
    resolved = write_resolved_facts(first, out_dir)
    ctx = RunContext(spark, data_dir, spec, facts=resolved, data_week=first.data_week)
    detail = persist_detail(ctx, out_dir)
    _, manifest, ranked_msgs = write_ranked_report(ctx, detail, root)
    plan_rows, plan_msgs = write_call_plan_report(ctx, root)
    names = delivery.artifact_names(ctx)
    return _ranked_listing(manifest, names, ranked_msgs).unionByName(
        _call_plan_listing(plan_rows, names, plan_msgs)
    ).select(*LISTING_COLUMNS)


def switched_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 ranked_levels: tuple[str, ...] = ("region",), call_plan_levels: tuple[str, ...] = ("national",),
                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the week with only some levels switched on.

    Region and district workbooks of the ranked report are always written, as the field reads them
    from the shared folder; their switches stop messages only.  Territory workbooks, and all call-plan
    ones, exist only with their level on.  Outputs of an earlier run of the week are replaced.
    """
    workbooks = tuple(lv for lv in spec.workbook_levels if lv != "territory" or lv in ranked_levels)
    return weekly_run(spark, data_dir, out_dir, spec.with_(
        workbook_levels=workbooks, ranked_message_levels=ranked_levels, call_plan_levels=call_plan_levels))


@dataclass(frozen=True)
class RunOptions:
    """Switches of a weekly run.

    report_levels / message_levels: which ranked levels get workbooks and
    messages.  test_sample: only the first region, its first district and
    that district's territories, with every message sent to the testers.
    skip_territories: no territory workbooks or territory sheets.
    header_only: workbooks carry headers but no rows (and no new-writer
    sheet).  no_send: workbooks are produced but no message is queued.
    """

    report_levels: tuple[str, ...] = ("region", "district", "territory")
    message_levels: tuple[str, ...] = ("region", "district", "territory")
    call_plan_levels: tuple[str, ...] = ("national", "district", "territory")
    test_sample: bool = False
    skip_territories: bool = False
    header_only: bool = False
    no_send: bool = False


def gate_run(spark: SparkSession, data_dir: str, options: RunOptions = RunOptions(),
             spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The workbooks and messages a run would produce under ``options``, without writing them."""
    levels = [lv for lv in options.report_levels if not (options.skip_territories and lv == "territory")]
    ctx = RunContext(spark, data_dir, spec.with_(sample_only=options.test_sample, header_only=options.header_only))
    manifest = RankedOutputs(ctx, ranked_plan.ranked_detail(ctx)).manifest().where(F.col("bundle_level").isin(*levels))
    if options.skip_territories:
        manifest = manifest.where(F.col("sheet_level") != "territory")
    messages = delivery.ranked_outbox(ctx).select("level", "area").where(F.col("level").isin(*options.message_levels))
    if options.no_send:
        messages = messages.where(F.lit(False))
    names = delivery.artifact_names(ctx)
    ranked_list = _ranked_listing(manifest, names, messages)

    plan_ctx = RunContext(spark, data_dir, spec.with_(call_plan_levels=options.call_plan_levels))
    rows = plan.call_plan_report(plan_ctx)
    plan_msgs = delivery.call_plan_outbox(plan_ctx).select("level", "area")
    if options.no_send:
        plan_msgs = plan_msgs.where(F.lit(False))
    plan_list = _call_plan_listing(rows, names, plan_msgs)
    if options.header_only:
        plan_list = plan_list.withColumn("rows", F.lit(0).cast("long"))
    return ranked_list.unionByName(plan_list).select(*LISTING_COLUMNS)
