"""Delivery: artifact names, recipients, rendered messages and outboxes.

Everything here is at area granularity, bounded by the alignment and the
roster, never by the facts.  Messages are rows of an outbox table with
``to`` and ``cc`` as arrays; sending mail is left to whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreports.functions.text import clean_email, fill_placeholders, safe_name, strip_newlines
from fieldreports.operators import geography as geo
from fieldreports.operators.joins import dimension
from fieldreports.plans.context import RunContext
from fieldreports.sources.roster import latest_roster_file, load_roster

OUTBOX_COLUMNS = ("data_week", "level", "area", "subject", "body", "to", "cc", "attachment")


def _strings(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _empty() -> Column:
    return F.array().cast("array<string>")


def safe_names(ctx: RunContext) -> DataFrame:
    """Display labels: '/' becomes '-' in district and territory names; regions unchanged."""
    areas = geo.distinct_areas(ctx.tables.zip_alignment).select("level", "name").distinct()
    return areas.select(
        "level", "name", F.when(F.col("level") == "region", F.col("name")).otherwise(safe_name("name")).alias("label")
    )


def artifact_names(ctx: RunContext) -> DataFrame:
    """Workbook names of the ranked bundles and the call-plan workbooks."""
    spec, week = ctx.spec, ctx.data_week_label
    areas = geo.distinct_areas(ctx.tables.zip_alignment)
    ranked = geo.ranked_areas(areas, spec.unassigned).select("level", "name", "parent").distinct()
    prefix = spec.artifact_prefix
    ranked_names = ranked.select(
        F.lit("ranked").alias("report"),
        "level",
        "name",
        F.when(F.col("level") == "region", F.concat_ws(" ", F.lit(prefix), F.lit("region"), F.lit(week), "name"))
        .when(
            F.col("level") == "district",
            F.concat_ws(" ", F.lit(prefix), F.lit("District"), F.lit(week), safe_name("name")),
        )
        .otherwise(
            F.concat_ws(
                " ", F.lit(prefix), F.lit("Territory"), F.lit(week),
                F.concat(safe_name("parent"), F.lit("-"), safe_name("name")),
            )
        )
        .alias("artifact_name"),
    )
    plan = geo.call_plan_areas(areas).select("level", "name").distinct()
    plan_names = plan.select(
        F.lit("call_plan").alias("report"), "level", "name",
        F.concat_ws("-", "level", "name", F.lit(week)).alias("artifact_name"),
    )
    national = ctx.spark.range(1).select(
        F.lit("call_plan").alias("report"), F.lit("national").alias("level"),
        F.lit(None).cast("string").alias("name"), F.lit(f"national-{week}").alias("artifact_name"),
    )
    return ranked_names.unionByName(plan_names).unionByName(national)


def first_match(roster_alignment: DataFrame) -> DataFrame:
    """One owner address per (level, code): the smallest non-NULL email in code-point order."""
    code = (
        F.when(F.col("level") == "Terr", F.col("level1_code"))
        .when(F.col("level") == "Dist", F.col("level2_code"))
        .when(F.col("level") == "REGN", F.col("level3_code"))
    )
    keyed = roster_alignment.select("level", code.alias("code"), "email").where(F.col("code").isNotNull())
    return keyed.groupBy("level", "code").agg(F.min("email").alias("email"))


def recipients_by_level(ctx: RunContext) -> DataFrame:
    """Owners of territory and district bundles from the roster alignment; regions use fixed lists."""
    spec = ctx.spec
    areas = geo.ranked_areas(geo.distinct_areas(ctx.tables.zip_alignment), spec.unassigned).select(
        "level", F.col("name").alias("area"), "number"
    ).distinct()
    owners = first_match(ctx.tables.roster_alignment).select(
        F.when(F.col("level") == "Terr", F.lit("territory")).when(F.col("level") == "Dist", F.lit("district"))
        .when(F.col("level") == "REGN", F.lit("region"))
        .alias("_level"),
        F.col("code").alias("_code"),
        "email",
    ).where(F.col("_level").isNotNull())
    joined = areas.join(
        dimension(owners), (areas["level"] == owners["_level"]) & (areas["number"] == owners["_code"]), "left"
    )
    is_region = F.col("level") == "region"
    region_to = _strings(spec.region_to)
    if spec.region_owner_from_roster:
        region_to = F.when(F.col("email").isNotNull(), F.array(F.col("email"))).otherwise(region_to)
    return joined.select(
        "level",
        "area",
        "number",
        F.when(is_region, region_to)
        .when(F.col("email").isNotNull(), F.array(F.col("email")))
        .alias("to"),
        F.when(is_region, _strings(spec.region_cc)).otherwise(_empty()).alias("cc"),
    )


def render_messages(ctx: RunContext) -> DataFrame:
    """Subject and body of each ranked message from its level's template."""
    areas = geo.ranked_areas(geo.distinct_areas(ctx.tables.zip_alignment), ctx.spec.unassigned).select(
        "level", F.col("name").alias("area")
    ).distinct()
    templates = ctx.tables.mail_templates.select(F.col("level").alias("_t"), "subject_template", "body_template")
    joined = areas.join(dimension(templates), areas["level"] == templates["_t"], "inner")
    week = F.lit(ctx.data_week_label)

    def fill(col: str) -> Column:
        out = F.col(col)
        for level in geo.LEVELS:
            out = F.when(F.col("level") == level, fill_placeholders(out, [("{" + level + "}", F.col("area"))])).otherwise(out)
        return fill_placeholders(out, [("{data_week}", week)])

    return joined.select("level", "area", fill("subject_template").alias("subject"),
                         strip_newlines(fill("body_template")).alias("body"))


def _ranked_artifacts(ctx: RunContext) -> DataFrame:
    return artifact_names(ctx).where(F.col("report") == "ranked").select(
        F.col("level").alias("_al"), F.col("name").alias("_an"), F.col("artifact_name").alias("attachment")
    )


def ranked_outbox(ctx: RunContext) -> DataFrame:
    """One message per ranked workbook that is written and has a recipient.

    Those of a sample all go to the testers.
    """
    spec = ctx.spec
    if spec.sample_only:
        recipients = geo.sample_areas(ctx.tables.zip_alignment, spec.unassigned).select(
            "*", _strings(spec.testers).alias("to"), _empty().alias("cc"))
    else:
        recipients = recipients_by_level(ctx).where(F.col("to").isNotNull()).drop("number")
    messages = recipients.join(render_messages(ctx), ["level", "area"], "inner")
    named = messages.join(
        dimension(_ranked_artifacts(ctx)),
        (messages["level"] == F.col("_al")) & (messages["area"] == F.col("_an")),
        "inner",
    )
    levels = [level for level in spec.ranked_message_levels if level in spec.workbook_levels]
    return named.where(F.col("level").isin(*levels)).select(
        F.lit(ctx.data_week).alias("data_week"), "level", "area", "subject", "body", "to", "cc", "attachment"
    )


def testing_banner(testers: tuple[str, ...]) -> str:
    """Banner prepended to redirected messages, naming the testers."""
    items = "".join(f"<li>{t}</li>" for t in testers)
    return f"<h3>This email is for testing and is only being sent to these recipients:<ul>{items}</ul></h3>"


def redirect_recipients(ctx: RunContext) -> DataFrame:
    """Test mode: every region, the first district of the first region and its first territory,
    all sent to the testers with a banner."""
    spec = ctx.spec
    ordinals = geo.area_ordinals(ctx.tables.zip_alignment, spec.unassigned)
    first_region = ordinals.where((F.col("level") == "region") & (F.col("ordinal") == 0)).select(
        F.col("name").alias("_region")
    )
    first_district = ordinals.where((F.col("level") == "district") & (F.col("ordinal") == 0)).join(
        dimension(first_region), F.col("parent") == F.col("_region"), "left_semi"
    ).select(F.col("name").alias("_district"))
    first_territory = ordinals.where((F.col("level") == "territory") & (F.col("ordinal") == 0)).join(
        dimension(first_district), F.col("parent") == F.col("_district"), "left_semi"
    )
    sample = (
        ordinals.where(F.col("level") == "region").select("level", F.col("name").alias("area"))
        .unionByName(first_district.select(F.lit("district").alias("level"), F.col("_district").alias("area")))
        .unionByName(first_territory.select("level", F.col("name").alias("area")))
        .distinct()
    )
    messages = sample.join(render_messages(ctx), ["level", "area"], "inner")
    named = messages.join(
        dimension(_ranked_artifacts(ctx)),
        (messages["level"] == F.col("_al")) & (messages["area"] == F.col("_an")),
        "inner",
    )
    return named.select(
        F.lit(ctx.data_week).alias("data_week"), "level", "area", "subject",
        F.concat(F.lit(testing_banner(spec.testers)), F.col("body")).alias("body"),
        _strings(spec.testers).alias("to"), _empty().alias("cc"), "attachment",
    )


def current_roster(ctx: RunContext) -> DataFrame:
    exports = ctx.tables.roster_exports
    return load_roster(exports, latest_roster_file(exports, ctx.spec.roster_pattern), ctx.spec.roster_header_line)


def recipients_by_geo_id(ctx: RunContext) -> DataFrame:
    """Recipient of each call-plan workbook: the first roster record with the area's id."""
    spec = ctx.spec
    areas = geo.call_plan_areas(geo.distinct_areas(ctx.tables.zip_alignment)).select(
        "level", F.col("name").alias("area"), "number"
    ).distinct()
    first = current_roster(ctx).where(F.col("geo_id").isNotNull()).groupBy("geo_id").agg(
        F.min_by("email", "line_no").alias("email")
    )
    joined = areas.join(dimension(first), areas["number"] == first["geo_id"], "left")
    cleaned = clean_email("email")
    plan = joined.select("level", "area", "number", F.when(cleaned.isNotNull(), F.array(cleaned)).alias("to"))
    national = ctx.spark.range(1).select(
        F.lit("national").alias("level"), F.lit(None).cast("string").alias("area"),
        F.lit(None).cast("string").alias("number"), _strings(spec.national_to).alias("to"),
    )
    return plan.unionByName(national)


def _with_call_plan_text(ctx: RunContext, messages: DataFrame) -> DataFrame:
    template = ctx.tables.mail_templates.where(F.col("level") == "call_plan").select(
        F.col("subject_template").alias("subject"), F.col("body_template").alias("body")
    )
    return messages.withColumn("_template", F.lit(1)).join(
        dimension(template.withColumn("_template", F.lit(1))), "_template", "inner"
    )


def call_plan_outbox(ctx: RunContext) -> DataFrame:
    """One message per call-plan workbook that has a recipient, national list included."""
    spec = ctx.spec
    recipients = recipients_by_geo_id(ctx).where(F.col("to").isNotNull())
    names = artifact_names(ctx).where(F.col("report") == "call_plan").select(
        F.col("level").alias("_al"), F.col("name").alias("_an"), F.col("artifact_name").alias("attachment")
    )
    named = recipients.join(
        dimension(names), (recipients["level"] == F.col("_al")) & recipients["area"].eqNullSafe(F.col("_an")), "inner"
    )
    levels = [level for level in spec.call_plan_message_levels if level in spec.call_plan_levels]
    return _with_call_plan_text(ctx, named).where(F.col("level").isin(*levels)).select(
        F.lit(ctx.data_week).alias("data_week"), "level", "area", "subject", "body", "to",
        _empty().alias("cc"), "attachment",
    )


def rehearsal_outbox(ctx: RunContext) -> DataFrame:
    """Test messages of both reports, addressed to testers only.

    The ranked ones are a sample with a banner.  Every call-plan workbook gets its normal message,
    whether or not the roster knows a recipient, sent to the first tester.
    """
    workbooks = artifact_names(ctx).where(F.col("report") == "call_plan").select(
        "level", F.col("name").alias("area"), F.col("artifact_name").alias("attachment")
    )
    plan = _with_call_plan_text(ctx, workbooks).select(
        F.lit(ctx.data_week).alias("data_week"), F.lit("call_plan").alias("report"), "level", "area", "subject", "body",
        _strings(ctx.spec.testers[:1]).alias("to"), _empty().alias("cc"), "attachment",
    )
    return redirect_recipients(ctx).withColumn("report", F.lit("ranked")).select(*plan.columns).unionByName(plan)
