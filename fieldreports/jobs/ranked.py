"""Jobs of the weekly ranked report: detail, selections, privacy, sheets, bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.jobs.sql_parts import (
    ADDRESSES, ALIGNED, AREAS, BASKET, BUNDLE_SHEETS, CALLS, DETAIL, MONTH_COLUMNS, MONTHS, NEW_WRITERS_BODY,
    NTW_ROWS, RANKED_CHAIN, REPORT_NAMES, RESOLVED, TOTALS, fan, sheet_rows,
)
from fieldreports.operators import calls as calls_ops
from fieldreports.operators import geography as geo
from fieldreports.operators import privacy
from fieldreports.operators.addresses import resolve_address as resolve_address_op
from fieldreports.operators.joins import dimension
from fieldreports.plans import delivery, disclosure, history, movement, persons, quality, ranked, summary
from fieldreports.plans.context import RunContext, materialize
from fieldreports.session import output_root
from fieldreports.sources.sinks import read_week, write_week
from fieldreports.spec import DEFAULT_SPEC, ReportSpec

SELECTION_COLUMNS = ("rel_id", "region", "district", "territory", "focal_trx")


def persist_detail(ctx: RunContext, out_dir: str | None = None) -> DataFrame:
    """Write the week's ranked_detail once and return its rows for every report of the week.

    The rows are the run's own copy, so another run may replace the written week meanwhile.
    """
    detail = materialize(ranked.ranked_detail(ctx))
    write_week(detail, output_root(ctx.spark, out_dir) + "/ranked_detail", ctx.data_week)
    return detail


def ranked_detail(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-prescriber metrics of the data week, persisted once for all reports."""
    return persist_detail(RunContext(spark, data_dir, spec), out_dir)


def _detail(spark: SparkSession, data_dir: str, spec: ReportSpec) -> tuple[RunContext, DataFrame]:
    ctx = RunContext(spark, data_dir, spec)
    return ctx, ranked.ranked_detail(ctx)


def filter_area(spark: SparkSession, data_dir: str, level: str = "region", name: str = "Northeast",
                spec: ReportSpec = DEFAULT_SPEC, collation: str | None = None) -> DataFrame:
    """Rows of one area by exact name at a level; 'national' keeps every row.

    Names match exactly unless ``collation`` names a Spark collation, such as
    'UTF8_LCASE_RTRIM' to ignore case and trailing blanks.
    """
    _, detail = _detail(spark, data_dir, spec)
    if level != "national":
        if level not in geo.LEVELS:
            raise ValueError(f"unknown level {level!r}")
        column = F.col(level) if collation is None else F.collate(F.col(level), collation)
        detail = detail.where(column == F.lit(name))
    return detail.select(*SELECTION_COLUMNS)


def active_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    _, detail = _detail(spark, data_dir, spec)
    return detail.where(F.col("focal_trx") > 0).select(*SELECTION_COLUMNS)


def ranked_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    _, detail = _detail(spark, data_dir, spec)
    return detail.where(F.col("terr_rank") < F.lit(spec.rank_limit)).select(
        "rel_id", "territory", "terr_rank", "focal_trx"
    )


def split_privacy(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    _, detail = _detail(spark, data_dir, spec)
    return privacy.split_privacy(detail).select("rel_id", "pdrp_indicator", "privacy")


def mask_restricted(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx, detail = _detail(spark, data_dir, spec)
    masked = privacy.mask_restricted(privacy.split_privacy(detail), ctx.months, "standard")
    return masked.select(
        "rel_id", "privacy", "region_rank", "district_rank", "terr_rank", "share", "trend", "trend_market",
        "focal_trx_this_week", "focal_trx", "market_trx", *[f"focal_{m}" for m in ctx.months],
    )


def restricted_eligible(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    _, detail = _detail(spark, data_dir, spec)
    return privacy.restricted_eligible(detail, spec).select("rel_id", "territory")


def attach_calls(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx, detail = _detail(spark, data_dir, spec)
    counts = calls_ops.call_counts(ctx.tables.call_log, ctx.data_week, spec)
    return calls_ops.attach_calls(detail.select("rel_id"), counts).select("rel_id", "calls")


def ranked_sheets(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Main-sheet rows of every region, district and territory under the standard policy."""
    ctx, detail = _detail(spark, data_dir, spec)
    return ranked.ranked_sheets(ctx, detail, "standard")


def ranked_sheets_strict(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Main-sheet rows under the strict policy: only eligible restricted rows, share and trends blanked."""
    ctx, detail = _detail(spark, data_dir, spec)
    return ranked.ranked_sheets(ctx, detail, "strict")


def fan_out(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx, detail = _detail(spark, data_dir, spec)
    return geo.fan_out(detail.select("rel_id", *geo.LEVELS), ranked.report_areas(ctx)).select("rel_id", "level", "area")


def resolve_address(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RunContext(spark, data_dir).tables
    return resolve_address_op(t.prescribers, t.call_plan)


def new_writers_by_area(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return ranked.new_writers_by_area(RunContext(spark, data_dir, spec))


def new_writer_sheets(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return ranked.new_writer_sheets(RunContext(spark, data_dir, spec))


def sunset_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return ranked.sunset_writers(RunContext(spark, data_dir, spec))


class RankedOutputs:
    """Sheet rows, sheet list, bundles and manifest of one week, each computed once."""

    def __init__(self, ctx: RunContext, detail: DataFrame):
        # Sheet rows feed the written rows (range sampling and write), the
        # manifest and the sheet list; checkpointing them once is cheaper than
        # recomputing their numbering for each use.
        self.ctx = ctx
        with_rows = F.lit(not ctx.spec.header_only)
        self.main = materialize(ranked.ranked_sheets(ctx, detail).where(with_rows))
        self.ntw = materialize(ranked.new_writer_sheets(ctx).where(with_rows))
        sheets = ranked.bundle_sheets(ctx, self.ntw.select("level", "area"))
        if ctx.spec.sample_only:
            sample = geo.sample_areas(ctx.tables.zip_alignment, ctx.spec.unassigned)
            for kind in ("bundle", "sheet"):
                names = dimension(sample.toDF(f"{kind}_level", f"{kind}_area"))
                sheets = sheets.join(names, names.columns, "left_semi").select(*sheets.columns)
        self.sheets = materialize(sheets)

    def bundles(self) -> DataFrame:
        return ranked.report_bundles(self.sheets, self.main, self.ntw)

    def manifest(self) -> DataFrame:
        return ranked.sheet_manifest(self.sheets, self.main, self.ntw)

    def written_rows(self) -> DataFrame:
        """Bundle rows with every column of their sheet row, the artifact name and the week."""
        rows = self.main.withColumn("sheet_kind", F.lit("main")).unionByName(
            self.ntw.withColumn("sheet_kind", F.lit("new_writers")), allowMissingColumns=True
        )
        sheets = self.sheets
        joined = rows.join(
            dimension(sheets),
            (rows["sheet_kind"] == sheets["sheet_kind"]) & (rows["level"] == sheets["sheet_level"])
            & (rows["area"] == sheets["sheet_area"]),
            "inner",
        ).drop(rows["sheet_kind"])
        names = delivery.artifact_names(self.ctx).where(F.col("report") == "ranked").select(
            F.col("level").alias("_nl"), F.col("name").alias("_nn"), "artifact_name"
        )
        named = joined.join(
            dimension(names), (F.col("bundle_level") == F.col("_nl")) & (F.col("bundle_area") == F.col("_nn")), "inner"
        ).drop("_nl", "_nn")
        return named.withColumn("data_week", F.lit(self.ctx.data_week))


RANKED_REPORT_COLUMNS = (
    "data_week", "bundle_level", "bundle_area", "artifact_name", "sheet_no", "sheet_kind", "sheet_area", "row_no",
    "rel_id",
)


def write_ranked_report(ctx: RunContext, detail: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the week's bundles, manifest and outbox; return the rows of each, which don't depend on the written files."""
    out = RankedOutputs(ctx, detail)
    written = F.col("bundle_level").isin(*ctx.spec.workbook_levels)
    rows = out.written_rows().where(written)
    manifest, messages = materialize(out.manifest().where(written)), materialize(delivery.ranked_outbox(ctx))
    write_week(rows, root + "/ranked_report", ctx.data_week, ("bundle_level", "bundle_area"), ("sheet_no", "row_no"))
    write_week(manifest, root + "/sheet_manifest", ctx.data_week)
    write_week(messages, root + "/ranked_outbox", ctx.data_week)
    return rows, manifest, messages


def ranked_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The weekly ranked report job: every bundle written per data week and bundle."""
    ctx = RunContext(spark, data_dir, spec)
    root = output_root(spark, out_dir)
    written, _, _ = write_ranked_report(ctx, persist_detail(ctx, out_dir), root)
    return written.select(*RANKED_REPORT_COLUMNS)


def report_bundles(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx, detail = _detail(spark, data_dir, spec)
    return RankedOutputs(ctx, detail).bundles()


def sheet_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every sheet of every bundle with its row count, written beside the report rows."""
    ctx, detail = _detail(spark, data_dir, spec)
    manifest = RankedOutputs(ctx, detail).manifest()
    root = output_root(spark, out_dir) + "/sheet_manifest"
    write_week(manifest, root, ctx.data_week)
    return read_week(spark, root, ctx.data_week, manifest.schema).drop("data_week")


def area_summary(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx, detail = _detail(spark, data_dir, spec)
    return summary.area_summary(detail, ranked.new_writer_geography(ctx))


def scorecard_history(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area scorecard of each of the last 52 data weeks."""
    return history.scorecard_history(RunContext(spark, data_dir, spec))


def protected_summary(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area scorecard without totals from which an opted-out prescriber's figure would follow."""
    ctx, detail = _detail(spark, data_dir, spec)
    detail = materialize(detail.select("rel_id", *geo.LEVELS, "pdrp_indicator", "focal_trx", "market_trx"))
    return disclosure.protected_summary(summary.area_summary(detail, ranked.new_writer_geography(ctx)), disclosure.withheld_areas(detail))


def person_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Writers ranked as persons over all their practices."""
    return persons.person_writers(RunContext(spark, data_dir, spec))


def weekly_area_series(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return summary.weekly_area_series(RunContext(spark, data_dir, spec))


def unplanned_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    ctx, detail = _detail(spark, data_dir, spec)
    return quality.unplanned_writers(ctx, detail)


def rank_movement(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Territory rank now against the week before, for every writer ranked in either week."""
    return movement.rank_movement(RunContext(spark, data_dir, spec))


def lapsed_writers(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Visible focal writers of the prior 13 weeks with nothing in the last 13."""
    return movement.lapsed_writers(RunContext(spark, data_dir, spec))


def writer_sources(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """New writers of the week with whether they were called, planned or neither."""
    return movement.writer_sources(RunContext(spark, data_dir, spec))


# Reference SQL (DuckDB) stating what each job returns.

_DETAIL_COLUMNS = (
    "rel_id, region, district, territory, region_rank, district_rank, terr_rank, pdrp_indicator, last_name, "
    "first_name, middle_initial, title, address1, address2, city, state, zip, specialty, tier, share, trend, "
    "trend_market, focal_trx_this_week, focal_trx, market_trx, " + MONTH_COLUMNS + ", npi, data_week"
)

RANKED_DETAIL_SQL = "WITH " + DETAIL + f"""
SELECT {_DETAIL_COLUMNS} FROM detail"""

FILTER_AREA_SQL = "WITH " + DETAIL + """
SELECT rel_id, region, district, territory, focal_trx FROM detail WHERE region = 'Northeast'"""

ACTIVE_WRITERS_SQL = "WITH " + DETAIL + """
SELECT rel_id, region, district, territory, focal_trx FROM detail WHERE focal_trx > 0"""

RANKED_WRITERS_SQL = "WITH " + DETAIL + """
SELECT rel_id, territory, terr_rank, focal_trx FROM detail WHERE terr_rank < 10000"""

_PRIVACY = "CASE WHEN pdrp_indicator IS NULL THEN 'visible' WHEN pdrp_indicator = 'Y' THEN 'restricted' END"

SPLIT_PRIVACY_SQL = "WITH " + DETAIL + f"""
SELECT rel_id, pdrp_indicator, {_PRIVACY} AS privacy FROM detail WHERE {_PRIVACY} IS NOT NULL"""


def _masked(c: str) -> str:
    return f"CASE WHEN privacy = 'restricted' THEN NULL ELSE {c} END AS {c}"


MASK_RESTRICTED_SQL = "WITH " + DETAIL + f""",
classified AS (SELECT *, {_PRIVACY} AS privacy FROM detail)
SELECT rel_id, privacy, {_masked('region_rank')}, {_masked('district_rank')}, {_masked('terr_rank')},
  share, trend, trend_market, {_masked('focal_trx_this_week')}, {_masked('focal_trx')}, {_masked('market_trx')},
  {", ".join(_masked('focal_' + m) for m in MONTHS)}
FROM classified WHERE privacy IS NOT NULL"""

RESTRICTED_ELIGIBLE_SQL = "WITH " + DETAIL + """
SELECT rel_id, territory FROM detail WHERE pdrp_indicator = 'Y' AND (terr_rank <= 10 OR focal_trx > 52)"""

ATTACH_CALLS_SQL = "WITH " + DETAIL + ",\n" + CALLS + """
SELECT d.rel_id, c.calls FROM detail d LEFT JOIN call_counts c ON c.account_id = d.rel_id"""

_SHEET_COLUMNS = (
    "level, area, row_no, rel_id, region, district, territory, region_rank, district_rank, terr_rank, calls, "
    "pdrp_indicator, last_name, first_name, middle_initial, title, address1, address2, city, state, zip, specialty, "
    "tier, share, trend, trend_market, focal_trx_this_week, focal_trx, market_trx, " + MONTH_COLUMNS + ", npi, data_week"
)

RANKED_SHEETS_SQL = "WITH " + RANKED_CHAIN + ",\n" + sheet_rows("standard") + f"""
SELECT {_SHEET_COLUMNS} FROM sheet_rows"""

RANKED_SHEETS_STRICT_SQL = "WITH " + RANKED_CHAIN + ",\n" + sheet_rows("strict") + f"""
SELECT {_SHEET_COLUMNS} FROM sheet_rows"""

FAN_OUT_SQL = "WITH " + DETAIL + ",\n" + AREAS + ",\n" + REPORT_NAMES + """,
slim AS (SELECT rel_id, region, district, territory FROM detail)
SELECT f.rel_id, f.level, f.area FROM (""" + fan("slim") + """) f
JOIN report_names r ON r.level = f.level AND r.area = f.area"""

RESOLVE_ADDRESS_SQL = "WITH " + ADDRESSES + """
SELECT rel_id, address1, address2, city, state, zip, address_source FROM addresses"""

_NTW_CHAIN = BASKET + ",\n" + ALIGNED + ",\n" + NEW_WRITERS_BODY + ",\n" + AREAS + ",\n" + NTW_ROWS

NEW_WRITERS_BY_AREA_SQL = "WITH " + _NTW_CHAIN + """
SELECT level, area, rel_id, focal_trx_this_week FROM ntw_placed"""

NEW_WRITER_SHEETS_SQL = "WITH " + _NTW_CHAIN + """
SELECT level, area, row_no, region, district, territory, rel_id, pdrp_indicator, last_name, first_name,
  middle_initial, title, address1, address2, city, state, zip, address_source, specialty, npi, focal_trx_this_week
FROM ntw_rows"""

SUNSET_WRITERS_SQL = "WITH " + RESOLVED + ",\n" + ALIGNED + ",\n" + AREAS + ",\n" + REPORT_NAMES + """,
retired AS (
  SELECT r.rel_id, sum(coalesce(r.trx, 0)) AS retired_trx_this_week
  FROM resolved r JOIN products p ON p.product = r.product CROSS JOIN dw
  WHERE p.discontinued_on <= dw.data_week AND r.age = 0
  GROUP BY r.rel_id HAVING sum(coalesce(r.trx, 0)) > 0),
located AS (SELECT a.rel_id, a.region, a.district, a.territory, t.retired_trx_this_week
            FROM retired t JOIN aligned a USING (rel_id))
SELECT f.level, f.area, f.rel_id, f.retired_trx_this_week FROM (""" + fan("located") + """) f
JOIN report_names r ON r.level = f.level AND r.area = f.area"""

BUNDLE_CHAIN = (
    "WITH " + RANKED_CHAIN + ",\n" + sheet_rows("standard") + ",\n" + NEW_WRITERS_BODY + ",\n" + NTW_ROWS
    + ",\n" + BUNDLE_SHEETS
)

REPORT_BUNDLES_SQL = BUNDLE_CHAIN + """
SELECT bundle_level, bundle_area, sheet_no, sheet_kind, sheet_level, sheet_area, row_no, rel_id FROM bundles"""

SHEET_MANIFEST_SQL = BUNDLE_CHAIN + """
SELECT s.bundle_level, s.bundle_area, s.sheet_no, s.sheet_kind, s.sheet_level, s.sheet_area,
  (SELECT count(*) FROM all_rows r WHERE r.sheet_kind = s.sheet_kind AND r.level = s.sheet_level
     AND r.area = s.sheet_area) AS rows
FROM sheets s"""

RANKED_REPORT_SQL = BUNDLE_CHAIN + """
SELECT dw.data_week, b.bundle_level, b.bundle_area,
  CASE b.bundle_level
    WHEN 'region' THEN 'Field region ' || dw.data_week_label || ' ' || b.bundle_area
    WHEN 'district' THEN 'Field District ' || dw.data_week_label || ' ' || replace(b.bundle_area, '/', '-')
    ELSE 'Field Territory ' || dw.data_week_label || ' ' || replace(o.parent, '/', '-') || '-'
         || replace(b.bundle_area, '/', '-') END AS artifact_name,
  b.sheet_no, b.sheet_kind, b.sheet_area, b.row_no, b.rel_id
FROM bundles b CROSS JOIN dw
JOIN (SELECT DISTINCT level, name, parent FROM ranked_areas) o ON o.level = b.bundle_level AND o.name = b.bundle_area"""

AREA_SUMMARY_SQL = "WITH " + DETAIL + ",\n" + NEW_WRITERS_BODY + """,
flagged AS (
  SELECT d.*, n.rel_id IS NOT NULL AS is_new FROM detail d LEFT JOIN new_writers n USING (rel_id)),
placed AS (""" + fan("flagged") + """
  UNION ALL SELECT 'national', 'national', * FROM flagged)
SELECT level, area, count(*) AS prescribers, count(*) FILTER (WHERE focal_trx > 0) AS writers,
  count(*) FILTER (WHERE pdrp_indicator = 'Y') AS restricted, sum(focal_trx) AS focal_trx,
  sum(market_trx) AS market_trx,
  CASE WHEN sum(market_trx) = 0 THEN NULL ELSE sum(focal_trx) / sum(market_trx) END AS share,
  count(*) FILTER (WHERE is_new) AS new_writers
FROM placed GROUP BY level, area"""

PERSON_WRITERS_SQL = "WITH " + TOTALS + ",\n" + ALIGNED + """,
practices AS (
  SELECT p.rel_id, p.npi, p.pdrp_indicator, a.territory, t.focal_trx, t.market_trx,
    CASE WHEN coalesce(p.npi, '') = '' THEN 'r' || p.rel_id ELSE 'n' || p.npi END AS person
  FROM prescribers p JOIN aligned a USING (rel_id) LEFT JOIN totals t USING (rel_id)),
persons AS (
  SELECT min(rel_id) AS rel_id, min(npi) AS npi, count(*) AS practices, count(DISTINCT territory) AS territories,
    count(*) FILTER (WHERE pdrp_indicator = 'Y') AS opted, sum(focal_trx) AS focal, sum(market_trx) AS market
  FROM practices GROUP BY person HAVING count(market_trx) > 0)
SELECT rel_id, npi, practices, territories, opted > 0 AS opted_out, opted BETWEEN 1 AND practices - 1 AS mixed_flags,
  CASE WHEN opted = 0 THEN focal END AS focal_trx, CASE WHEN opted = 0 THEN market END AS market_trx,
  CASE WHEN opted = 0 AND focal > 0 THEN 1 + (SELECT count(*) FROM persons o WHERE o.focal > p.focal) END AS national_rank
FROM persons p"""

SCORECARD_HISTORY_SQL = "WITH " + BASKET + ",\n" + ALIGNED + """,
located AS (SELECT b.rel_id, b.age, b.trx, b.is_focal, a.region, a.district, a.territory FROM basket b JOIN aligned a USING (rel_id) WHERE b.age <= 102),
placed AS (""" + fan("located") + """
  UNION ALL SELECT 'national', 'national', * FROM located),
grid AS (SELECT level, area, a FROM (SELECT DISTINCT level, area FROM placed UNION SELECT 'national', 'national'), range(0, 52) t(a)),
per_writer AS (
  SELECT g.level, g.area, g.a, p.rel_id, sum(CASE WHEN p.is_focal THEN coalesce(p.trx, 0) ELSE 0 END) AS focal, sum(coalesce(p.trx, 0)) AS market
  FROM grid g LEFT JOIN placed p ON p.level = g.level AND p.area = g.area AND p.age BETWEEN g.a AND g.a + 51
  GROUP BY ALL)
SELECT level, area, CAST(dw.data_week - INTERVAL (7 * a) DAY AS DATE) AS data_week, count(*) FILTER (WHERE focal > 0) AS writers,
  coalesce(sum(focal), 0) AS focal_trx, coalesce(sum(market), 0) AS market_trx,
  CASE WHEN coalesce(sum(market), 0) <> 0 THEN sum(focal) / sum(market) END AS share
FROM per_writer CROSS JOIN dw GROUP BY level, area, a, dw.data_week"""

WEEKLY_AREA_SERIES_SQL = "WITH " + BASKET + ",\n" + ALIGNED + """,
placed AS (SELECT b.*, a.territory FROM basket b JOIN aligned a USING (rel_id)),
per_writer AS (
  SELECT territory, age, rel_id, sum(CASE WHEN is_focal THEN coalesce(trx, 0) ELSE 0 END) AS focal,
         sum(coalesce(trx, 0)) AS market
  FROM placed GROUP BY territory, age, rel_id),
weekly AS (
  SELECT territory, age, sum(focal) AS focal_trx, sum(market) AS market_trx,
         count(*) FILTER (WHERE focal > 0) AS writers
  FROM per_writer GROUP BY territory, age),
grid AS (SELECT DISTINCT territory, CAST(a AS INTEGER) AS age FROM weekly, range(0, 104) t(a))
SELECT g.territory, g.age, CAST(dw.data_week - INTERVAL (7 * g.age) DAY AS DATE) AS week_ending,
  coalesce(w.focal_trx, 0) AS focal_trx, coalesce(w.market_trx, 0) AS market_trx, coalesce(w.writers, 0) AS writers
FROM grid g CROSS JOIN dw LEFT JOIN weekly w ON w.territory = g.territory AND w.age = g.age"""

UNPLANNED_WRITERS_SQL = "WITH " + DETAIL + ",\n" + CALLS + """
SELECT d.rel_id, d.territory, d.terr_rank, d.focal_trx, d.market_trx, c.calls
FROM detail d LEFT JOIN call_counts c ON c.account_id = d.rel_id
WHERE d.focal_trx > 0 AND d.pdrp_indicator IS NULL
  AND d.rel_id NOT IN (SELECT rel_id FROM call_plan WHERE rel_id IS NOT NULL)"""


def _prior_totals(lo: int, hi: int, name: str) -> str:
    return f"""{name} AS (
  SELECT rel_id, sum(CASE WHEN is_focal THEN coalesce(trx, 0) ELSE 0 END) AS focal_trx
  FROM basket WHERE age BETWEEN {lo} AND {hi} GROUP BY rel_id)"""


RANK_MOVEMENT_SQL = "WITH " + BASKET + ",\n" + ALIGNED + ",\n" + _prior_totals(0, 51, "now_totals") + ",\n" + \
    _prior_totals(1, 52, "prior_totals") + """,
now_base AS (SELECT a.rel_id, a.territory, t.focal_trx FROM aligned a JOIN now_totals t USING (rel_id) WHERE t.focal_trx > 0),
prior_base AS (SELECT a.rel_id, a.territory, t.focal_trx FROM aligned a JOIN prior_totals t USING (rel_id) WHERE t.focal_trx > 0),
now_ranks AS (SELECT rel_id, CAST(rank() OVER (PARTITION BY territory ORDER BY focal_trx DESC) AS INTEGER) AS terr_rank FROM now_base),
prior_ranks AS (SELECT rel_id, CAST(rank() OVER (PARTITION BY territory ORDER BY focal_trx DESC) AS INTEGER) AS prior_terr_rank FROM prior_base),
both_weeks AS (SELECT coalesce(n.rel_id, p.rel_id) AS rel_id, n.terr_rank, p.prior_terr_rank
               FROM now_ranks n FULL JOIN prior_ranks p ON n.rel_id = p.rel_id)
SELECT b.rel_id, a.territory, b.terr_rank, b.prior_terr_rank, b.prior_terr_rank - b.terr_rank AS rank_change
FROM both_weeks b JOIN aligned a USING (rel_id) JOIN prescribers x ON x.rel_id = b.rel_id
WHERE x.pdrp_indicator IS NULL"""

LAPSED_WRITERS_SQL = "WITH " + BASKET + ",\n" + ALIGNED + """,
weekly AS (
  SELECT rel_id, week_ending, min(age) AS age, sum(coalesce(trx, 0)) AS w FROM basket WHERE is_focal
  GROUP BY rel_id, week_ending),
per AS (
  SELECT rel_id, coalesce(sum(CASE WHEN age BETWEEN 0 AND 12 THEN w END), 0) AS recent_trx,
    coalesce(sum(CASE WHEN age BETWEEN 13 AND 25 THEN w END), 0) AS prior_trx,
    max(CASE WHEN age BETWEEN 13 AND 25 AND w > 0 THEN week_ending END) AS last_week
  FROM weekly GROUP BY rel_id)
SELECT p.rel_id, a.territory, p.prior_trx, p.recent_trx, strftime(p.last_week, '%Y-%m-%d') AS last_active_week,
  p.rel_id IN (SELECT rel_id FROM call_plan WHERE rel_id IS NOT NULL) AS planned
FROM per p JOIN aligned a USING (rel_id) JOIN prescribers x ON x.rel_id = p.rel_id
WHERE p.prior_trx > 0 AND p.recent_trx <= 0 AND x.pdrp_indicator IS NULL"""

WRITER_SOURCES_SQL = "WITH " + BASKET + ",\n" + ALIGNED + ",\n" + NEW_WRITERS_BODY + ",\n" + CALLS + """
SELECT n.rel_id, n.territory, n.focal_trx_this_week,
  n.rel_id IN (SELECT rel_id FROM call_plan WHERE rel_id IS NOT NULL) AS planned, c.calls,
  CASE WHEN c.calls IS NOT NULL THEN 'called'
       WHEN n.rel_id IN (SELECT rel_id FROM call_plan WHERE rel_id IS NOT NULL) THEN 'planned'
       ELSE 'unreached' END AS source
FROM new_writers n LEFT JOIN call_counts c ON c.account_id = n.rel_id"""
