"""Exporting the ranked workbooks for spreadsheet readers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.functions.text import date_label, delimited, safe_name, text_guard
from fieldreports.jobs.ranked import BUNDLE_CHAIN, RankedOutputs
from fieldreports.jobs.sql_parts import MONTHS
from fieldreports.operators.joins import dimension
from fieldreports.operators.weeks import month_headers
from fieldreports.plans import delivery, ranked
from fieldreports.plans.context import RunContext, materialize
from fieldreports.session import output_root
from fieldreports.sources.sinks import week_path, write_text_files
from fieldreports.spec import DEFAULT_SPEC, ReportSpec

SHEET_KEYS = ("bundle_level", "bundle_area", "artifact_name", "sheet_no", "sheet_label")


def exported_columns(months: list[str]) -> list[str]:
    """Columns of every exported sheet: those of the ranked sheets without the internal id."""
    return [c for c in ranked.sheet_columns(months) if c not in ("level", "area", "row_no", "rel_id")]


def sheet_label(kind: str = "sheet_kind", level: str = "sheet_level", area: str = "sheet_area") -> Column:
    return (F.when(F.col(kind) == "new_writers", "New This Week").when(F.col(level) == "region", F.col(area))
            .when(F.col(level) == "district", F.concat(F.lit("District "), safe_name(area))).otherwise(safe_name(area)))


def workbook_rows(out: RankedOutputs, months: list[str]) -> DataFrame:
    """Rows of every sheet of every workbook, with ZIP, NPI and data week guarded against conversion to numbers."""
    main = F.col("sheet_kind") == "main"
    rows = out.written_rows().withColumns({
        "sheet_label": sheet_label(), "zip": text_guard("zip"), "npi": text_guard("npi"),
        "data_week": F.when(main, text_guard(date_label("data_week")))})
    return rows.select(*SHEET_KEYS, "row_no", *exported_columns(months))


def _file_name(workbook: str, sheet_no: int, label: str) -> str:
    """``<workbook>/<number> <label>.csv`` without characters that file systems give a meaning."""
    return "/".join(re.sub(r'[/\\:*?"<>|\x00-\x1f]', "-", part) for part in (workbook, f"{sheet_no:02d} {label}.csv"))


def write_workbooks(ctx: RunContext, out: RankedOutputs, rows: DataFrame, folder: str) -> None:
    """One delimited file for each sheet: column labels, then its rows.  A sheet without rows has its labels only."""
    names = delivery.artifact_names(ctx).where(F.col("report") == "ranked").select(
        F.col("level").alias("bundle_level"), F.col("name").alias("bundle_area"), "artifact_name")
    # Sheets are bounded by the areas of the alignment.
    sheets = out.sheets.join(dimension(names), ["bundle_level", "bundle_area"]).select(*SHEET_KEYS[:-1], sheet_label().alias("sheet_label"))
    numbered = [(n, *r) for n, r in enumerate(sheets.distinct().orderBy(*SHEET_KEYS).collect())]
    columns = exported_columns(ctx.months)
    month_labels = {f"focal_{r.month}": r.label for r in month_headers(ctx.spark, ctx.tables.report_months, ctx.spec.focal).collect()}
    files = ctx.spark.createDataFrame(
        [(n, level, area, sheet_no) for n, level, area, _, sheet_no, _ in numbered],
        "file int, bundle_level string, bundle_area string, sheet_no int")
    head = files.select("file", F.lit(ctx.spec.first_row - 1).alias("line_no"),
                        delimited([F.lit(month_labels.get(c, c)) for c in columns]).alias("line"))
    body = rows.join(dimension(files), ["bundle_level", "bundle_area", "sheet_no"]).select(
        "file", F.col("row_no").alias("line_no"), delimited(columns).alias("line"))
    write_text_files(head.union(body), {n: _file_name(book, no, label) for n, _, _, book, no, label in numbered}, folder)


def export_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the week's ranked workbooks as folders of delimited files; return their rows.

    Files of an earlier export of the week are replaced.
    """
    ctx = RunContext(spark, data_dir, spec)
    out = RankedOutputs(ctx, ranked.ranked_detail(ctx))
    rows = materialize(workbook_rows(out, ctx.months))
    write_workbooks(ctx, out, rows, week_path(output_root(spark, out_dir) + "/workbooks", ctx.data_week))
    return rows


_SHARED = ("region", "district", "territory", "pdrp_indicator", "last_name", "first_name", "middle_initial", "title", "address1",
           "address2", "city", "state", "specialty", "focal_trx_this_week")


def _exported(name: str, guarded: str) -> str:
    """SQL of an exported column: main sheets have all, new-writer sheets only some."""
    if name in _SHARED:
        return f"CASE WHEN b.sheet_kind = 'main' THEN m.{name} ELSE n.{name} END AS {name}"
    if name in ("zip", "npi"):
        return f"'''' || CASE WHEN b.sheet_kind = 'main' THEN m.{name} ELSE n.{name} END AS {name}"
    return f"{guarded} AS {name}"


EXPORT_WORKBOOKS_SQL = BUNDLE_CHAIN + """
SELECT b.bundle_level, b.bundle_area,
  CASE b.bundle_level
    WHEN 'region' THEN 'Field region ' || dw.data_week_label || ' ' || b.bundle_area
    WHEN 'district' THEN 'Field District ' || dw.data_week_label || ' ' || replace(b.bundle_area, '/', '-')
    ELSE 'Field Territory ' || dw.data_week_label || ' ' || replace(o.parent, '/', '-') || '-'
         || replace(b.bundle_area, '/', '-') END AS artifact_name,
  b.sheet_no,
  CASE WHEN b.sheet_kind = 'new_writers' THEN 'New This Week' WHEN b.sheet_level = 'region' THEN b.sheet_area
       WHEN b.sheet_level = 'district' THEN 'District ' || replace(b.sheet_area, '/', '-')
       ELSE replace(b.sheet_area, '/', '-') END AS sheet_label,
  b.row_no, """ + ", ".join(
    _exported(c, "'''' || strftime(m.data_week, '%Y-%m-%d')" if c == "data_week" else f"m.{c}") for c in exported_columns(list(MONTHS))) + """
FROM bundles b CROSS JOIN dw
JOIN (SELECT DISTINCT level, name, parent FROM ranked_areas) o ON o.level = b.bundle_level AND o.name = b.bundle_area
LEFT JOIN sheet_rows m ON b.sheet_kind = 'main' AND m.level = b.sheet_level AND m.area = b.sheet_area AND m.row_no = b.row_no
LEFT JOIN ntw_rows n ON b.sheet_kind = 'new_writers' AND n.level = b.sheet_level AND n.area = b.sheet_area AND n.row_no = b.row_no"""
