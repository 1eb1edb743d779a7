"""Common table expressions shared by the DuckDB reference SQL of the jobs.

Each job's reference SQL states in plain SQL what the job returns, over views
named as the input tables; tests run it in DuckDB and compare.  The focal
brand, market basket and report months here are the default run's values.
"""

# Focal brand and its market basket (the marketed products of its group).
FOCAL = "'INHAVIA'"
MARKET = "('INHAVIA', 'QUIKORIN', 'RAPITRA', 'LUMASULIN', 'FASTIVA', 'PRANDOVA')"
# The twelve report months of the default run, oldest first.
MONTHS = ("202508", "202509", "202510", "202511", "202512", "202601",
          "202602", "202603", "202604", "202605", "202606", "202607")

DATA_WEEK = """dw AS (
  SELECT CAST(try_strptime(week_ending, '%Y%m%d') AS DATE) AS data_week,
         strftime(CAST(try_strptime(week_ending, '%Y%m%d') AS DATE), '%Y-%m-%d') AS data_week_label
  FROM week_calendar WHERE week_number = 52)"""

RESOLVED = DATA_WEEK + """,
resolved AS (
  SELECT f.record_id, f.rel_id, f.outlet_id, f.product, f.week_ending, f.trx, f.nrx, f.loaded_at,
         CAST(floor(date_diff('day', f.week_ending, dw.data_week) / 7.0) AS INTEGER) AS age,
         CAST(v.version_count AS INTEGER) AS version_count
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn FROM rx_weekly) f
  JOIN (SELECT record_id, count(DISTINCT loaded_at) AS version_count FROM rx_weekly GROUP BY record_id) v
    ON v.record_id = f.record_id
  CROSS JOIN dw
  WHERE f.rn = 1)"""

BASKET = RESOLVED + f""",
basket AS (
  SELECT record_id, rel_id, product, week_ending, age, CAST(trx AS DECIMAL(18, 3)) AS trx,
    CAST(nrx AS DECIMAL(18, 3)) AS nrx, product = {FOCAL} AS is_focal
  FROM resolved WHERE product IN {MARKET} AND age BETWEEN 0 AND 103)"""

_MONTH_SUMS = ",\n".join(
    f"    sum(CASE WHEN is_focal AND strftime(week_ending, '%Y%m') = '{m}' THEN coalesce(trx, 0) ELSE 0 END) "
    f"AS focal_{m}"
    for m in MONTHS
)


def trend_sql(c: str, p: str) -> str:
    """Trend label of recent sum ``c`` (13 weeks) against prior sum ``p`` (39 weeks), 3% band."""
    cd = f"CAST(round({c}, 3) AS DECIMAL(24, 3))"
    pd = f"CAST(round({p}, 3) AS DECIMAL(24, 3))"
    return (
        f"CASE WHEN {cd} <= 0 THEN 'Gone' WHEN {cd} * 300 >= {pd} * 103 THEN 'Growing' "
        f"WHEN {cd} * 300 <= {pd} * 97 THEN 'Declining' ELSE 'Flat' END"
    )


TOTALS = BASKET + f""",
totals AS (
  SELECT rel_id,
    sum(CASE WHEN is_focal THEN coalesce(trx, 0) ELSE 0 END) AS focal_trx,
    sum(coalesce(trx, 0)) AS market_trx,
    sum(CASE WHEN is_focal AND age = 0 THEN coalesce(trx, 0) ELSE 0 END) AS focal_trx_this_week,
{_MONTH_SUMS},
    sum(CASE WHEN is_focal AND age <= 12 THEN coalesce(trx, 0) ELSE 0 END) AS c_focal,
    sum(CASE WHEN is_focal AND age >= 13 THEN coalesce(trx, 0) ELSE 0 END) AS p_focal,
    sum(CASE WHEN age <= 12 THEN coalesce(trx, 0) ELSE 0 END) AS c_market,
    sum(CASE WHEN age >= 13 THEN coalesce(trx, 0) ELSE 0 END) AS p_market
  FROM basket WHERE age BETWEEN 0 AND 51 GROUP BY rel_id)"""

ALIGNED = """aligned AS (
  SELECT p.rel_id, CASE WHEN length(p.zip) >= 5 THEN substr(p.zip, 1, 5) END AS zip5,
    CASE WHEN z.zip IS NULL THEN '*Unassigned' ELSE z.region END AS region,
    z.reg_number,
    CASE WHEN z.zip IS NULL THEN '*Unassigned' ELSE z.district END AS district,
    z.dist_number,
    CASE WHEN z.zip IS NULL THEN '*Unassigned' ELSE z.territory END AS territory,
    z.terr_number
  FROM prescribers p
  LEFT JOIN zip_alignment z ON z.zip = CASE WHEN length(p.zip) >= 5 THEN substr(p.zip, 1, 5) END)"""

MONTH_COLUMNS = ", ".join(f"focal_{m}" for m in MONTHS)

DETAIL = TOTALS + ",\n" + ALIGNED + f""",
ranked_base AS (
  SELECT a.rel_id, a.region, a.district, a.territory, t.focal_trx FROM aligned a JOIN totals t USING (rel_id)),
ranks AS (
  SELECT rel_id,
    CAST(rank() OVER (PARTITION BY region ORDER BY focal_trx DESC) AS INTEGER) AS region_rank,
    CAST(rank() OVER (PARTITION BY district ORDER BY focal_trx DESC) AS INTEGER) AS district_rank,
    CAST(rank() OVER (PARTITION BY territory ORDER BY focal_trx DESC) AS INTEGER) AS terr_rank
  FROM ranked_base WHERE focal_trx > 0),
detail AS (
  SELECT a.rel_id, a.region, a.district, a.territory, r.region_rank, r.district_rank, r.terr_rank,
    p.pdrp_indicator, p.last_name, p.first_name, p.middle_initial, p.title, p.address1, p.address2, p.city,
    p.state, p.zip, p.specialty, p.tier,
    CASE WHEN t.market_trx = 0 THEN NULL ELSE t.focal_trx / t.market_trx END AS share,
    {trend_sql('t.c_focal', 't.p_focal')} AS trend,
    {trend_sql('t.c_market', 't.p_market')} AS trend_market,
    t.focal_trx_this_week, t.focal_trx, t.market_trx, {', '.join('t.focal_' + m for m in MONTHS)},
    p.npi, dw.data_week
  FROM aligned a JOIN totals t USING (rel_id) JOIN prescribers p USING (rel_id)
  LEFT JOIN ranks r USING (rel_id) CROSS JOIN dw)"""

CALLS = """call_counts AS (
  SELECT account_id, count(DISTINCT call_id) AS calls FROM call_log CROSS JOIN dw
  WHERE call_status = 'Submitted' AND CAST(call_date_time AS DATE) BETWEEN dw.data_week - INTERVAL 90 DAY AND dw.data_week
  GROUP BY account_id)"""

CALL_COUNTS = DATA_WEEK + ",\n" + CALLS

AREAS = """areas AS (
  SELECT DISTINCT 'region' AS level, region AS name, reg_number AS number, CAST(NULL AS VARCHAR) AS parent FROM zip_alignment
  UNION SELECT DISTINCT 'district', district, dist_number, region FROM zip_alignment
  UNION SELECT DISTINCT 'territory', territory, terr_number, district FROM zip_alignment),
ranked_areas AS (
  SELECT * FROM areas
  WHERE (level IN ('region', 'district') AND name <> '*Unassigned') OR (level = 'territory' AND parent <> '*Unassigned')),
plan_areas AS (
  SELECT * FROM areas WHERE level IN ('district', 'territory') AND name IS NOT NULL AND length(name) > 0)"""

NEW_WRITERS_BODY = """focal_weeks AS (
  SELECT rel_id, age, sum(coalesce(trx, 0)) AS w FROM basket WHERE is_focal GROUP BY rel_id, age),
new_ids AS (
  SELECT rel_id, sum(CASE WHEN age = 0 THEN w END) AS focal_trx_this_week
  FROM focal_weeks GROUP BY rel_id
  HAVING sum(CASE WHEN age = 0 THEN w END) >= 1 AND coalesce(max(CASE WHEN age >= 1 THEN w END), 0) <= 0),
new_writers AS (
  SELECT n.rel_id, a.region, a.district, a.territory, n.focal_trx_this_week
  FROM new_ids n JOIN aligned a USING (rel_id))"""

NEW_WRITERS = BASKET + ",\n" + ALIGNED + ",\n" + NEW_WRITERS_BODY

FAN_LEVELS = """
  SELECT 'territory' AS level, territory AS area, * FROM {src}
  UNION ALL SELECT 'district', district, * FROM {src}
  UNION ALL SELECT 'region', region, * FROM {src}"""


def fan(src: str) -> str:
    """Rows of ``src`` placed at territory, district and region, with level and area first."""
    return FAN_LEVELS.format(src=src)


REPORT_NAMES = """report_names AS (SELECT DISTINCT level, name AS area FROM ranked_areas)"""

ADDRESSES = """addresses AS (
  SELECT p.rel_id,
    CASE WHEN c.rel_id IS NOT NULL THEN c.address ELSE p.address1 END AS address1,
    CASE WHEN c.rel_id IS NOT NULL THEN NULL ELSE p.address2 END AS address2,
    CASE WHEN c.rel_id IS NOT NULL THEN c.city ELSE p.city END AS city,
    CASE WHEN c.rel_id IS NOT NULL THEN c.state ELSE p.state END AS state,
    CASE WHEN c.rel_id IS NOT NULL THEN c.zip ELSE p.zip END AS zip,
    CASE WHEN c.rel_id IS NOT NULL THEN 'call_plan' ELSE 'vendor' END AS address_source
  FROM prescribers p LEFT JOIN call_plan c ON c.rel_id = p.rel_id)"""

_MASKED = ["region_rank", "district_rank", "terr_rank", "focal_trx_this_week", "focal_trx", "market_trx",
           *[f"focal_{m}" for m in MONTHS]]


def sheet_rows(policy: str) -> str:
    """CTEs ending in ``sheet_rows``: every ranked main sheet's rows (needs DETAIL, CALLS, AREAS)."""
    masked = _MASKED + (["share", "trend", "trend_market"] if policy == "strict" else [])

    def col(c: str) -> str:
        return f"CASE WHEN privacy = 'restricted' THEN NULL ELSE {c} END AS {c}" if c in masked else c

    detail_cols = ["region_rank", "district_rank", "terr_rank", "calls", "pdrp_indicator", "last_name",
                   "first_name", "middle_initial", "title", "address1", "address2", "city", "state", "zip",
                   "specialty", "tier", "share", "trend", "trend_market", "focal_trx_this_week", "focal_trx",
                   "market_trx", *[f"focal_{m}" for m in MONTHS], "npi", "data_week"]
    strict = " AND (privacy = 'visible' OR terr_rank <= 10 OR focal_trx > 52)" if policy == "strict" else ""
    return REPORT_NAMES + """,
with_calls AS (SELECT d.*, c.calls FROM detail d LEFT JOIN call_counts c ON c.account_id = d.rel_id),
placed AS (
  SELECT f.* FROM (""" + fan("with_calls") + """) f
  JOIN report_names r ON r.level = f.level AND r.area = f.area),
classified AS (
  SELECT *, CASE WHEN pdrp_indicator IS NULL THEN 'visible' WHEN pdrp_indicator = 'Y' THEN 'restricted' END AS privacy
  FROM placed
  WHERE (level IN ('region', 'district') AND focal_trx > 0) OR (level = 'territory' AND terr_rank < 10000)),
kept AS (SELECT * FROM classified WHERE privacy IS NOT NULL""" + strict + """),
sheet_rows AS (
  SELECT level, area,
    CAST(row_number() OVER (PARTITION BY level, area ORDER BY privacy = 'restricted',
      CASE WHEN privacy = 'visible' THEN region_rank END NULLS FIRST,
      CASE WHEN privacy = 'restricted' THEN last_name END NULLS FIRST,
      CASE WHEN privacy = 'restricted' THEN first_name END NULLS FIRST, rel_id) + 1 AS INTEGER) AS row_no,
    rel_id, region, district, territory, """ + ", ".join(col(c) for c in detail_cols) + """
  FROM kept)"""


NTW_ROWS = REPORT_NAMES.replace("report_names", "ntw_report_names") + ",\n" + ADDRESSES + """,
ntw_placed AS (
  SELECT f.* FROM (""" + FAN_LEVELS.format(src="new_writers") + """) f
  JOIN ntw_report_names r ON r.level = f.level AND r.area = f.area),
ntw_rows AS (
  SELECT n.level, n.area,
    CAST(row_number() OVER (PARTITION BY n.level, n.area
      ORDER BY p.last_name NULLS FIRST, p.first_name NULLS FIRST, n.rel_id) + 1 AS INTEGER) AS row_no,
    n.region, n.district, n.territory, n.rel_id, p.pdrp_indicator, p.last_name, p.first_name, p.middle_initial,
    p.title, a.address1, a.address2, a.city, a.state, a.zip, a.address_source, p.specialty, p.npi,
    n.focal_trx_this_week
  FROM ntw_placed n JOIN prescribers p ON p.rel_id = n.rel_id JOIN addresses a ON a.rel_id = n.rel_id)"""

BUNDLE_SHEETS = """ordinals AS (
  SELECT level, name, parent,
         dense_rank() OVER (PARTITION BY level, parent ORDER BY name) - 1 AS ordinal
  FROM (SELECT DISTINCT level, name, parent FROM ranked_areas)),
bundle_areas AS (
  SELECT DISTINCT o.level, o.name,
    EXISTS (SELECT 1 FROM ntw_rows n WHERE n.level = o.level AND n.area = o.name) AS has_ntw
  FROM ordinals o),
sheets AS (
  SELECT level AS bundle_level, name AS bundle_area, 1 AS sheet_no, 'main' AS sheet_kind,
         level AS sheet_level, name AS sheet_area FROM bundle_areas
  UNION
  SELECT level, name, 2, 'new_writers', level, name FROM bundle_areas WHERE has_ntw
  UNION
  SELECT b.level, b.name, CAST(2 + CAST(b.has_ntw AS INTEGER) + c.ordinal AS INTEGER), 'main', c.level, c.name
  FROM bundle_areas b JOIN ordinals c
    ON c.parent = b.name AND c.level = CASE b.level WHEN 'region' THEN 'district' WHEN 'district' THEN 'territory' END),
all_rows AS (
  SELECT 'main' AS sheet_kind, level, area, row_no, rel_id FROM sheet_rows
  UNION ALL SELECT 'new_writers', level, area, row_no, rel_id FROM ntw_rows),
bundles AS (
  SELECT s.bundle_level, s.bundle_area, s.sheet_no, s.sheet_kind, s.sheet_level, s.sheet_area, r.row_no, r.rel_id
  FROM sheets s JOIN all_rows r ON r.sheet_kind = s.sheet_kind AND r.level = s.sheet_level AND r.area = s.sheet_area)"""

RANKED_CHAIN = DETAIL + ",\n" + CALLS + ",\n" + AREAS
