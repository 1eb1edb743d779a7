"""Declared schemas of the inputs, one StructType per table.

Ids, ZIPs and numbers are strings so leading zeros survive; prescription
counts are doubles because the vendor projects fractional values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _strings(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


RX_WEEKLY = _struct(
    ("record_id", LongType()),
    ("rel_id", StringType()),
    ("outlet_id", LongType()),
    ("product", StringType()),
    ("week_ending", DateType()),
    ("trx", DoubleType()),
    ("nrx", DoubleType()),
    ("loaded_at", TimestampType()),
)

PRESCRIBERS = _struct(
    *_strings(
        "rel_id", "npi", "last_name", "first_name", "middle_initial", "title",
        "address1", "address2", "city", "state", "zip", "specialty",
    ),
    ("tier", DoubleType()),
    ("pdrp_indicator", StringType()),
)

CALL_PLAN = _struct(
    *_strings(
        "rel_id", "terr_number", "terr", "dist_number", "district", "first_name",
        "middle_name", "last_name", "title", "spec_code", "spec_description",
        "address", "city", "state", "zip", "dea_number", "npi", "ama_number",
        "ama_check_digit", "pdrp_indicator",
    ),
    ("decile", DoubleType()),
    ("mkt_trx", DoubleType()),
    ("tier", DoubleType()),
    *_strings("location_phone", "location_fax", "crm_id"),
    ("long_decile", DoubleType()),
    ("rapid_decile", DoubleType()),
    ("oral_decile", DoubleType()),
    ("cgm_decile", DoubleType()),
)

CALL_LOG = _struct(
    *_strings("call_id", "call_name", "account_id", "call_status", "call_activity_type"),
    ("call_date_time", TimestampNTZType()),
    *_strings(
        "call_type", "territory", "rep_id", "rep_first_name", "rep_last_name",
        "attendee_first_name", "attendee_last_name", "address_line1", "address_line2",
        "city", "state", "zip_code", "location_id", "credentials", "specialty", "npi", "me",
    ),
    *_strings(*[f"detail_{i}" for i in range(1, 11)]),
    ("parent_call_id", StringType()),
    *_strings(*[f"custom_{i}" for i in range(1, 6)]),
)

CALL_CHANGES = _struct(
    ("change_id", LongType()),
    ("call_id", StringType()),
    ("changed_at", TimestampType()),
    ("deleted", BooleanType()),
    *_strings("account_id", "call_status", "call_activity_type"),
    ("call_date_time", TimestampNTZType()),
    *_strings("territory", "rep_id"),
)

ZIP_ALIGNMENT = _struct(
    *_strings("zip", "territory", "terr_number", "district", "dist_number", "region", "reg_number")
)

PRODUCTS = _struct(
    ("product", StringType()),
    ("market_group", StringType()),
    ("launched_on", DateType()),
    ("discontinued_on", DateType()),
)

WEEK_CALENDAR = _struct(("week_number", DoubleType()), ("week_ending", StringType()))

REPORT_MONTHS = _struct(("month", StringType()))

ROSTER_ALIGNMENT = _struct(
    *_strings("level", "level1_code", "level2_code", "level3_code", "first_name", "last_name", "email")
)

ROSTER_EXPORTS = _struct(
    ("file_name", StringType()),
    ("created_at", TimestampType()),
    ("modified_at", TimestampType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

MAIL_TEMPLATES = _struct(*_strings("level", "subject_template", "body_template"))

TERRITORY_GOALS = _struct(("terr_number", StringType()), ("week_ending", DateType()), ("focal_trx_goal", DoubleType()))

SCHEMAS: dict[str, StructType] = {
    "rx_weekly": RX_WEEKLY,
    "prescribers": PRESCRIBERS,
    "call_plan": CALL_PLAN,
    "call_log": CALL_LOG,
    "call_changes": CALL_CHANGES,
    "zip_alignment": ZIP_ALIGNMENT,
    "products": PRODUCTS,
    "week_calendar": WEEK_CALENDAR,
    "report_months": REPORT_MONTHS,
    "roster_alignment": ROSTER_ALIGNMENT,
    "roster_exports": ROSTER_EXPORTS,
    "mail_templates": MAIL_TEMPLATES,
    "territory_goals": TERRITORY_GOALS,
}
