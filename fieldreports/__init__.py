"""Weekly field-sales reporting on Spark.

From vendor prescription deliveries, a prescriber master, a ZIP alignment, a
call plan and a CRM call log, the package computes trailing totals, market
share, trends, ranks and new-writer lists; masks prescribers who opted out of
data sharing; and produces ordered report rows for every territory, district
and region, a call-plan report and outbox tables naming who receives each
workbook.  Every step is a DataFrame transformation that handles all areas in
one plan.
"""

from fieldreports.spec import ReportSpec, DEFAULT_SPEC

__all__ = ["ReportSpec", "DEFAULT_SPEC"]
