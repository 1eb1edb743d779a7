"""Run parameters shared by every report.

A frozen dataclass so a spec can be passed around and reused safely.  The
defaults describe the brand the weekly reports cover; every product name,
recipient and threshold is a parameter rather than a constant in the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportSpec:
    # Focal brand and the market basket it competes in (the marketed
    # products of its market group, the focal brand included).
    focal: str = "INHAVIA"
    market: tuple[str, ...] = (
        "INHAVIA",
        "QUIKORIN",
        "RAPITRA",
        "LUMASULIN",
        "FASTIVA",
        "PRANDOVA",
    )
    # Week spans, in weeks ending on the data week (age 0 is the data week).
    report_weeks: int = 52
    recent_weeks: int = 13
    lookback_weeks: int = 104
    # Trend band in percent: the recent average must beat the prior one by
    # this much to be Growing (or trail it by this much to be Declining).
    trend_band_pct: int = 3
    # Territory sheets list prescribers ranked below this limit.
    rank_limit: int = 10000
    # Strict privacy: restricted prescribers are listed only when in the top
    # N of their territory or above this many scripts a week on average.
    eligible_top: int = 10
    eligible_per_week: int = 1
    # Calls count in this many days ending on the data week.
    call_window_days: int = 91
    call_status: str = "Submitted"
    # Name used for ZIPs that belong to no territory.
    unassigned: str = "*Unassigned"
    # 'standard' masks ranks and TRx of restricted prescribers; 'strict'
    # also blanks share and trends, lists only eligible prescribers, blanks
    # call-plan TRx of restricted plan rows before sorting, and leaves
    # restricted prescribers off the new-writer and retired-product lists.
    policy: str = "standard"
    # Workbook naming and delivery.
    artifact_prefix: str = "Field"
    # Region bundles go to region_to with region_cc copies.  With
    # region_owner_from_roster the roster alignment's 'REGN' owner is used
    # instead when there is one, and region_to is the fallback.
    region_to: tuple[str, ...] = ("region-reports@example.com",)
    region_owner_from_roster: bool = False
    region_cc: tuple[str, ...] = ("sales-ops@example.com",)
    national_to: tuple[str, ...] = ("pcp-national@example.com", "sales-ops@example.com")
    testers: tuple[str, ...] = ("tester1@example.com", "tester2@example.com")
    # Roster exports: whole-name pattern and the zero-based header line.
    roster_pattern: str = r"Field Roster .*\.csv"
    roster_header_line: int = 11
    # Sheet rows start on this spreadsheet row (row 1 holds the headers).
    first_row: int = 2
    # Levels whose ranked workbooks are written.  A workbook is always whole: its
    # sheets of lower levels do not depend on this.
    workbook_levels: tuple[str, ...] = ("region", "district", "territory")
    # Test runs of the ranked report: workbooks of the first region, its first district and that
    # district's territories only, mailed to the testers; and sheets without rows.
    sample_only: bool = False
    header_only: bool = False
    # Area levels each report covers, and those that get a message.
    ranked_levels: tuple[str, ...] = ("region", "district", "territory")
    ranked_message_levels: tuple[str, ...] = ("region", "district", "territory")
    call_plan_levels: tuple[str, ...] = ("national", "district", "territory")
    call_plan_message_levels: tuple[str, ...] = ("national", "district", "territory")
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def prior_weeks(self) -> int:
        return self.report_weeks - self.recent_weeks

    @property
    def eligible_trx(self) -> float:
        """52-week focal TRx a restricted prescriber must exceed to be listed."""
        return float(self.eligible_per_week * self.report_weeks)

    def with_(self, **changes) -> "ReportSpec":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT_SPEC = ReportSpec()
