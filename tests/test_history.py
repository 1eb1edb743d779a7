"""Scorecards of past data weeks against SQL and against the current scorecard."""

from __future__ import annotations

from fieldreports.jobs import ranked
from tests.conftest import assert_same, canon_rows, duck, folder


def test_scorecard_history(spark):
    for name in ("sf0.001", "odd"):
        data = folder(name)
        history = ranked.scorecard_history(spark, data)
        assert_same(history, duck(data), ranked.SCORECARD_HISTORY_SQL)
        now = ranked.area_summary(spark, data)
        columns = ["level", "area", "writers", "focal_trx", "market_trx", "share"]
        latest = history.where("data_week = '2026-07-31'").join(now.select("level", "area"), ["level", "area"]).select(columns)
        assert canon_rows(latest.collect()) == canon_rows(now.select(columns).collect())
