"""No figure of an opted-out writer follows from published totals and visible rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fieldreports.jobs import ranked
from fieldreports.plans.disclosure import LEVELS, withheld_areas
from tests.conftest import folder

SCHEMA = "territory string, district string, region string, focal_trx double, pdrp_indicator string"


def check(rows, areas):
    """Solve for the masked figures: each published total is an equation."""
    masked = [r for r in rows if r[4] == "Y" and r[3] > 0]
    published = [(a.level, a.area) for a in areas if not a.withheld]
    places = [dict(zip(LEVELS, (*r[:3], "national"))) for r in masked]
    known = np.array([[float(p[level] == area) for p in places] for level, area in published]).reshape(len(published), len(masked))
    rank = np.linalg.matrix_rank(known) if known.size else 0
    for i in range(len(masked)):
        alone = np.eye(len(masked))[i]
        assert np.linalg.matrix_rank(np.vstack([known, alone])) == rank + 1, masked[i]


def test_planted_cases(spark):
    rows = [("t1", "d1", "r1", 5.0, "Y"), ("t1", "d1", "r1", 9.0, None), ("t2", "d1", "r1", 3.0, "Y"), ("t2", "d1", "r1", 4.0, "Y"),
            ("t3", "d2", "r1", 8.0, None), ("t4", "d2", "r1", 0.0, "Y"), ("t5", "d3", "r2", 2.0, "Y"), ("t5", "d3", "r2", 2.0, "Y"), ("t6", "d3", "r2", 1.0, "N")]
    areas = {(r.level, r.area): r for r in withheld_areas(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [k for k, r in areas.items() if r.exposed] == [("territory", "t1")]
    assert {k for k, r in areas.items() if r.withheld} == {("territory", "t1"), ("territory", "t2")}  # t2 covers for t1
    check(rows, areas.values())
    alone = withheld_areas(spark.createDataFrame(rows[:2] + rows[4:5], SCHEMA)).collect()
    assert {r.area for r in alone if r.withheld} == {"t1", "d1", "r1", "national"}
    assert withheld_areas(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_random_trees(spark, seed):
    chance = random.Random(seed)
    rows = []
    for t in range(24):
        d = t // 3
        rows += [(f"t{t}", f"d{d}", f"r{d // 3}", float(chance.randint(1, 9)), "Y") for _ in range(chance.choice([0, 0, 0, 1, 1, 2, 3][: 4 + seed % 4]))]
        rows.append((f"t{t}", f"d{d}", f"r{d // 3}", 5.0, None))
    areas = withheld_areas(spark.createDataFrame(rows, SCHEMA)).collect()
    check(rows, areas)
    assert len(areas) == 24 + 8 + 3 + 1


def test_protected_summary(spark):
    for name in ("sf0.001", "odd"):
        found = ranked.protected_summary(spark, folder(name)).collect()
        whole = {(r.level, r.area): r for r in ranked.area_summary(spark, folder(name)).collect()}
        assert len(found) == len(whole)
        for r in found:
            assert (r.focal_trx, r.market_trx) == ((None, None) if r.withheld else (whole[r.level, r.area].focal_trx, whole[r.level, r.area].market_trx))
            assert r.withheld or not r.exposed
        detail = ranked.active_writers(spark, folder(name)).join(ranked.split_privacy(spark, folder(name)).select("rel_id", "pdrp_indicator"), "rel_id", "left")
        check([tuple(r) for r in detail.select("territory", "district", "region", "focal_trx", "pdrp_indicator").collect()], found)
