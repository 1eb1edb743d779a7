"""Operators against brute-force Python on random inputs, odd values included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fieldreports.jobs import ranked as ranked_jobs
from fieldreports.operators import metrics
from fieldreports.spec import DEFAULT_SPEC
from tests.conftest import folder


def _trend(c: float, p: float) -> str:
    cd = Decimal(repr(c)).quantize(Decimal("0.001"), ROUND_HALF_UP)
    pd = Decimal(repr(p)).quantize(Decimal("0.001"), ROUND_HALF_UP)
    if cd <= 0:
        return "Gone"
    if cd * 300 >= pd * 103:
        return "Growing"
    if cd * 300 <= pd * 97:
        return "Declining"
    return "Flat"


def test_trend_matches_decimal_brute_force(spark):
    rnd = random.Random(11)
    pairs = []
    for _ in range(400):
        p = round(rnd.uniform(-5, 400), rnd.choice([0, 1, 2, 3]))
        c = round(p * rnd.choice([103, 97, 100, 102.99, 97.01]) / 300 + rnd.choice([0, 0.001, -0.001]), 3)
        pairs.append((c, p))
    pairs += [(0.0, 0.0), (0.0004, 0.0), (0.0005, 0.0), (-0.5, -3.0)]
    df = spark.createDataFrame(pairs, "c double, p double")
    got = [r.t for r in df.select(metrics.trend_label(F.col("c"), F.col("p"), DEFAULT_SPEC).alias("t")).collect()]
    assert got == [_trend(c, p) for c, p in pairs]


def _deciles(rows):
    writers = sorted([(m, r) for r, m in rows if m > 0], key=lambda x: (-x[0], x[1]))
    total = Decimal(repr(sum(m for m, _ in writers))).quantize(Decimal("0.001"), ROUND_HALF_UP) if writers else None
    out, before = {}, 0.0
    for m, r in writers:
        b = Decimal(repr(before)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        out[r] = 10 - int((10 * b) // total)
        before += m
    return {r: out.get(r, 0) for r, _ in rows}


def test_market_deciles_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"r{i:03d}", float(rnd.choice([0, -1, 1, 2, 2, 5, 10, 40, 0.5]))) for i in range(300)]
    got = {r.rel_id: r.decile for r in metrics.market_deciles(
        spark.createDataFrame(rows, "rel_id string, market_trx double")).collect()}
    assert got == _deciles(rows)


def test_filter_area_levels_and_collation(spark):
    data = folder("sf0.001")
    everyone = ranked_jobs.filter_area(spark, data, level="national").count()
    exact = ranked_jobs.filter_area(spark, data, level="region", name="Northeast").count()
    folded = ranked_jobs.filter_area(spark, data, level="region", name="NORTHEAST  ", collation="UTF8_LCASE_RTRIM").count()
    unfolded = ranked_jobs.filter_area(spark, data, level="region", name="NORTHEAST").count()
    assert everyone >= exact > 0 and folded == exact and unfolded == 0
