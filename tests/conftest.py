"""Shared fixtures: a local Spark session, input folders and DuckDB views of the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "rx_weekly", "prescribers", "call_plan", "call_log", "zip_alignment", "products", "week_calendar",
    "report_months", "roster_alignment", "roster_exports", "mail_templates", "territory_goals", "call_changes",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fieldreports-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fieldreports-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.fieldreports.outputDir", f"{scratch}/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="fieldreports-out-")


def folder(name: str) -> str:
    """An input folder: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd' (nulls, repeats and duplicate keys)."""
    return f"{data_root()}/{name}"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v) -> str:
    """A text form of a value that is equal across Spark rows and DuckDB tuples."""
    if v is None:
        return "NULL"
    if isinstance(v, float) and v != v:
        return "NULL"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if abs(f - round(f)) < 1e-7:
            return str(int(round(f)))
        return f"{f:.6f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    return str(v)


def canon_rows(rows) -> list[tuple[str, ...]]:
    return sorted(tuple(canon(x) for x in r) for r in rows)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result and the SQL result hold the same rows (any order) under the same column names."""
    result = con.execute(sql)
    sql_cols = [d[0] for d in result.description]
    expected = canon_rows(result.fetchall())
    assert spark_df.columns == sql_cols, f"columns differ: {spark_df.columns} vs {sql_cols}"
    actual = canon_rows(spark_df.collect())
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:3]
        extra = [r for r in actual if r not in set(expected)][:3]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(actual)
