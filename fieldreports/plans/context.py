"""Inputs of one weekly run, resolved once and shared by every plan."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fieldreports.operators import facts as facts_ops
from fieldreports.operators import weeks
from fieldreports.session import checkpoint_root
from fieldreports.sources.tables import Tables, load_tables
from fieldreports.spec import DEFAULT_SPEC, ReportSpec


class RunContext:
    """Tables of a data folder plus the data week, report months and resolved facts.

    ``facts`` defaults to resolving ``rx_weekly`` inside the plan; a run that
    has already written the resolved table passes it in instead, so reports
    read the table with partition pruning on ``week_ending``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC,
                 facts: DataFrame | None = None, data_week: dt.date | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.spec = spec
        self.tables: Tables = load_tables(spark, data_dir)
        self._facts = facts
        self._data_week = data_week

    @cached_property
    def data_week(self) -> dt.date:
        return self._data_week or weeks.resolve_data_week(self.tables.week_calendar)

    @cached_property
    def data_week_label(self) -> str:
        return self.data_week.isoformat()

    @cached_property
    def months(self) -> list[str]:
        return weeks.report_month_list(self.tables.report_months)

    @cached_property
    def facts(self) -> DataFrame:
        if self._facts is not None:
            return self._facts
        return facts_ops.resolve_deliveries(self.tables.rx_weekly, self.data_week)

    @cached_property
    def basket(self) -> DataFrame:
        return facts_ops.market_basket(self.facts, self.data_week, self.spec)

    @cached_property
    def weeks(self) -> DataFrame:
        """Market facts summed per prescriber and week, computed once and checkpointed."""
        from fieldreports.operators.metrics import prescriber_weeks

        return materialize(prescriber_weeks(self.basket, self.data_week))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
