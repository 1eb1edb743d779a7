"""Loading the input tables with their declared schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading with
an explicit schema avoids inference and keeps column pruning and predicate
pushdown intact: a job that touches three columns of ``rx_weekly`` reads
three columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldreports.sources.schemas import SCHEMAS


def scan_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
              upper_bound: int, num_partitions: int, properties: dict | None = None,
              schema: StructType | None = None, renames: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table over JDBC in ``num_partitions`` parallel range queries.

    ``partition_column`` must be numeric, date or timestamp; each task reads one
    slice of [lower_bound, upper_bound).  With ``schema`` the result is conformed
    to a declared schema, renaming source columns such as 'terr number'.
    """
    df = spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
    return conform_schema(df, schema, renames) if schema is not None else df


def conform_schema(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename source columns and cast them to a declared schema, in its order.

    Values that do not parse as the declared type become NULL instead of
    failing the run; columns the source lacks are added as typed NULLs.
    """
    renames = renames or {}
    source = {renames.get(c, c): c for c in df.columns}
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in source:
            cols.append(F.col(f"`{source[f.name]}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Tables:
    """Lazily loaded inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.data_dir, name)

    @cached_property
    def rx_weekly(self) -> DataFrame:
        return self.table("rx_weekly")

    @cached_property
    def prescribers(self) -> DataFrame:
        return self.table("prescribers")

    @cached_property
    def call_plan(self) -> DataFrame:
        return self.table("call_plan")

    @cached_property
    def call_log(self) -> DataFrame:
        return self.table("call_log")

    @cached_property
    def zip_alignment(self) -> DataFrame:
        return self.table("zip_alignment")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def week_calendar(self) -> DataFrame:
        return self.table("week_calendar")

    @cached_property
    def report_months(self) -> DataFrame:
        return self.table("report_months")

    @cached_property
    def roster_alignment(self) -> DataFrame:
        return self.table("roster_alignment")

    @cached_property
    def roster_exports(self) -> DataFrame:
        return self.table("roster_exports")

    @cached_property
    def mail_templates(self) -> DataFrame:
        return self.table("mail_templates")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
