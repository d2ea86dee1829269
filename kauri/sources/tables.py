"""The table folder: one Parquet dataset per input table, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kauri import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's declared schema.

    Columns are matched by name, so a file with extra columns or another
    column order still reads; filters and projections reach the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The four inputs of the trade jobs."""

    trade_records: DataFrame
    goods_classes: DataFrame
    country_classes: DataFrame
    service_classes: DataFrame


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """All four input tables of a table folder."""
    return Tables(**{name: read_table(spark, folder, name) for name in schemas.TABLES})
