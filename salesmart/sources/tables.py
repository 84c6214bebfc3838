"""Stored tables: reading a folder of Parquet extracts, namespaces and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceFolder:
    """A folder holding one Parquet dataset per raw table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers_raw")

    @property
    def products(self) -> DataFrame:
        return self.table("products_raw")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders_raw")


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create the schema ``name`` if it does not exist."""
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": name})


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def overwrite_table(
    df: DataFrame,
    name: str,
    storage_format: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Replace the rows and the schema of table ``name`` with ``df``'s."""
    writer = df.write.format(storage_format).mode("overwrite").options(overwriteSchema="true", compression="zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
