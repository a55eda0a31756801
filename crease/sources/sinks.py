"""Table sinks: Parquet writes that later stages (or other jobs) read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.session import new_work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, optionally partitioned by the given columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table; pass the written schema to keep partition column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_outputs(spark: SparkSession, purpose: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables that one job produces side by side, and return them as written."""
    work = new_work_dir(spark, purpose)
    for name, table in tables.items():
        write_table(table, f"{work}/{name}")
    return {name: read_back(spark, f"{work}/{name}", table.schema) for name, table in tables.items()}
