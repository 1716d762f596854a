"""Warehouse tables in an external relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column so
that executors fetch in parallel; writes go through Spark's batched JDBC
writer from every partition. The database driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.plans.warehouse import TABLES


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read one table, split on ``partition_column`` into ``num_partitions`` ranges when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                batch_size: int = 10_000) -> None:
    """Write one table; ``append`` adds rows, ``overwrite`` replaces the table."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def write_star(star: dict[str, DataFrame], url: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write the five warehouse tables, dimensions before facts."""
    for name in TABLES:
        write_table(star[name], url, name, properties, mode)
