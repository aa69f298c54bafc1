"""Read and write plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.model import Table

# Narrow rows compress so well that a default-sized row group would have too many rows for one task.
_ROWS_PER_GROUP = 500_000


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a new Parquet table, failing if the path already exists."""
    df.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(path)


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(*paths)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    return spark.sql(empty_table_sql(table))


def empty_table_sql(table: Table) -> str:
    """Build a SQL query that has the table's schema and returns no rows."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    return f"SELECT {columns} WHERE false"
