"""Read-only access to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.model import Table
from tickerstar.sources.parquet import read_parquet
from tickerstar.sources.store import TableStore


class TableFolder:
    """Reads a folder's tables, either published by a `TableStore` or stored as `NAME.parquet`.

    DataFrames are reused, so each table's files are listed only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._store = TableStore(spark, path)
        self._opened: dict[Table, DataFrame] = {}

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def __getitem__(self, table: Table) -> DataFrame:
        if table in self._store:
            return self._store[table]
        if table not in self._opened:
            self._opened[table] = read_parquet(self.spark, table, self.location(table))
        return self._opened[table]
