"""Schema definitions for all warehouse tables. The library never infers a schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's name and schema. The first column is its key.

    `required` lists the non-nullable columns. `period` is a low-cardinality column or expression,
    such as a date or hash bucket, that partitions the stored table so that partitions can be read
    and overwritten independently.
    """

    name: str
    ddl: str
    required: tuple[str, ...] = ()
    period: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select each column by name and cast it to its declared type."""
        return [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        ]

    @property
    def key(self) -> str:
        return self.columns[0]


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A dimension table with natural key `identity`, referenced by the foreign key `fact_key`."""

    identity: tuple[str, ...]
    fact_key: str


class TableSource(Protocol):
    """A mapping from tables to DataFrames, such as a directory, table store, database or dict."""

    def __getitem__(self, table: Table, /) -> DataFrame: ...


def columns_ddl(columns: tuple[str, ...], sql_type: str) -> str:
    """Return the DDL for columns that share one type."""
    return ", ".join(f"{column} {sql_type}" for column in columns)


NAME_COLUMNS = ("companyfullname", "stockshortname", "stockcode")
LABEL_COLUMNS = ("marketname", "shariah", "sector")
MEASURE_COLUMNS = ("lastprice", "priceearningratio", "dividentyield", "returnonequity")
TEXT_COLUMNS = (*NAME_COLUMNS, *LABEL_COLUMNS, "marketcap")
RECORD_COLUMNS = (*TEXT_COLUMNS, *MEASURE_COLUMNS)
WIDE_COLUMNS = (*RECORD_COLUMNS, "loaddate")

PAGES = Table(
    "listing_pages", "page_id bigint, url string, html string, fetched_at timestamp_ntz"
)
STAGING = Table(
    "staged_listings",
    f"id bigint, {columns_ddl(RECORD_COLUMNS, 'string')}, loaddatetime timestamp_ntz",
    period="CAST(loaddatetime AS date)",
)
HANDOFF_FILES = Table("handoff_files", "file_id bigint, csv_text string")

COMPANY = Dimension(
    "dim_company",
    f"company_key bigint, {columns_ddl(NAME_COLUMNS, 'string')}",
    identity=NAME_COLUMNS,
    fact_key="company_key",
)
MARKET = Dimension(
    "dim_market",
    "market_key bigint, marketname string",
    identity=("marketname",),
    fact_key="market_key",
)
SHARIAH = Dimension(
    "dim_shariah",
    "shariah_key bigint, shariah string",
    required=("shariah",),
    identity=("shariah",),
    fact_key="shariah_key",
)
SECTOR = Dimension(
    "dim_sector",
    "sector_key bigint, sector string",
    required=("sector",),
    identity=("sector",),
    fact_key="sector_key",
)
DATE = Dimension(
    "dim_date",
    "date_key bigint, loaddate date, day int, dayofweek string, month string, quarter int, "
    "year int",
    required=("loaddate", "day", "dayofweek", "month", "quarter", "year"),
    identity=("loaddate",),
    fact_key="loaddate_key",
)
DIMENSIONS = (COMPANY, MARKET, SHARIAH, SECTOR, DATE)
FACT_KEYS = tuple(dimension.fact_key for dimension in DIMENSIONS)

FACT = Table(
    "fact_marketwatch",
    "id bigint, company_key bigint, market_key bigint, shariah_key bigint, sector_key bigint, "
    f"marketcap string, {columns_ddl(MEASURE_COLUMNS, 'double')}, loaddate_key bigint",
    period="loaddate_key",
)

# In load order: dimensions come before the fact table that references them.
STAR_TABLES = (*DIMENSIONS, FACT)

# The denormalized fact table, joined to its dimensions.
WIDE_FACTS = Table(
    "wide_facts",
    f"id bigint, {columns_ddl(TEXT_COLUMNS, 'string')}, {columns_ddl(MEASURE_COLUMNS, 'double')}, loaddate date",
)

# Unvalidated rows waiting to be loaded. Members of the four small dimensions share one table.
PENDING_FACTS = Table("pending_facts", FACT.ddl)
PENDING_DIMENSIONS = (MARKET, SHARIAH, SECTOR, DATE)
PENDING_MEMBERS = Table(
    "pending_members",
    ", ".join(
        ["table_name string", *(dimension.ddl for dimension in PENDING_DIMENSIONS)]
    ),
)
