"""Single-pass summary of staged rows, which a load needs before assigning surrogate keys.

Each scan of a micro-batch or CSV file decodes every column, even if it uses only a few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import CLEANSING_RULES, get_cleansing_exprs
from tickerstar.functions.sql import exprs
from tickerstar.model import LABEL_COLUMNS, NAME_COLUMNS
from tickerstar.operators.periods import period_slot_expr
from tickerstar.sources.scratch import materialize


@dataclass(frozen=True)
class StagingSummary:
    """Staged rows and two aggregates, each with the minimum `id` and `loaddatetime` per group.

    `listings` holds every combination of company and labels. `dates` holds `n_rows` per
    `loaddate` and `slot`. Duplicate wide rows hash to the same slot.
    """

    staged: DataFrame
    listings: DataFrame
    dates: DataFrame


def summarize_staging(staged_df: DataFrame, scratch_dir: str) -> StagingSummary:
    """Aggregate staged rows into `scratch_dir`. Labels are cleansed after deduplication."""
    listing_columns = [*NAME_COLUMNS, *LABEL_COLUMNS]
    date_columns = ["loaddate", "slot"]
    slot_expr = period_slot_expr(f"xxhash64(stockcode, {CLEANSING_RULES['marketcap']})")
    agg_exprs = exprs(
        "min(id) AS id", "min(loaddatetime) AS loaddatetime", "count(*) AS n_rows"
    )
    summary_df = materialize(
        staged_df.selectExpr(
            "id",
            "loaddatetime",
            *listing_columns,
            *get_cleansing_exprs("loaddate"),
            f"{slot_expr} AS slot",
        )
        .groupingSets([listing_columns, date_columns], *listing_columns, *date_columns)
        .agg(*agg_exprs),
        scratch_dir,
    )
    return StagingSummary(
        staged_df,
        summary_df.filter("slot IS NULL").selectExpr(
            "id", "loaddatetime", *get_cleansing_exprs(*listing_columns)
        ),
        summary_df.filter("slot IS NOT NULL").drop(*listing_columns),
    )
