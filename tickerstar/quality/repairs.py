"""Suggested corrections for dimension members that differ only in formatting.

Loads use exact string matching, so these corrections are only reported and must be applied manually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import get_cleansing_exprs
from tickerstar.functions.sql import exprs
from tickerstar.functions.text import ascii_upper, is_placeholder, strip_chars
from tickerstar.model import LABEL_COLUMNS
from tickerstar.operators.skew import lookup


def find_standard_spellings(staged: DataFrame) -> DataFrame:
    """Map each market, compliance and sector label to its `standard` spelling.

    The standard is the most frequent variant among labels that match when case and surrounding
    whitespace are ignored.
    """
    spellings = (
        staged.selectExpr(*get_cleansing_exprs(*LABEL_COLUMNS))
        .unpivot([], None, "column_name", "label")
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(*exprs("count(*) AS n_rows"))
        .selectExpr("*", f"{ascii_upper(strip_chars('label'))} AS folded")
    )
    standard_spellings = spellings.groupBy("column_name", "folded").agg(
        *exprs("min_by(label, struct(-n_rows, label)) AS standard")
    )
    return lookup(
        spellings, standard_spellings, ["column_name", "folded"], salt_by=["label"]
    ).drop("folded")


def restore_leading_zeros(companies: DataFrame) -> DataFrame:
    """Suggest fixes for stock codes that lost leading zeros, e.g. through CSV schema inference.

    The restored code is the longest one among members with the same full name and the same code
    ignoring leading zeros. `restored_key` is the lowest key of those members with the restored code.
    """
    members = companies.filter(f"NOT {is_placeholder('companyfullname')}").selectExpr(
        "company_key",
        "companyfullname",
        "stockcode",
        "trim(LEADING '0' FROM stockcode) AS bare",
    )
    restored_struct = "struct(stockcode AS restored_code, company_key AS restored_key)"
    original_codes = (
        members.filter("bare <> '' AND bare <> stockcode")
        .groupBy("companyfullname", "bare")
        .agg(
            *exprs(
                f"min_by({restored_struct}, struct(-length(stockcode), company_key)) AS original"
            )
        )
    )
    return (
        lookup(
            members,
            original_codes,
            ["companyfullname", "bare"],
            "inner",
            salt_by=["company_key"],
        )
        .filter("stockcode <> original.restored_code")
        .selectExpr("company_key", "companyfullname", "stockcode", "original.*")
    )
