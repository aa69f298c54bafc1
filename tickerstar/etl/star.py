"""Lookups between fact table surrogate keys and dimension attributes."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import (
    CLEANSING_RULES,
    get_cleansing_exprs,
    with_finite_measures,
)
from tickerstar.etl.tally import StagingSummary
from tickerstar.functions.sql import null_safe_in, exprs, comma_join
from tickerstar.model import (
    COMPANY,
    DATE,
    DIMENSIONS,
    FACT,
    NAME_COLUMNS,
    WIDE_COLUMNS,
    Dimension,
    Table,
    TableSource,
)
from tickerstar.operators.sets import should_prefilter, prefilter_stored, union_all
from tickerstar.operators.sizing import (
    fits_broadcast,
    is_large,
    measure_sizes,
    cache_size,
    row_bytes,
    coalesce_if_tiny,
)
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize
from tickerstar.sources.store import TableStore

# All load dates in a staged batch, as `YYYY-MM-DD` or None. Passing them in avoids a scan.
Days = Collection[str | None]

# The hash is null if every name column is null, which also covers null or unmatched company keys.
_NAMES_AND_NULLS = comma_join(f"{name}, {name} IS NULL" for name in NAME_COLUMNS)
_COMPANY_HASH = f"nvl2(coalesce({comma_join(NAME_COLUMNS)}), xxhash64({_NAMES_AND_NULLS}), NULL) AS _company"


def with_dimension_columns(
    facts_df: DataFrame,
    star: TableSource,
    columns: Iterable[str] = WIDE_COLUMNS,
    salt_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Join the requested dimension columns onto facts. Null or unmatched keys produce nulls."""
    columns = set(columns)
    columns_by_dim = {
        dim: [name for name in dim.columns[1:] if name in columns] for dim in DIMENSIONS
    }
    dim_tables = {
        dimension: star[dimension]
        for dimension in DIMENSIONS
        if columns_by_dim[dimension]
    }
    measure_sizes(*dim_tables.values())
    for dimension, dim_df in dim_tables.items():
        join_key = dimension.fact_key
        lookup_df = dim_df.selectExpr(
            f"{dimension.key} AS {join_key}", *columns_by_dim[dimension]
        )
        facts_df = lookup(
            facts_df,
            lookup_df,
            [join_key],
            salt_by=salt_by,
            taken_from=dim_df,
            adaptive=True,
        )
    return facts_df


def denormalize(star: TableSource, facts_df: DataFrame | None = None) -> DataFrame:
    """Return `id` and the wide columns for `facts_df`, which defaults to the whole fact table."""
    facts_df = with_finite_measures(star[FACT] if facts_df is None else facts_df)
    return with_dimension_columns(facts_df, star).selectExpr("id", *WIDE_COLUMNS)


def with_keys(
    wide: DataFrame, star: TableSource, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add each dimension's lowest matching surrogate key to wide rows, or null if none matches.

    Companies are joined on both names and the stock code, so a rename never duplicates a row.
    Joins are null-safe, so a row without a market matches the null dimension member.
    """
    keyed_df = wide
    # Join companies last: that lookup may shuffle, and the rows are narrower by then.
    dim_tables = {
        dim: prefilter_stored(star[dim], wide, dim.identity)
        for dim in reversed(dimensions)
    }
    measure_sizes(*dim_tables.values())
    for dimension, dim_df in dim_tables.items():
        min_keys_df = (
            coalesce_if_tiny(dim_df)
            .groupBy(*dimension.identity)
            .agg(*exprs(f"min({dimension.key}) AS {dimension.fact_key}"))
        )
        keyed_df = lookup(
            keyed_df,
            min_keys_df,
            dimension.identity,
            null_safe=True,
            taken_from=dim_df,
            adaptive=True,
        )
    return keyed_df


def lookup_keys_by_hash(
    wide: DataFrame,
    facts_df: DataFrame,
    stored_star: TableSource,
    merged_star: TableSource,
    scratch_dir: str,
) -> tuple[DataFrame, DataFrame] | None:
    """Look up the same keys as `with_keys`, for wide rows and for denormalized `stored_star` facts.

    Companies are joined on a hash of their names, which stays broadcastable at a much larger scale
    and is much cheaper to shuffle. The result is exact: `merged_star` must contain every company
    from both inputs, and None is returned if its companies have a hash collision.
    """
    min_keys_df = (
        merged_star[COMPANY]
        .groupBy(*NAME_COLUMNS)
        .agg(*exprs("min(company_key) AS company_key"))
    )
    hash_to_key_df = materialize(
        min_keys_df.selectExpr(_COMPANY_HASH, "company_key"), scratch_dir
    )
    if not hash_to_key_df.groupBy("_company").count().filter("count > 1").isEmpty():
        return None
    key_to_hash_df = materialize(
        stored_star[COMPANY].selectExpr(_COMPANY_HASH, "company_key"), scratch_dir
    )
    for lookup_df in (hash_to_key_df, key_to_hash_df):
        cache_size(
            lookup_df,
            lookup_df.selectExpr(f"sum({row_bytes(lookup_df.dtypes)})").first()[0] or 0,
        )
    other_columns = [column for column in WIDE_COLUMNS if column not in NAME_COLUMNS]
    stored_wide_df = with_dimension_columns(
        lookup(facts_df, key_to_hash_df, ["company_key"], adaptive=True),
        stored_star,
        other_columns,
    )

    def add_keys(df: DataFrame, hash_expr: str) -> DataFrame:
        df = with_keys(
            df.selectExpr("id", hash_expr, *other_columns), merged_star, DIMENSIONS[1:]
        )
        return lookup(df, hash_to_key_df, ["_company"], null_safe=True, adaptive=True)

    return add_keys(wide, _COMPANY_HASH), add_keys(stored_wide_df, "_company")


def with_code_matches(df: DataFrame, star: TableSource) -> DataFrame:
    """Add the number of companies matching each row's stock code, and their min and max keys."""
    code_stats_df = (
        star[COMPANY]
        .groupBy("stockcode")
        .agg(
            *exprs(
                "count(*) AS n_code_members",
                "min(company_key) AS first_code_key",
                "max(company_key) AS last_code_key",
            )
        )
    )
    return lookup(df, code_stats_df, ["stockcode"], null_safe=True).fillna(
        {"n_code_members": 0}
    )


def get_next_key(source: TableSource, table: Table, first: int = 0) -> int:
    """Return the table's maximum key plus one, or `first` if the table is empty."""
    return (
        source[table].selectExpr(f"coalesce(max({table.key}) + 1, {first})").first()[0]
    )


def compute_table_stats(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return the row count, distinct key count and maximum key of each table."""
    return union_all(
        source[table].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {table.key}) AS n_keys",
            f"max({table.key}) AS max_key",
        )
        for table in tables
    )


def get_staged_date_keys(
    staged_df: DataFrame, star: TableSource, load_dates: Days | None = None
) -> tuple[set[int], set[int], bool]:
    """Return the keys of staged dates, the other date keys, and whether any staged date is null.

    Both sets are bounded by the number of calendar dates, regardless of row count.
    """
    dates_df = star[DATE].selectExpr("date_key", "loaddate")
    if load_dates is None:
        dates_df = dates_df.union(
            staged_df.selectExpr("NULL", *get_cleansing_exprs("loaddate"))
        ).distinct()
    key_date_pairs = [(key, date and str(date)) for key, date in dates_df.collect()]
    staged_dates = (
        {date for key, date in key_date_pairs if key is None}
        if load_dates is None
        else load_dates
    )
    dates_by_key = {
        key: date
        for key, date in key_date_pairs
        if key is not None and date is not None
    }
    staged_keys = {key for key, date in dates_by_key.items() if date in staged_dates}
    return staged_keys, dates_by_key.keys() - staged_keys, None in staged_dates


def get_facts_on_staged_dates(
    staged_df: DataFrame, star: TableSource, load_dates: Days | None = None
) -> DataFrame:
    """Return the stored facts on the staged dates, the only ones a staged row could duplicate.

    This keeps the cost of a daily load independent of the length of history. A row with a null
    date could duplicate any fact whose date key is null or orphaned.
    """
    is_store = isinstance(star, TableStore)
    if is_store and star.is_empty(FACT):
        return star[FACT]
    staged_keys, other_keys, has_null_date = get_staged_date_keys(
        staged_df, star, load_dates
    )
    if is_store:
        stored_keys = {None if key is None else int(key) for key in star.periods(FACT)}
        return star.read(
            FACT, stored_keys - other_keys if has_null_date else staged_keys
        )
    if has_null_date:
        is_other_date = null_safe_in("loaddate_key", "bigint", other_keys)
        return star[FACT].filter(f"loaddate_key IS NULL OR NOT {is_other_date}")
    return star[FACT].filter(null_safe_in("loaddate_key", "bigint", staged_keys))


def prune_older_facts(
    summary: StagingSummary, facts_df: DataFrame, star: TableSource, scratch_dir: str
) -> DataFrame:
    """Drop facts older than every staged row of their company, on a best-effort basis.

    A single late-arriving row pulls in every fact for its date; this filters out other companies'
    facts during the scan. Facts with no date or an unknown company are kept. Pruning is skipped if
    the input is small or there are too many companies.
    """
    if not is_large(facts_df) or should_prefilter(star[COMPANY], summary.staged):
        return facts_df
    staged_dates_df = summary.listings.selectExpr(
        _COMPANY_HASH, f"{CLEANSING_RULES['loaddate']} AS _since"
    )
    min_dates_df = staged_dates_df.groupBy("_company").agg(
        *exprs("min(_since) AS _since")
    )
    companies_df = star[COMPANY].selectExpr(_COMPANY_HASH, "company_key AS id")
    cutoffs_df = lookup(
        companies_df,
        min_dates_df,
        ["_company"],
        null_safe=True,
        taken_from=summary.listings,
        adaptive=True,
    ).selectExpr("id AS company_key", "coalesce(_since, DATE '9999-12-31') AS _since")
    cutoffs_df = materialize(cutoffs_df, scratch_dir)
    if not fits_broadcast(cutoffs_df):
        return facts_df
    dated_df = lookup(
        with_dimension_columns(facts_df, star, ["loaddate"]),
        cutoffs_df,
        ["company_key"],
    )
    return dated_df.filter("(loaddate < _since) IS NOT TRUE").select(*facts_df.columns)
