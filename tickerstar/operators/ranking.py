"""Exact order statistics for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerstar.functions.numbers import log_bucket
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.operators.skew import assign_range_ids, lookup
from tickerstar.sources.scratch import materialize

# Adjacent bands (log-scale value buckets) differ by about 3%.
BANDS_PER_UNIT = 32
# A band with more values than this is ranked across multiple tasks.
CROWDED_BAND = 1_000_000


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *aggs: str,
) -> DataFrame:
    """Return `columns` from each group's last row by the unique `order_by`, plus any `aggs`.

    Unlike a window function, partial aggregation reduces a hot key before the shuffle.
    """
    last_row = f"max_by(struct({comma_join(columns)}), struct({comma_join(order_by)})) AS _last"
    latest = df.groupBy(*keys).agg(*exprs(last_row, *aggs))
    return latest.selectExpr(
        *("_last.*" if name == "_last" else name for name in latest.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, size: int
) -> DataFrame:
    """Return each group's top rows, ranked in `place`. Spark limits each partition pre-shuffle."""
    row_number = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number).filter(f"place <= {size}")


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that have few rows per key, using null-safe equality."""
    aliases = {column: f"_right_{column}" for column in keys}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return `n_below`, `n_above` and the group's `n_values` for each distinct finite value.

    Duplicates are aggregated before the shuffle. Distinct values are then split into equal-sized
    bands that are ranked independently, so only band sizes pass through a single task per group.
    """
    counts = _count_values(df.filter(f"{column} IS NOT NULL"), keys, column)
    counts = assign_range_ids(counts, [*keys, column], "_band")
    bands = _compute_band_offsets(counts, keys, "sum(_copies)")
    ranked = _with_n_below(join_groups(counts, bands, [*keys, "_band"]), keys, column)
    return ranked.selectExpr(
        *keys, column, "n_below", "n_values - n_below - _copies AS n_above", "n_values"
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the median of each group's finite values, averaging the middle two for even counts.

    Spark's built-in median holds a whole group in memory. Here one pass counts the values per band,
    and a second ranks only the bands containing the median. `df` is read twice.
    """
    middle = ("(n_values - 1) DIV 2", "n_values DIV 2")
    banded = _with_band(df, column)
    bands = _compute_band_offsets(banded, keys, "count(*)").filter(
        f"_before <= {middle[1]} AND _before + _size > {middle[0]}"
    )
    bands = materialize(bands)
    candidates = lookup(
        banded, bands, [*keys, "_band"], "inner", null_safe=True, salt_by=df.columns
    )
    if bands.filter(f"_size > {CROWDED_BAND}").isEmpty():
        counts = _count_values(
            candidates, [*keys, "_band", "_before", "n_values"], column
        )
        ranked = _with_n_below(counts, keys, column)
    else:
        candidates = candidates.withColumnsRenamed(
            {"_before": "_lower", "n_values": "_total"}
        )
        ranked = rank_values(
            candidates, [*keys, "_lower", "_total"], column
        ).selectExpr(
            *keys,
            column,
            "n_values - n_below - n_above AS _copies",
            "_lower + n_below AS n_below",
            "_total AS n_values",
        )
    middle_rows = ranked.filter(
        f"n_below <= {middle[1]} AND n_below + _copies > {middle[0]}"
    )
    return middle_rows.groupBy(*keys).agg(
        *exprs(f"min({column}) / 2 + max({column}) / 2 AS {output_col}")
    )


def _with_band(df: DataFrame, column: str) -> DataFrame:
    band = log_bucket(column, BANDS_PER_UNIT)
    return df.filter(f"{column} IS NOT NULL").selectExpr("*", f"{band} AS _band")


def _count_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*keys, column).agg(*exprs("count(*) AS _copies"))


def _compute_band_offsets(
    banded: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Return each band's size, the number of values in preceding bands, and the group's size."""
    window = f"PARTITION BY {comma_join(keys)}"
    return (
        banded.groupBy(*keys, "_band")
        .agg(*exprs(f"{size} AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER ({window} ORDER BY _band) - _size AS _before",
            f"sum(_size) OVER ({window}) AS n_values",
        )
    )


def _with_n_below(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    running_count = (
        f"sum(_copies) OVER (PARTITION BY {comma_join(keys)}, _band ORDER BY {column})"
    )
    return counts.selectExpr("*", f"_before + {running_count} - _copies AS n_below")
