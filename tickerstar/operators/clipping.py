"""Sigma clipping: remove outliers and recompute each group's statistics until convergence."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from tickerstar.functions.sql import exprs
from tickerstar.operators.sets import union_all
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize, working_folder

# Floating-point sums vary slightly with row order. This tolerance retains values that lie exactly
# on the boundary, regardless of partitioning.
TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively drop values over `sigmas` sample standard deviations from their group's mean.

    Returns the initial count `n_values`, the `n_rounds` that removed values, and the `n_kept`,
    `mean`, `min` and `max` of the remaining values. Values must be finite, and `sigmas` at least 1.

    Groups are never collected. The remaining values always form a range, so each pass is an
    aggregation over the in-range values of the groups that have not yet converged.
    """
    aggregates = exprs(
        "coalesce(max(n_values), count(*)) AS n_values",
        "count(*) AS n_kept",
        "avg(value) AS mean",
        "min(value) AS min",
        "max(value) AS max",
        f"{sigmas * (1 + TOLERANCE)!r}D * stddev_samp(value) AS reach",
    )
    has_outliers = (
        "min < max AND reach > 0 AND (min < mean - reach OR max > mean + reach)"
    )
    has_outliers = f"({has_outliers} AND reach < double('Infinity')) IS TRUE"
    converged = []
    with working_folder(df.sparkSession) as scratch_dir:
        values = materialize(df.selectExpr(*keys, f"{column} AS value"), scratch_dir)
        remaining = values.selectExpr("*", "CAST(NULL AS bigint) AS n_values")
        for n_passes in count():
            stats = materialize(remaining.groupBy(*keys).agg(*aggregates))
            converged.append(
                stats.filter(f"NOT {has_outliers}").selectExpr(
                    *keys,
                    "n_values",
                    f"{n_passes} AS n_rounds",
                    "n_kept",
                    "mean",
                    "min",
                    "max",
                )
            )
            bounds = stats.filter(has_outliers).selectExpr(
                *keys,
                "n_values",
                "greatest(min, mean - reach) AS low",
                "least(max, mean + reach) AS high",
            )
            if bounds.isEmpty():
                return union_all(converged)
            with_bounds = lookup(
                values, bounds, keys, "inner", null_safe=True, salt_by=["value"]
            )
            remaining = with_bounds.filter("value BETWEEN low AND high")
