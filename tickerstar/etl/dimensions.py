"""Load new members from staging into the five dimensions, preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation

from tickerstar.etl.tally import StagingSummary
from tickerstar.functions.dates import calendar_attributes
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import DATE, DIMENSIONS, Dimension, TableSource
from tickerstar.operators.numbering import number_rows
from tickerstar.operators.sets import prefilter_stored, union_all, unseen
from tickerstar.session import parallel_map
from tickerstar.sources.scratch import materialize
from tickerstar.sources.store import TableStore

_NATURAL_KEY_TYPES = {name: d.types[name] for d in DIMENSIONS for name in d.identity}
_COUNT_EXPRS = [
    f"count_if(dimension_no = {i}) AS {d.name}" for i, d in enumerate(DIMENSIONS)
]


def find_missing_members(
    summary: StagingSummary, star: TableSource, path: str
) -> dict[Dimension, DataFrame]:
    """Find staged members missing from each dimension and materialize them at `path`.

    All five dimensions share one shuffle of distinct members. No surrogate keys are assigned yet.
    Dimensions with no new members are omitted from the result.
    """
    sources = {d: summary.dates if d is DATE else summary.listings for d in DIMENSIONS}
    incoming = summary.listings.selectExpr(
        "id", _stack_dimensions_expr(*(d for d in DIMENSIONS if d is not DATE))
    )
    incoming = incoming.union(
        summary.dates.selectExpr("id", _stack_dimensions_expr(DATE))
    )
    existing = union_all(
        prefilter_stored(star[d], sources[d], d.identity).selectExpr(
            _stack_dimensions_expr(d)
        )
        for d in DIMENSIONS
    )
    members = unseen(incoming, existing, ["dimension_no", *_NATURAL_KEY_TYPES]).filter(
        f"dimension_no <> {DIMENSIONS.index(DATE)} OR loaddate IS NOT NULL"
    )
    observation = Observation()
    members = materialize(members.observe(observation, *exprs(*_COUNT_EXPRS)), path)
    new_member_counts = observation.get
    return {
        dimension: members.filter(f"dimension_no = {i}")
        for i, dimension in enumerate(DIMENSIONS)
        if new_member_counts[dimension.name]
    }


def append_members(
    members: Mapping[Dimension, DataFrame], store: TableStore
) -> dict[Dimension, DataFrame]:
    """Assign keys to `find_missing_members` rows, append without publishing, and return them."""

    def append_to_dimension(dimension: Dimension) -> DataFrame:
        keyed = _assign_surrogate_keys(
            dimension, members[dimension], store.next_key(dimension)
        )
        return store.append(dimension, keyed)

    return parallel_map(store.spark, members, append_to_dimension)


def build_new_members(
    dimension: Dimension, wide_rows: DataFrame, existing: DataFrame, first_key: int
) -> DataFrame:
    """Return a dimension's new members, keyed from `first_key` in order of first appearance."""
    return _assign_surrogate_keys(
        dimension, unseen(wide_rows, existing, dimension.identity), first_key
    )


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add the day, weekday, month, quarter and year of `loaddate`."""
    attributes = calendar_attributes("loaddate")
    return dates.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in attributes.items())
    )


def _assign_surrogate_keys(
    dimension: Dimension, members: DataFrame, first_key: int
) -> DataFrame:
    if dimension is DATE:
        members = with_calendar_attributes(members.filter("loaddate IS NOT NULL"))
    return number_rows(members, ["id"], dimension.key, first_key).selectExpr(
        *dimension.columns
    )


def _stack_dimensions_expr(*dimensions: Dimension) -> str:
    """Build SQL that emits one row per dimension, with its index and null-padded natural keys."""

    def member_struct(dimension: Dimension) -> str:
        columns = (
            (
                name
                if name in dimension.identity
                else f"CAST(NULL AS {data_type}) AS {name}"
            )
            for name, data_type in _NATURAL_KEY_TYPES.items()
        )
        return f"struct({DIMENSIONS.index(dimension)} AS dimension_no, {comma_join(columns)})"

    return f"inline(array({comma_join(map(member_struct, dimensions))}))"
