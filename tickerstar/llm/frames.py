"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerstar.functions.sql import exprs, comma_join
from tickerstar.operators.skew import splits_per_key
from tickerstar.sources.scratch import materialize

NULL_ID_RANK = f"{2**63 - 1}L"
NON_NULL_TEXT = "coalesce(text, '')"

# Composite document key: `rank` is the id with nulls replaced by a sentinel, and `tag` is a hash
# of the text, which distinguishes different texts with the same id.
IDENTITY = ["rank", "tag"]
_IDENTITY_COLUMNS = (
    f"coalesce(doc_id, {NULL_ID_RANK}) AS rank",
    f"xxhash64({NON_NULL_TEXT}) AS tag",
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_identity(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, a non-null `text` and the `IDENTITY` columns."""
    columns = ("CAST(doc_id AS bigint) AS doc_id", f"{NON_NULL_TEXT} AS text")
    return docs.selectExpr(*columns, *_IDENTITY_COLUMNS)


def rank_to_id(rank: str) -> str:
    """Return SQL that converts a rank back to its nullable document id."""
    return f"nullif({rank}, {NULL_ID_RANK})"


def fingerprint(text: str) -> str:
    """Return SQL for a 128-bit digest, wide enough that collisions are negligible in any corpus."""
    return f"unhex(left(sha2({text}, 256), 32))"


def deterministic_uniform(*seeds: str) -> str:
    """Return SQL for a hash-based uniform value in [0, 1) that is stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({comma_join(seeds)}), 11) / {2**53}D)"


def drop_duplicate_docs(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop the documents in `duplicates` that are not marked `kept`, preserving all columns.

    `duplicates` has a row with the `IDENTITY` of each document in a group of two or more. At most
    one row is retained for each combination of id and text.
    """
    key_stats = duplicates.groupBy(*IDENTITY).agg(
        *exprs("bool_or(kept) AS kept", "count(*) AS n_rows")
    )
    duplicate_keys = settle(key_stats.filter("NOT kept OR n_rows > 1"))
    # Deduplicating full rows sorts the corpus twice, so skip it when the keys are unique.
    if not duplicate_keys.filter("n_rows > 1").isEmpty():
        return _anti_join_and_unpack(
            _pack_rows(docs).dropDuplicates(IDENTITY), duplicate_keys.filter("NOT kept")
        )
    return drop_rows(docs, duplicate_keys)


def drop_rows(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose `IDENTITY` is in `keys_to_drop`, preserving all columns."""
    return _anti_join_and_unpack(_pack_rows(docs), keys_to_drop)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Add `IDENTITY`, nesting the input columns in a `row` struct to avoid name collisions."""
    return docs.selectExpr("struct(*) AS row", *_IDENTITY_COLUMNS)


def _anti_join_and_unpack(packed: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    return packed.join(keys_to_drop.select(*IDENTITY), IDENTITY, "left_anti").select(
        "row.*"
    )


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, str], salt_by: Sequence[str]
) -> DataFrame:
    """Add aggregates over all rows with the same non-null `key`, handling skewed keys.

    Regular keys use one shuffle and a window. Hot keys are pre-aggregated map-side, then their rows
    are salted by `salt_by` and joined to the results. `df` should be materialised because it is
    read more than once.
    """
    n_splits = splits_per_key(df, [key])
    windowed = df.filter(f"{n_splits} = 1").selectExpr(
        "*",
        *(
            f"{expr} OVER (PARTITION BY {key}) AS {name}"
            for name, expr in aggregates.items()
        ),
    )
    hot_rows = df.filter(f"{n_splits} > 1")
    hot_aggregates = (
        hot_rows.groupBy(key)
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in aggregates.items())))
        .selectExpr("*", f"explode(sequence(0L, {n_splits} - 1L)) AS _salt")
    )
    salted = hot_rows.selectExpr(
        "*", f"pmod(xxhash64({comma_join(salt_by)}), {n_splits}) AS _salt"
    )
    return windowed.unionByName(
        salted.join(hot_aggregates, [key, "_salt"]).drop("_salt")
    )


def settle(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `df` in the shared folder and read it back, cleaning up its shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df, folder)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
