"""Find similar names by trigram Jaccard similarity without an all-pairs comparison.

MinHash LSH generates candidate pairs, which are verified exactly, so there are no false positives.
The false negative rate is about 0.1% at the threshold and much lower for more similar pairs.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickerstar.functions.sql import exprs
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

MISS_RATE = 0.001
LARGE_BUCKET_SIZE = 32
TILE_SIZE = 256

# Target per-band collision probability for a pair at the threshold. Determines the band size.
_BAND_AGREEMENT = 0.1


def find_similar_pairs(
    names: DataFrame,
    threshold: float = 0.8,
    crowded_bucket: int = LARGE_BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `key_a`, `key_b` and `similarity` for (`key`, `name`) rows that meet the threshold.

    Names are deduplicated before comparison, and rows with identical names always match.
    """
    trigrams = "array_distinct(regexp_extract_all(name, '(?s)(?=(...)).', 1))"
    unique_names = materialize(
        repartition_if_small(names.filter("length(name) >= 3"), "name")
        .groupBy("name")
        .agg(*exprs("min(key) AS id", "count(*) AS n_members"))
        .selectExpr(
            "*", f"transform({trigrams}, trigram -> xxhash64(trigram)) AS trigrams"
        )
        .withColumn("buckets", _hash_bands("trigrams", threshold))
    )
    postings = _drop_singleton_buckets(
        unique_names.selectExpr("id", "explode(buckets) AS bucket")
    )
    oversized = postings.filter(f"n_names > {crowded_bucket}")
    if not oversized.isEmpty():
        refined = _drop_singleton_buckets(
            _split_by_rare_trigrams(oversized, unique_names, threshold)
        )
        postings = postings.filter(f"n_names <= {crowded_bucket}").unionByName(refined)

    candidates = _tiled_join(
        postings.selectExpr("bucket", "n_names AS size", "id AS id_a"),
        postings.selectExpr("bucket", "n_names AS size", "id AS id_b"),
        "id_b",
        tile_size,
    )
    pairs = _verify_candidates(
        candidates.filter("id_a < id_b").distinct(), unique_names, threshold
    )
    exact_matches = unique_names.filter("n_members > 1").selectExpr(
        "name AS name_a",
        "n_members AS size_a",
        "name AS name_b",
        "n_members AS size_b",
        "1D",
    )
    return _expand_to_row_pairs(
        pairs.union(exact_matches), names, unique_names, tile_size
    )


def _hash_bands(trigrams_col: str, threshold: float) -> Column:
    """Return one hash per LSH band of the MinHash signature of an array of trigram hashes."""
    band_size = max(1, round(log(_BAND_AGREEMENT) / log(min(threshold, 0.95))))
    n_bands = ceil(log(MISS_RATE) / log(1 - min(threshold, 0.95) ** band_size))
    coeffs = (
        np.random.default_rng(0).integers(1 << 63, size=(n_bands, band_size, 1)) | 1
    )

    @arrow_udf("array<bigint>")
    def band_hashes(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy()
        sizes = sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        bands = [
            np.minimum.reduceat(coeff * hashes, starts, axis=1).sum(axis=0)
            for coeff in coeffs
        ]
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(offsets, np.stack(bands, axis=1).ravel())

    return band_hashes(trigrams_col)


def _drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings in buckets with multiple names, and add the bucket size as `n_names`."""
    sizes = (
        postings.groupBy("bucket")
        .agg(*exprs("count(*) AS n_names"))
        .filter("n_names > 1")
    )
    return materialize(lookup(postings, sizes, ["bucket"], "inner"))


def _split_by_rare_trigrams(
    postings: DataFrame, unique_names: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets caused by common words such as `LIMITED`, without losing matches.

    Two sets that meet the threshold must share one of their rarest trigrams (prefix filtering).
    """
    trigrams = unique_names.join(postings.select("id").distinct(), "id").selectExpr(
        "id", "explode(trigrams) AS trigram"
    )
    ranked = (
        lookup(trigrams, trigrams.groupBy("trigram").count(), ["trigram"])
        .groupBy("id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(count, trigram))).trigram AS rarest_first"
            )
        )
    )
    length = f"size(rarest_first) - ceil(size(rarest_first) * {threshold}D - 1e-9) + 1"
    prefixes = ranked.selectExpr(
        "id", f"slice(rarest_first, 1, CAST({length} AS int)) AS rare"
    )
    return postings.join(prefixes, "id").selectExpr(
        "id", "explode(transform(rare, trigram -> xxhash64(bucket, trigram))) AS bucket"
    )


def _verify_candidates(
    candidates: DataFrame, unique_names: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize(candidates)
    for side, other in ("ab", "ba"):
        aliases = {"id": "id", "name": "name", "n_members": "size", "trigrams": "set"}
        sets = unique_names.selectExpr(
            *(f"{old} AS {new}_{side}" for old, new in aliases.items())
        )
        pairs = lookup(pairs, sets, [f"id_{side}"], salt_by=[f"id_{other}"])
    return (
        pairs.selectExpr("*", "size(array_intersect(set_a, set_b)) AS n_shared")
        # Implied by the final filter, but it intersects the sets only once and rejects most pairs.
        .filter(
            f"n_shared + 1 > (size(set_a) + size(set_b)) * {threshold / (1 + threshold)}D"
        )
        .selectExpr(
            "name_a",
            "size_a",
            "name_b",
            "size_b",
            "n_shared / (size(set_a) + size(set_b) - n_shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}D")
    )


def _expand_to_row_pairs(
    pairs: DataFrame, names: DataFrame, unique_names: DataFrame, tile_size: int
) -> DataFrame:
    """Expand name pairs into key pairs for all rows with those names."""
    sizes = unique_names.select("name", "n_members")
    members = lookup(names, sizes, ["name"], "inner", salt_by=["key"])
    for side in "ab":
        pairs = _tiled_join(
            pairs.selectExpr("*", f"name_{side} AS bucket", f"size_{side} AS size"),
            members.selectExpr(
                "name AS bucket", "n_members AS size", f"key AS member_{side}"
            ),
            f"member_{side}",
            tile_size,
        )
    return pairs.filter("name_a <> name_b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS key_a",
        "greatest(member_a, member_b) AS key_b",
        "similarity",
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, right_key: str, tile_size: int
) -> DataFrame:
    """Run a salted join on `bucket`, splitting its `size` right rows into tiles across tasks."""
    n_tiles = f"ceil(size / {tile_size})"
    left = left.selectExpr(
        "* EXCEPT (size)", f"explode(sequence(0L, {n_tiles} - 1)) AS tile"
    )
    right = right.selectExpr(
        "* EXCEPT (size)", f"pmod(xxhash64({right_key}), {n_tiles}) AS tile"
    )
    return left.join(right.hint("merge"), ["bucket", "tile"]).drop("bucket", "tile")
