"""Near-duplicate clustering using LSH banding, exact verification and connected components.

Texts that share a band key are candidates, but candidate pairs are never materialised. Each bucket
uses its smallest member as a pivot, and all buckets with the same pivot form one *cell*. A cell
therefore contains whole buckets, while a text belongs to only a few cells regardless of how many
bands it shares. One task verifies a cell exactly and emits only the edges needed to connect it.

A cell too large for one task is verified in blocks, which is enough to connect a group of near
duplicates. A linear pass then prunes members with too much unique text to match any other, such as
pages that only share a template. Remaining members outside the cell's largest component are
compared against every block, so the components are the same as if no cell had been split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerstar.functions.sql import exprs
from tickerstar.llm.arrays import (
    counts_to_offsets,
    get_parent_indices,
    release_memory,
    slice_by_size,
    make_text_udf,
)
from tickerstar.llm.frames import fingerprint, settle, with_group_aggregates
from tickerstar.llm.similarity import Similarity
from tickerstar.operators.components import find_component_roots
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import working_folder

# Block size is the candidate bytes per shuffle partition, clamped to this (min, max) range.
BLOCK_BYTES = (128 << 10, 4 << 20)
# Minimum weight of a text in bytes. The maximum is one eighth of the minimum block size.
_LEAST_WEIGHT = 1 << 10


def cluster_similar_texts(
    texts: DataFrame, similarity: Similarity, block_bytes: tuple[int, int] = BLOCK_BYTES
) -> DataFrame:
    """Map the `fingerprint` of each `text` (`node`) to the smallest one in its component (`root`).

    Roots and texts that are not similar to any distinct text are omitted.
    """
    spark = texts.sparkSession
    tagged = texts.selectExpr("xxhash64(text) AS tag", "text")
    min_bytes, max_bytes = block_bytes
    weight = f"least(greatest(octet_length(text), {_LEAST_WEIGHT}), {min_bytes // 8}) AS weight"
    with working_folder(spark) as folder:
        cells = _assign_candidate_cells(tagged, similarity, folder)
        distinct_texts = tagged.groupBy("tag").agg(*exprs("min(text) AS text"))
        members = cells.join(distinct_texts, "tag")
        members = settle(
            members.selectExpr("*", weight, f"{fingerprint('text')} AS node"), folder
        )

        total_weight = members.agg(*exprs("coalesce(sum(weight), 0)")).first()[0]
        block = min(
            max(
                total_weight // int(spark.conf.get("spark.sql.shuffle.partitions")),
                min_bytes,
            ),
            max_bytes,
        )
        block_counts = members.groupBy("cell").agg(
            *exprs(f"ceil(sum(weight) / {block}) AS n_blocks")
        )
        split_cells = settle(block_counts.filter("n_blocks > 1"), folder)
        members = lookup(members, split_cells, ["cell"], salt_by=["tag"])

        roots = find_component_roots(
            _verify(_build_intra_block_tiles(members), similarity)
        )
        if split_cells.isEmpty():
            return roots
        candidates = members.filter("n_blocks > 1").join(roots, "node", "left")
        candidates = candidates.selectExpr(
            "cell", "tag", "weight", "text", "coalesce(root, node) AS node"
        )
        shingle_stats = _compute_shingle_stats(
            members.filter("n_blocks > 1"), similarity
        )
        candidates = candidates.join(
            shingle_stats.filter(f"shared / size >= {similarity.threshold}D"), "tag"
        )
        tiles = _build_cross_block_tiles(
            settle(candidates, folder), split_cells, similarity, block
        )
        return find_component_roots(roots.union(_verify(tiles, similarity)))


def _assign_candidate_cells(
    tagged: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Return (`cell`, `tag`) pairs for texts that share a band key with another text."""
    band_keys = make_text_udf(similarity.band_keys, "array<bigint>")
    with working_folder(tagged.sparkSession) as scratch:
        signatures = tagged.select(
            "tag", band_keys("text").alias("keys")
        ).dropDuplicates(["tag"])
        bands = settle(signatures, scratch).selectExpr("tag", "explode(keys) AS key")
        buckets = with_group_aggregates(
            bands, "key", {"cell": "min(tag)", "last": "max(tag)"}, ["tag"]
        )
        return settle(
            buckets.filter("cell < last").select("cell", "tag").distinct(), folder
        )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each cell's pivot to all its blocks to connect them."""
    block_ids = (
        "CASE WHEN n_blocks IS NULL THEN array(0L) WHEN tag = cell THEN sequence(0L, n_blocks - 1) "
        "ELSE array(pmod(xxhash64(cell, tag), n_blocks)) END"
    )
    return members.selectExpr("cell", f"explode({block_ids}) AS tile", "node", "text")


def _compute_shingle_stats(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each text's shingle count (`size`) and how many are `shared` with other members."""
    texts = members.groupBy("tag").agg(*exprs("min(text) AS text"))
    shingle_owners = texts.mapInArrow(
        partial(_emit_shingle_owners, similarity=similarity),
        "shingle bigint, tag bigint, weight bigint, size bigint",
    )
    # The row carrying a text's size has a unique grouping key, so it always passes the filter.
    unique_owners = shingle_owners.groupBy("shingle", "size").agg(
        *exprs("IF(count(*) = 1, max(tag), NULL) AS tag", "max(weight) AS weight")
    )
    return (
        unique_owners.filter("tag IS NOT NULL")
        .groupBy("tag")
        .agg(*exprs("sum(size) AS size", "sum(size) - sum(weight) AS shared"))
    )


def _emit_shingle_owners(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text and per distinct shingle in a slice. Shared shingles get a null tag."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]).to_numpy()):
            bags = similarity.bags(batch["text"][chunk])
            tags = batch["tag"][chunk].to_numpy()
            text_idx = get_parent_indices(bags.bounds)
            sizes = np.add.reduceat(bags.weights, bags.bounds[:-1])
            yield pa.record_batch(
                {"shingle": tags, "tag": tags, "weight": 0 * tags, "size": sizes}
            )
            values = bags.values.view(np.int64)
            shingles, first_idx, n_owners = np.unique(
                values, return_index=True, return_counts=True
            )
            owners = pa.array(tags[text_idx[first_idx]], mask=n_owners > 1)
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "tag": owners,
                    "weight": bags.weights[first_idx],
                    "size": 0 * first_idx,
                }
            )


def _build_cross_block_tiles(
    candidates: DataFrame, split_cells: DataFrame, similarity: Similarity, block: int
) -> DataFrame:
    """Pair each block outside the largest component with every block in its cell."""
    # Size bound for the lookups: cell statistics need at most one fixed-width row per split cell.
    size_bound = split_cells.selectExpr("cell", "space(64) AS figures")
    join_cell_stats = partial(
        lookup, on=["cell"], how="inner", salt_by=["tag"], taken_from=size_bound
    )
    min_sizes = candidates.groupBy("cell").agg(*exprs("min(size) AS smallest"))
    # Similarity upper bound: the best match has every shared shingle and is as small as possible.
    eligible = join_cell_stats(candidates, min_sizes).filter(
        f"shared / (size + greatest(smallest - shared, 0)) >= {similarity.threshold}D"
    )
    components = eligible.groupBy("cell", "node").agg(*exprs("sum(weight) AS weight"))
    cell_stats = components.groupBy("cell").agg(
        *exprs(
            "max(struct(weight, node)).node AS largest",
            f"ceil(max(weight) / {block}) AS n_inner",
            f"ceil((sum(weight) - max(weight)) / {block}) AS n_outer",
        )
    )
    block_id = "IF(node = largest, n_outer + pmod(tag, n_inner), pmod(tag, n_outer))"
    n_paired_blocks = "IF(node = largest, n_outer, n_outer + n_inner)"
    return (
        join_cell_stats(eligible, cell_stats.filter("n_outer > 0"))
        .selectExpr(
            "*",
            f"{block_id} AS own",
            f"explode(sequence(0L, {n_paired_blocks} - 1)) AS met",
        )
        .selectExpr(
            "cell",
            "shiftleft(least(own, met), 32) + greatest(own, met) AS tile",
            "node",
            "text",
        )
    )


def _verify(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges from each node to the smallest node it is connected to within a tile."""
    grouped = (
        tiles.repartitionByRange("cell", "tile")
        .groupBy("cell", "tile")
        .agg(
            *exprs(
                "collect_list(struct(node, text)) AS members",
                "sum(octet_length(text)) AS bytes",
            )
        )
    )
    grouped = grouped.filter("size(members) > 1").select("members", "bytes")
    return grouped.mapInArrow(
        partial(_find_similarity_edges, similarity=similarity),
        "node binary, root binary",
    )


def _find_similarity_edges(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["bytes"].to_numpy()):
            tiles = batch["members"][chunk]
            nodes, texts = tiles.flatten().flatten()
            sorted_nodes = nodes.unique().sort()
            initial_labels = pc.index_in(nodes, sorted_nodes).to_numpy()
            bags = similarity.bags(texts)
            labels = initial_labels.copy()
            for start, end in pairwise(
                counts_to_offsets(tiles.value_lengths().to_numpy())
            ):
                tile = bags._replace(bounds=bags.bounds[start : end + 1])
                similarity.merge_classes(tile, labels[start:end])
            edges = pa.record_batch({"node": nodes, "root": sorted_nodes.take(labels)})
            yield edges.filter(labels != initial_labels)
    release_memory()
