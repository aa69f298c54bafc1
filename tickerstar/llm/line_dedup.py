"""Line-level deduplication: remove lines that already appear in an earlier document."""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, percentile_approx

from tickerstar.llm.arrays import to_struct_list_array, make_text_udf
from tickerstar.llm.frames import IDENTITY, select_with_identity, settle
from tickerstar.llm.line_index import LineIndex
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.sources.scratch import working_folder

_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    min_chars: int = 10,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns `doc_id`, the deduplicated `text`, the original line count `n_lines` and `n_dropped`.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. For
    keys of at least `min_chars` code points, all occurrences in the first document containing the
    key are kept and the rest are removed. Documents are indexed in about `batches` ascending id
    ranges, so "first" means the smallest id. If `index` is reused from earlier calls, previously
    indexed documents take precedence.

    A null or empty text counts as one empty line. Rows with the same id, or with null ids, count as
    one document and are not deduplicated against each other; null ids sort last. Every row is
    returned.
    """
    spark = docs.sparkSession
    df = select_with_identity(docs)
    hash_lines = make_text_udf(
        partial(_hash_lines, min_chars=min_chars),
        "array<struct<line_no: int, hash: binary>>",
    )
    with working_folder(spark) as folder:
        lines = settle(
            repartition_if_small(df).select(*IDENTITY, inline(hash_lines("text"))),
            folder,
        )
        index = index or LineIndex(spark, f"{folder}/index")
        entries = lines.selectExpr("hash", "rank AS owner")
        runs = [index.admit(batch) for batch in _split_by_owner_range(entries, batches)]
        line_owners = reduce(DataFrame.union, runs).toDF("hash", "rank")
        # Including the document's rank in the join key avoids skew on common lines.
        duplicates = lines.join(line_owners, ["hash", "rank"], "left_anti")
        dropped_lines = settle(
            duplicates.groupBy(*IDENTITY).agg(collect_set("line_no").alias("dropped"))
        )
        index.release_compacted()

    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return (
        df.join(dropped_lines, IDENTITY, "left")
        .selectExpr("doc_id", "text", "dropped", r"split(text, '\n') AS lines")
        .selectExpr(
            "doc_id",
            rf"IF(dropped IS NULL, text, array_join({retained_lines}, '\n')) AS text",
            "CAST(size(lines) AS bigint) AS n_lines",
            "CAST(coalesce(array_size(dropped), 0) AS bigint) AS n_dropped",
        )
    )


def _split_by_owner_range(entries: DataFrame, batches: int) -> list[DataFrame]:
    """Split index entries into roughly equal-sized batches by `owner` range."""
    fractions = [n / batches for n in range(1, batches + 1)]
    quantiles = entries.agg(percentile_approx("owner", fractions, 100)).first()[0] or []
    boundaries = [-(2**63) - 1, *sorted(set(quantiles))[:-1], 2**63 - 1]
    return [
        entries.filter(col("owner").between(low + 1, high))
        for low, high in pairwise(boundaries)
    ]


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    line_bounds = lines.offsets.to_numpy()
    bounds = np.searchsorted(eligible_idx, line_bounds)
    hashes = map(
        xxhash.xxh3_128_digest, keys.take(eligible_idx).cast(pa.binary()).to_pylist()
    )
    return to_struct_list_array(
        bounds,
        line_no=eligible_idx - np.repeat(line_bounds[:-1], np.diff(bounds)),
        hash=pa.array(hashes, pa.binary()),
    )
