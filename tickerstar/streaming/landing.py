"""Stream from a landing directory and apply each micro-batch to a table store exactly once.

Each job takes a streaming DataFrame and a store path and returns a `DataStreamWriter`, so the caller
sets the trigger and starts the query. Arbitrarily late data must be processed, which rules out
watermarks. Where streaming state would therefore be unbounded, the job uses its output table as
state, and each micro-batch reads only the affected dates.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerstar.functions.sql import comma_join
from tickerstar.model import Table
from tickerstar.session import parallel_map
from tickerstar.sources.files import FileSystem
from tickerstar.sources.scratch import working_folder
from tickerstar.sources.store import TableStore

# Streams periodically compact small parts and expire old versions, but retain this many versions
# for slow readers.
KEPT_VERSIONS = 20

_MIN_ROWS_PER_FILE = 20_000


def read_landing(
    spark: SparkSession,
    table: Table,
    landing_dir: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir` with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(landing_dir)


def each_batch(
    stream_df: DataFrame,
    path: str,
    name: str,
    batch_fn: Callable[[DataFrame, TableStore], object],
) -> DataStreamWriter:
    """Apply each micro-batch to the store at `path` with `batch_fn`, then publish the changes.

    Spark replays the last batch after a crash. The batch ID is committed with the tables, so an
    already committed batch is skipped. The checkpoint is saved inside the store, under `name`.
    """
    progress_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, path)
        if batch_id <= store.marks.get(progress_key, -1):
            # A stateful query commits its state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_fn(batch_df, store)
        store.marks[progress_key] = batch_id
        store.publish()
        if batch_id and batch_id % KEPT_VERSIONS == 0:
            store.consolidate(recent_only=True).publish().expire(KEPT_VERSIONS)

    checkpoint = f"{path}/_streams/{name}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def replay_as_stream(
    df: DataFrame,
    table: Table,
    job: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = 3,
) -> None:
    """Replay a stored table through a new streaming job as micro-batches in key order.

    The query is stopped before the last batch and restarted from its checkpoint.
    """
    spark = df.sparkSession
    percentiles = comma_join(f"{index / n_batches}D" for index in range(1, n_batches))
    split_points, n_rows = df.selectExpr(
        f"percentile_approx({table.key}, array({percentiles}), 100)", "count(*)"
    ).first()
    bounds = list(pairwise([None, *(split_points or [0] * (n_batches - 1)), None]))
    # Target one file per core in each batch.
    n_files = n_batches * spark.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_ROWS_PER_FILE, n_rows // n_files + 1)

    def write_batch(index: int) -> None:
        batch_df = df.filter(_range_predicate(table.key, *bounds[index]))
        batch_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{work_dir}/{index}"
        )

    with working_folder(spark) as work_dir:
        fs = FileSystem(spark, work_dir)
        landing_dir = f"{work_dir}/landing"
        fs.make_folder(landing_dir)
        parallel_map(spark, range(n_batches), write_batch)
        for batch_indices in (range(n_batches - 1), [n_batches - 1]):
            query = job(read_landing(spark, table, landing_dir)).start()
            try:
                for index in batch_indices:
                    fs.move(f"{work_dir}/{index}", f"{landing_dir}/{index}")
                    query.processAllAvailable()
            finally:
                query.stop()


def _range_predicate(
    column: str, min_exclusive: int | None, max_inclusive: int | None
) -> str:
    predicate = "true" if min_exclusive is None else f"{column} > {min_exclusive}"
    return (
        predicate
        if max_inclusive is None
        else f"{predicate} AND {column} <= {max_inclusive}"
    )
