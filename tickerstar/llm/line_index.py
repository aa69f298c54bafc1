"""An index of previously seen line hashes, stored as tiered sorted runs as in an LSM tree.

A run is a Parquet table of `hash` and `owner`, bucketed and sorted by hash, so Spark can sort-merge
join a batch against it without shuffling or sorting the run. Each batch adds a level 0 run; when a
level reaches `fanout` runs they are compacted into one run at the next level. Both the number of
runs and the write amplification therefore grow logarithmically with the batch count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickerstar.functions.sql import quoted
from tickerstar.llm.frames import setting
from tickerstar.sources.files import FileSystem

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class LineIndex:
    """A persistent line hash index at `path`, either new or written by an earlier application.

    A run is committed only once a manifest lists it, so a failed batch leaves the index unchanged.
    `buckets` is fixed by the first batch and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._files = FileSystem(spark, path)
        self.spark, self.path, self.fanout = spark, self._files.qualified(path), fanout
        manifest_path = self._files.last_file(f"{path}/_manifests", ".json")
        state = (
            json.loads(self._files.read_text(manifest_path)) if manifest_path else {}
        )
        default_buckets = buckets or int(spark.conf.get(_SHUFFLE_PARTITIONS))
        self.version: int = state.get("version", 0)
        self.buckets: int = state.get("buckets", default_buckets)
        self.levels: list[list[str]] = state.get("levels", [[]])
        self._written: set[str] = set()

    @contextmanager
    def merging(self) -> Iterator[None]:
        """Temporarily match shuffle partitions to the buckets and enable sorted bucket scans."""
        with (
            setting(self.spark, _SHUFFLE_PARTITIONS, str(self.buckets)),
            # Spark would treat a union of runs as already bucketed, yet scan each run separately.
            setting(self.spark, "spark.sql.unionOutputPartitioning", "false"),
            setting(
                self.spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
            ),
        ):
            yield

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes in `lines` not indexed under another owner, with their minimum owner.

        This is idempotent: a replayed batch is not filtered out by its own index entries.
        """
        unseen_hashes = lines.groupBy("hash").agg(F.min("owner").alias("owner"))
        has_other_owner = expr("hash = seen AND owner <> holder")
        for run in (run for level in reversed(self.levels) for run in level):
            indexed_hashes = self._read(run).toDF("seen", "holder").hint("merge")
            unseen_hashes = unseen_hashes.join(
                indexed_hashes, has_other_owner, "left_anti"
            )
        return unseen_hashes

    def admit(self, lines: DataFrame) -> DataFrame:
        """Commit a batch's `unseen` hashes as a new run and return them.

        The result stays readable until `release_compacted` deletes the run.
        """
        with self.merging():
            run = self._write(self.unseen(lines))
            levels = self._compacted([[*self.levels[0], run], *self.levels[1:]])
        state = {"version": self.version + 1, "buckets": self.buckets, "levels": levels}
        manifest_path = f"{self.path}/_manifests/{state['version']:012}.json"
        self._files.write_new_text(manifest_path, json.dumps(state))
        self.version, self.levels = state["version"], levels
        return self._read(run)

    def release_compacted(self) -> None:
        """Delete the runs that this instance wrote and has since compacted."""
        for run in self._written.difference(*self.levels):
            self._files.remove(f"{self.path}/{run}")
            self._written.remove(run)

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        lowest_level, *higher_levels = levels
        if len(lowest_level) < self.fanout:
            return levels
        rows = reduce(DataFrame.union, map(self._read, lowest_level))
        merged_run = self._write(rows.repartition(self.buckets, "hash").distinct())
        next_level, *remaining_levels = higher_levels or [[]]
        return [[], *self._compacted([[*next_level, merged_run], *remaining_levels])]

    def _write(self, df: DataFrame) -> str:
        run = f"line_run_{uuid4().hex}"
        self._written.add(run)
        writer = (
            df.write.format("parquet").bucketBy(self.buckets, "hash").sortBy("hash")
        )
        writer.saveAsTable(run, path=f"{self.path}/{run}")
        self.spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        """Read a run through a short-lived external table.

        Spark gets bucketing metadata only from its catalog.
        """
        table = f"line_run_{uuid4().hex}"
        location = quoted(f"{self.path}/{run}")
        self.spark.sql(
            f"CREATE TABLE {table} (hash binary, owner bigint) USING parquet CLUSTERED BY (hash) "
            f"SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION {location}"
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")
