"""A versioned Parquet table store with atomic multi-table commits.

Each write goes to a new directory, called a part. A versioned manifest, written last, lists the
parts of every table, and readers use the latest manifest. A load therefore writes only its new
rows, and uncommitted files from an interrupted load are never visible. Files are never overwritten
and are deleted only by `expire`. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from itertools import batched
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tickerstar.functions.sql import null_safe_in, comma_join, quoted
from tickerstar.model import Table, TableSource
from tickerstar.operators.sets import union_all
from tickerstar.operators.sizing import cache_size, row_bytes
from tickerstar.session import parallel_map
from tickerstar.sources.files import FileSystem
from tickerstar.sources.parquet import (
    empty_table,
    empty_table_sql,
    read_parquet,
    write_parquet,
)
from tickerstar.sources.scratch import materialize, working_folder

# Paths of the parts and manifests written by this process. No other path is ever deleted.
_written_here: set[str] = set()


class ConcurrentLoadError(RuntimeError):
    """Another load published a version after this one had opened the store."""


class MissingVersionError(LookupError):
    """The requested version was never published or has expired."""


@dataclass
class _Part:
    """Metadata for one data directory. If `superseded`, some of its periods are logically deleted.

    `files` maps each period to a flat list of inclusive (first, last) file number ranges. `n_bytes`
    is the in-memory size of the rows, for which compressed file size is a poor estimate.
    """

    folder: str
    highest_key: int | None
    periods: list[str | None]
    superseded: bool = False
    files: dict[str, list[int]] = field(default_factory=dict)
    n_rows: int | None = None
    n_bytes: int | None = None


@dataclass
class _ManifestEntry:
    """Manifest metadata for one table."""

    columns: dict[str, str] = field(default_factory=dict)
    period: str | None = None
    highest_key: int | None = None
    parts: list[_Part] = field(default_factory=list)


class TableStore:
    """A published version of the store at `path` (default: latest) plus uncommitted changes.

    Changes become visible to other readers only after `publish`. `marks` holds named progress
    markers that jobs commit together with the tables. Different tables may be written from
    different threads.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        manifest = self._manifest(version)
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._views: dict[str, str] = manifest.get("views", {})
        self._entries = {
            name: _ManifestEntry(
                **entry | {"parts": [_Part(**part) for part in entry["parts"]]}
            )
            for name, entry in manifest.get("tables", {}).items()
        }
        self._published = self._contents()
        self._scans: dict[tuple, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        return self.read(table)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._entries

    def require(self, *tables: Table) -> Self:
        """Raise if any table is missing. Without this check, a missing table reads as empty."""
        if missing := [table.name for table in tables if table not in self]:
            raise FileNotFoundError(
                f"no store at {self.path} has {comma_join(missing)}"
            )
        return self

    def definitions(self) -> list[Table]:
        """Return the definition of every table, built from its stored schema."""
        return [
            Table(
                name,
                comma_join(map(" ".join, entry.columns.items())),
                period=entry.period,
            )
            for name, entry in self._entries.items()
        ]

    def snapshot(self) -> Self:
        """Return a snapshot for reading the tables, isolated from later writes to this instance."""
        store_copy = copy(self)
        store_copy._entries = deepcopy(self._entries)
        return store_copy

    def is_empty(self, table: Table) -> bool:
        return not self._entry(table).parts

    def next_key(self, table: Table, first: int = 0) -> int:
        """Return the maximum key since the last truncation plus one, or `first` if there is none."""
        max_key = self._entry(table).highest_key
        return first if max_key is None else max_key + 1

    def periods(self, table: Table, min_key: int | None = None) -> set[str | None]:
        """Return the table's periods as strings, optionally only for parts with keys >= `min_key`."""
        parts = self._parts_from(table, min_key)
        if parts and not self._entry(table).period:
            return _period_labels(
                collect_periods(table, self._read_parts(table, parts))
            )
        return {period for part in parts for period in part.periods}

    def read(
        self, table: Table, periods: Collection[object] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given periods, pruning files that do not contain them."""
        entry = self._entry(table)
        if periods is None:
            return self._read_parts(table, entry.parts)
        labels = _period_labels(periods)
        parts = [
            part for part in entry.parts if not entry.period or labels & {*part.periods}
        ]
        return self._read_parts(table, parts, labels).filter(
            _period_predicate(table, labels)
        )

    def read_from(self, table: Table, min_key: int) -> DataFrame:
        """Read rows with a key >= `min_key`, i.e. those added by later loads."""
        df = self._read_parts(table, self._parts_from(table, min_key))
        return df.filter(f"{table.key} >= {min_key}")

    def without_known_keys(self, table: Table, df: DataFrame) -> DataFrame:
        """Drop rows with existing keys, skipping the anti join if all exceed the stored maximum."""
        if self.is_empty(table):
            return df
        (min_key,) = df.selectExpr(f"min({table.key})").first()
        if min_key is None or min_key >= self.next_key(table):
            return df
        return df.join(self.read_from(table, min_key), table.key, "left_anti")

    def create(self, *tables: Table) -> Self:
        """Create missing tables. Existing tables keep their rows and types but may gain columns."""
        for table in tables:
            entry = self._entries.setdefault(
                table.name, _ManifestEntry(period=self._layout(table))
            )
            columns = entry.columns | table.types
            if not entry.columns.items() <= columns.items():
                raise TypeError(
                    f"{table.name} is stored with other column types: {entry.columns}"
                )
            entry.columns = columns
        return self

    def append(
        self, table: Table, df: DataFrame, is_clustered: bool = False
    ) -> DataFrame:
        """Append `df`, matching columns by name, and return its rows read back from the new files.

        Rows are first clustered by period unless `is_clustered` is set. Small periods then share
        a file, while large ones are split across several.
        """
        entry = self.create(table)._entry(table)
        df = self._shaped(table, df)
        if entry.period and not is_clustered:
            df = df.withColumn("_period", expr(entry.period)).hint(
                "rebalance", "_period"
            )
            df = df.sortWithinPartitions("_period").drop("_period")
        part = self._write_part(table, df, entry.period)
        if not part.n_rows:
            return empty_table(self.spark, table)
        entry.parts.append(part)
        entry.highest_key = max(
            {entry.highest_key, part.highest_key} - {None}, default=None
        )
        return self._read_parts(table, [part])

    def discard(self, table: Table, periods: Collection[object] | None = None) -> None:
        """Delete all rows or the given periods without rewriting files. Keys are not reused."""
        entry = self.create(table)._entry(table)
        if periods is None:
            entry.parts = []
            return
        if not entry.period:
            raise ValueError(f"{table.name} is not stored by period")
        dropped_periods = _period_labels(periods)
        for part in entry.parts:
            part.superseded |= not dropped_periods.isdisjoint(part.periods)
            part.periods = [
                period for period in part.periods if period not in dropped_periods
            ]
        entry.parts = [part for part in entry.parts if part.periods]

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[object] | None = None
    ) -> DataFrame:
        """Overwrite the table or the given periods with `df`, which may be derived from the table."""
        self.discard(table, periods)
        return self.append(table, df)

    def truncate(self, *tables: Table) -> Self:
        """Delete all rows and reset the key sequences, keeping the table definitions."""
        for table in tables:
            self.discard(table)
            self._entry(table).highest_key = None
        return self

    def copy_from(self, source: TableSource, tables: Iterable[Table]) -> Self:
        """Overwrite the tables with their contents in `source`, without validation."""

        def copy_table(table: Table) -> None:
            source_df = source[table]
            self.truncate(table).append(table, source_df)

        parallel_map(self.spark, tables, copy_table)
        return self

    def consolidate(self, recent_only: bool = False) -> Self:
        """Compact each table into a single part.

        With `recent_only`, skip leading parts that are larger than all later parts combined. Run
        regularly, this keeps both the part count and write amplification logarithmic.
        """

        def compact_table(table: Table) -> None:
            parts, n_skipped = self._entry(table).parts, 0
            row_counts = [part.n_rows or 0 for part in parts]
            while (
                recent_only and row_counts[1:] and row_counts.pop(0) > sum(row_counts)
            ):
                n_skipped += 1
            if len(parts) - n_skipped > 1:
                df = self._read_parts(table, parts[n_skipped:])
                if not table.period:
                    df = df.hint("rebalance", table.key).sortWithinPartitions(table.key)
                del parts[n_skipped:]
                self.append(table, df)

        parallel_map(self.spark, self.definitions(), compact_table)
        return self

    def restore(self, version: int) -> Self:
        """Republish an earlier version's tables, keys and marks as a new one, without copying data."""
        target = TableStore(self.spark, self.path, version)
        self._entries, self.marks = target._entries, target.marks | {
            "restored from": version
        }
        return self.publish()

    def offer_views(self, database: str, tables: Iterable[Table]) -> Self:
        """Publish and register `database.TABLE` catalog views, which every publish then refreshes."""
        self._views |= {f"{database}.{table.name}": table.ddl for table in tables}
        return self.publish()

    def publish(self) -> Self:
        """Atomically commit all pending changes. No version is created if nothing has changed.

        Views are always refreshed to point at the published files, so a session can register
        missing views by opening the store and publishing without changes.
        """
        contents = self._contents()
        if contents != self._published:
            version = self.version + 1
            try:
                self._write_record(
                    f"{version:012}.json", {"version": version, **contents}
                )
            except FileExistsError as error:
                raise ConcurrentLoadError(
                    f"{self.path} already has version {version}"
                ) from error
            self.version, self._published = version, contents
        for name, ddl in self._views.items():
            self._point_view(name, ddl)
        return self

    def expire(self, keep: int = 1) -> list[str]:
        """Expire all but the latest `keep` versions and delete unreferenced files.

        Only files written by this process are deleted. Other unreferenced paths are returned for
        the store's owner to clean up. Versions are marked as expired before any file is deleted,
        so an interrupted run leaves every readable version intact.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        oldest = self._oldest_version()
        if self.version - keep >= oldest:
            oldest = self.version - keep + 1
            self._write_record(f"{oldest:012}.oldest", {})

        filenames = self._files.names(f"{self.path}/_versions")
        retained = [
            self._manifest(int(n[:12]))
            for n in filenames
            if _is_manifest_at_or_after(n, oldest)
        ]
        referenced = {
            part["folder"]
            for manifest in (*retained, self._contents())
            for entry in manifest["tables"].values()
            for part in entry["parts"]
        }
        unreferenced = [
            f"_versions/{name}" for name in filenames if name < f"{oldest:012}"
        ] + [
            f"{table}/{name}"
            for table in self._entries
            for name in self._files.names(f"{self.path}/{table}")
            if re.fullmatch("[0-9a-f]{32}", name)
            and f"{table}/{name}" not in referenced
        ]
        paths = {f"{self.path}/{name}" for name in unreferenced}
        owned_paths = _written_here & paths
        for path in owned_paths:
            self._files.remove(path)
        _written_here.difference_update(owned_paths)
        return sorted(paths - owned_paths)

    def _layout(self, table: Table) -> str | None:
        return table.period

    def _shaped(self, table: Table, df: DataFrame) -> DataFrame:
        return df.selectExpr(*table.casts)

    def _write(self, df: DataFrame, path: str) -> None:
        write_parquet(df, path)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return read_parquet(self.spark, table, *paths)

    def _entry(self, table: Table) -> _ManifestEntry:
        return self._entries.get(table.name, _ManifestEntry())

    def _parts_from(self, table: Table, min_key: int | None) -> list[_Part]:
        parts = self._entry(table).parts
        return (
            parts if min_key is None else [p for p in parts if p.highest_key >= min_key]
        )

    def _manifest(self, version: int | None) -> dict:
        if version is None:
            path = self._files.last_file(f"{self.path}/_versions", ".json")
        else:
            path = f"{self.path}/_versions/{version:012}.json"
            if version < self._oldest_version() or not self._files.exists(path):
                raise MissingVersionError(f"{self.path} has no version {version}")
        return json.loads(self._files.read_text(path)) if path else {}

    def _oldest_version(self) -> int:
        marker = self._files.last_file(f"{self.path}/_versions", ".oldest")
        return int(marker.removesuffix(".oldest")[-12:]) if marker else 1

    def _write_record(self, filename: str, contents: dict) -> None:
        path = f"{self.path}/_versions/{filename}"
        self._files.write_new_text(path, json.dumps(contents))
        _written_here.add(path)

    def _write_part(
        self, table: Table, df: DataFrame, period_expr: str | None
    ) -> _Part:
        """Write a new part and collect its manifest statistics in the same pass."""
        metrics = ["count(*) AS n_rows"]
        if table.types[table.key] == "bigint":
            metrics.append(f"max({table.key}) AS highest_key")
        if period_expr:
            pairs = f"collect_set(struct(_file, {period_expr}))"
            metrics.append(
                f"CAST({pairs} AS array<struct<file: int, period: string>>) AS found"
            )
        else:
            metrics.append(f"sum({row_bytes(table.types.items())}) AS n_bytes")
        observation = Observation()
        part_dir = f"{table.name}/{uuid4().hex}"
        observed_df = df.selectExpr("*", "spark_partition_id() AS _file").observe(
            observation, expr(f"to_json(struct({comma_join(metrics)})) AS summary")
        )
        _written_here.add(f"{self.path}/{part_dir}")
        self._write(observed_df.drop("_file"), f"{self.path}/{part_dir}")

        stats = json.loads(observation.get["summary"])
        file_ranges: dict[str | None, list[int]] = {}
        for pair in sorted(stats.pop("found", []), key=lambda pair: pair["file"]):
            bounds = file_ranges.setdefault(pair.get("period"), [])
            file_number = pair["file"]
            if bounds[-1:] == [file_number - 1]:
                bounds[-1] = file_number
            else:
                bounds += [file_number, file_number]
        files = {str(period): ranges for period, ranges in file_ranges.items()}
        return _Part(
            part_dir,
            stats.pop("highest_key", None),
            list(file_ranges),
            files=files,
            **stats,
        )

    def _read_parts(
        self, table: Table, parts: list[_Part], periods: set[str | None] | None = None
    ) -> DataFrame:
        intact_parts = [part for part in parts if not part.superseded]
        scans = [self._open(table, intact_parts, periods)] if intact_parts else []
        for part in parts:
            if part.superseded:
                scan = self._open(
                    table, [part], {*part.periods} if periods is None else periods
                )
                scans.append(scan.filter(_period_predicate(table, part.periods)))
        return (
            union_all(scans) if scans else cache_size(empty_table(self.spark, table), 0)
        )

    def _open(
        self, table: Table, parts: list[_Part], periods: set[str | None] | None
    ) -> DataFrame:
        """Return a memoized scan. Parts are immutable, so their files need listing only once."""
        paths = [self._pattern(part, periods) for part in parts]
        if (table, *paths) not in self._scans:
            self._scans[table, *paths] = scan = self._scan(table, paths)
            if all(part.n_bytes for part in parts):
                cache_size(scan, sum(part.n_bytes for part in parts))
        return self._scans[table, *paths]

    def _pattern(self, part: _Part, periods: set[str | None] | None) -> str:
        """Return the part's directory, or a glob matching only its files for the given periods."""
        part_dir = f"{self.path}/{part.folder}"
        if periods is None or not part.files:
            return part_dir
        matched = periods.intersection(part.periods)
        ranges = (
            bounds
            for period in matched
            for bounds in batched(part.files[str(period)], 2)
        )
        numbers = sorted(
            {number for first, last in ranges for number in range(first, last + 1)}
        )
        return f"{part_dir}/part-{{{','.join(f'{number:05}' for number in numbers)}}}-*"

    def _point_view(self, view_name: str, ddl: str) -> None:
        database, _, table_name = view_name.rpartition(".")
        entry = self._entries.get(table_name, _ManifestEntry())
        table = Table(table_name, ddl, period=entry.period)

        def build_select(part_glob: str) -> str:
            return f"SELECT {comma_join(table.columns)} FROM parquet.`{self.path}/{part_glob}`"

        intact_dirs = ",".join(
            part.folder for part in entry.parts if not part.superseded
        )
        selects = [
            (
                build_select(f"{{{intact_dirs}}}")
                if intact_dirs
                else empty_table_sql(table)
            )
        ] + [
            f"{build_select(part.folder)} WHERE {_period_predicate(table, part.periods)}"
            for part in entry.parts
            if part.superseded
        ]
        location = quoted(f"{self.path}/_views")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(selects)}"
        )

    def _contents(self) -> dict:
        tables = {name: asdict(entry) for name, entry in self._entries.items()}
        return {"marks": dict(self.marks), "views": dict(self._views), "tables": tables}


def collect_periods(table: Table, df: DataFrame) -> list[object]:
    """Collect the distinct periods in `df`. Cardinality is bounded by the calendar or a constant."""
    return [period for (period,) in df.selectExpr(table.period).distinct().collect()]


def rewrite_periods(
    store: TableStore,
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the affected periods with `merge_fn` applied to their existing rows plus updates."""
    with working_folder(store.spark) as work_dir:
        updates_df = materialize(updates_df, work_dir)
        periods = collect_periods(table, updates_df)
        store.replace(
            table, merge_fn(store.read(table, periods).unionByName(updates_df)), periods
        )


def _is_manifest_at_or_after(filename: str, min_version: int) -> bool:
    return filename.endswith(".json") and filename >= f"{min_version:012}"


def _period_labels(periods: Iterable[object]) -> set[str | None]:
    return {None if period is None else str(period) for period in periods}


def _period_predicate(table: Table, periods: Iterable[object]) -> str:
    return null_safe_in(table.period, table.types.get(table.period, "string"), periods)
