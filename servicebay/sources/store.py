"""Parquet tables with atomic commits.

A job writes its rows to new folders and then publishes one small manifest that lists the folders
of every table. A job that fails before publishing leaves the tables unchanged. Files are never
overwritten or deleted, so a DataFrame keeps reading the snapshot it was opened on. Only one
application may write to a store at a time.
"""

import copy
import json
import os
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from servicebay.operators.clustering import cluster_rows
from servicebay.parallel import run_in_parallel
from servicebay.sources.files import Folder
from servicebay.sources.scratch import scratch_path

MANIFESTS = "_manifests"

# Once a table has this many folders, writes also compact the small ones.
COMPACTION_FOLDER_THRESHOLD = 8

# A page is the smallest unit of data skipping. Clustered tables use a tenth of the default rows.
CLUSTERED_PAGE_ROWS = 2_000


@dataclass(frozen=True)
class Write:
    """A pending write to a table.

    `key` lists the primary key columns. With `is_checked`, the caller guarantees that keys are
    unique, both within `rows` and against the rows that remain in the table.

    `cluster_by` gives a key and an optional date to sort by (see `clustering`). It is saved in the
    manifest and also applied to later rewrites. `metrics` are named integer aggregates that are
    computed during the write and stored with the table.
    """

    table: str
    rows: DataFrame
    key: Sequence[str] = ()
    is_checked: bool = False
    cluster_by: Sequence[str] = field(default=(), kw_only=True)
    metrics: Mapping[str, Column] = field(default_factory=dict, kw_only=True)


@dataclass(frozen=True)
class Replace(Write):
    """Overwrite the whole table."""

    partition_by: Sequence[str] = ()


class Append(Write):
    """Append rows to the table."""


class Upsert(Write):
    """Insert or replace rows by key. Keys must be unique and non-null."""


@dataclass(frozen=True)
class Patch(Write):
    """Replace the given `files` of the table with new rows. Created by `Store.patch`."""

    files: Sequence[str] = ()
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class ManifestEntry:
    """Manifest metadata for one table. `retired` lists the files replaced by patches."""

    schema: dict
    key: list[str]
    folders: list[str]
    upserts: list[str] = field(default_factory=list)
    stamp: str | None = None
    is_checked: bool = False
    partition_by: list[str] = field(default_factory=list)
    cluster_by: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    metrics: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def is_one_folder(self) -> bool:
        return len(self.folders) == 1 and not self.upserts and not self.retired


Transform = Callable[[DataFrame], DataFrame]


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.folder = Folder(spark, os.fspath(root))
        self._publishing = threading.Lock()
        self._is_draft = False
        manifest_files = [
            name for name in self.folder.names(MANIFESTS) if name.endswith(".json")
        ]
        self._version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        manifest = (
            self.folder.read_text(_manifest_name(self._version))
            if manifest_files
            else "{}"
        )
        self._entries = {
            name: ManifestEntry(**entry) for name, entry in json.loads(manifest).items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self._entries

    def names(self) -> list[str]:
        return sorted(self._entries)

    def key(self, table: str) -> list[str]:
        return self._entries[table].key

    def folders(self, table: str) -> list[str]:
        """Return the table's `paths`, relative to the store root."""
        return self._entries[table].folders + self._entries[table].upserts

    def paths(self, table: str) -> list[str]:
        """Return the folder paths of the table's current version, excluding older folders."""
        return [self.folder / name for name in self.folders(table)]

    def has_upserts(self, table: str) -> bool:
        """Return whether the table has upserts that must be merged on read."""
        return bool(self._entries[table].upserts)

    def metrics(self, table: str) -> dict[str, int]:
        """Return the metrics observed during the table's last write."""
        return self._entries[table].metrics

    def is_checked(self, table: str) -> bool:
        """Return whether every write guaranteed unique keys, so the table has no duplicates."""
        return table in self and self._entries[table].is_checked

    def is_stamped(self, table: str, stamp: str) -> bool:
        """Return whether the table's last write had this idempotency stamp, so reruns can skip it."""
        return table in self and self._entries[table].stamp == stamp

    def read(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"the store at {self.folder.path} has no table {table!r}")
        return self._merged(self._entries[table])

    def read_folder(self, table: str, folder: str) -> DataFrame:
        return self._scan(self._entries[table], folder)

    def commit(
        self, *writes: Write, drop: Iterable[str] = (), stamp: str | None = None
    ) -> None:
        """Drop the given tables and then apply the writes, in one atomic commit."""
        dropped = set(drop)
        change_counts = Counter([*dropped, *(write.table for write in writes)])
        plans = [
            self._merging(write) if change_counts[write.table] == 1 else (write, [])
            for write in writes
        ]
        results = run_in_parallel(
            self.spark, self._write, [write for write, _ in plans]
        )
        with self._publishing:
            entries = {
                name: entry
                for name, entry in self._entries.items()
                if name not in dropped
            }
            for (write, superseded), (folder, metrics) in zip(plans, results):
                previous_entry = entries.get(write.table)
                if stamp and previous_entry and previous_entry.stamp == stamp:
                    metrics = metrics or previous_entry.metrics
                entry = _apply_write_to_entry(previous_entry, write, folder, superseded)
                entries[write.table] = replace(entry, stamp=stamp, metrics=metrics)
            self._adopt(entries)

    def restamp(self, table: str, stamp: str) -> None:
        """Mark the table as up to date for `stamp` without rewriting its data."""
        with self._publishing:
            self._adopt(
                self._entries | {table: replace(self._entries[table], stamp=stamp)}
            )

    @contextmanager
    def all_at_once(self) -> Iterator["Store"]:
        """Open a transaction: yield a draft store whose commits publish atomically on success."""
        draft = copy.copy(self)
        base_version = self._version
        draft._is_draft = True
        yield draft
        with self._publishing:
            if self._version != base_version:
                raise RuntimeError(
                    f"the store at {self.folder.path} changed beside its draft"
                )
            self._adopt(draft._entries)

    def patch(
        self,
        table: str,
        row_filter: Transform,
        transform: Transform,
        *,
        regroup: bool = True,
    ) -> Write:
        """Build a write that applies `transform` only to files with rows matching `row_filter`.

        `row_filter` must preserve extra columns. `transform` receives all rows of those files and
        must leave unmatched rows unchanged. It may add or drop rows, but keys must stay unique.
        If most files match, the whole table is rewritten to keep the manifest small.
        Set `regroup=False` to skip the shuffle if `transform` keeps each partition's rows together.
        """
        entry = self._entries[table]
        files = self._files(entry, *entry.folders)
        matched_files = (
            files
            if entry.upserts or len(files) < 2
            else self._files_with(entry, row_filter)
        )
        is_full_rewrite = len(matched_files) + len(entry.retired) > len(files) - len(
            matched_files
        )
        df = transform(
            self.read(table)
            if is_full_rewrite
            else self._scan_paths(entry, matched_files)
        )
        df = df.select(entry.columns.names)
        if entry.partition_by and regroup:
            df = df.hint("rebalance", *entry.partition_by)
        if is_full_rewrite:
            return Replace(table, df, entry.key, entry.is_checked, entry.partition_by)
        return Patch(
            table, df, entry.key, entry.is_checked, matched_files, entry.partition_by
        )

    def compact(self, table: str) -> None:
        """Rewrite the whole table into fewer files. Writes compact small folders automatically."""
        entry = self._entries[table]
        df = self.read(table)
        df = df if entry.cluster_by else df.hint("rebalance", *entry.partition_by)
        overwrite = Replace(table, df, entry.key, entry.is_checked, entry.partition_by)
        self.commit(overwrite, stamp=entry.stamp)

    def _files(self, entry: ManifestEntry, *folders: str) -> list[str]:
        """List the non-retired files in `folders`, relative to the store root."""
        uris = self._scan_paths(entry, folders).inputFiles()
        return sorted(
            {_to_relative_path(uri, folders) for uri in uris} - set(entry.retired)
        )

    def _files_with(self, entry: ManifestEntry, row_filter: Transform) -> list[str]:
        file_col = col("_metadata.file_path").alias("_file")
        df = self._scan(entry, *entry.folders, also=[file_col])
        uris = row_filter(df).select("_file").distinct().collect()
        return sorted(_to_relative_path(uri, entry.folders) for (uri,) in uris)

    def _scan(
        self, entry: ManifestEntry, *folders: str, also: Sequence[Column] = ()
    ) -> DataFrame:
        patched = [
            name
            for name in folders
            if any(file.startswith(name) for file in entry.retired)
        ]
        unpatched = [name for name in folders if name not in patched]
        return self._scan_paths(
            entry, unpatched + (patched and self._files(entry, *patched)), also
        )

    def _scan_paths(
        self, entry: ManifestEntry, paths: Sequence[str], also: Sequence[Column] = ()
    ) -> DataFrame:
        """Read the given folders and files of a table."""

        def scan(names: Sequence[str], **options: str) -> DataFrame:
            reader = self.spark.read.schema(entry.columns).options(**options)
            df = reader.parquet(*(self.folder / name for name in names))
            return df.select(*entry.columns.names, *also)

        if not paths:
            return scan(entry.folders[:1]).limit(0)
        if not entry.partition_by:
            return scan(paths)
        # Spark's partition discovery supports only one base path per read.
        scans = [
            scan(subpaths, basePath=self.folder / root)
            for root in entry.folders + entry.upserts
            if (subpaths := [path for path in paths if path.startswith(root)])
        ]
        return reduce(DataFrame.unionByName, scans)

    def _merged(self, entry: ManifestEntry, *pending_upserts: DataFrame) -> DataFrame:
        base_df = self._scan(entry, *entry.folders)
        if not entry.upserts and not pending_upserts:
            return base_df
        latest_df = self._latest(entry, entry.upserts, *pending_upserts)
        return (
            base_df.join(latest_df, entry.key, "left_anti")
            .select(base_df.columns)
            .unionByName(latest_df)
        )

    def _latest(
        self, entry: ManifestEntry, folders: Sequence[str], *pending_upserts: DataFrame
    ) -> DataFrame:
        """Return the latest row for each key across the given stored and pending upserts."""
        upserts = [*(self._scan(entry, folder) for folder in folders), *pending_upserts]
        sequenced = [
            upsert.withColumn("_turn", lit(seq)) for seq, upsert in enumerate(upserts)
        ]
        latest_row = max_by(struct(*upserts[0].columns), "_turn").alias("row")
        return (
            reduce(DataFrame.unionByName, sequenced)
            .groupBy(entry.key)
            .agg(latest_row)
            .select("row.*")
        )

    def _merging(self, write: Write) -> tuple[Write, list[str]]:
        """Plan compaction and clustering; return the final write and the folders it supersedes."""
        if (entry := self._entries.get(write.table)) is None:
            return write, []
        if isinstance(write, Patch):
            remaining_files = set(self._files(entry, *entry.folders)) - set(write.files)
            superseded = [
                name
                for name in entry.folders
                if not any(f.startswith(name) for f in remaining_files)
            ]
        else:
            write, superseded = self._with_small_folders(entry, write)
        is_rewrite = superseded or isinstance(write, Replace | Patch)
        if (
            is_rewrite
            and not write.cluster_by
            and set(entry.cluster_by) <= set(write.rows.columns)
        ):
            write = replace(write, cluster_by=entry.cluster_by)
        return write, superseded

    def _with_small_folders(
        self, entry: ManifestEntry, write: Write
    ) -> tuple[Write, list[str]]:
        """Compact the table's newest folders into `write`; return it with those folders' names.

        Compaction starts at the oldest folder no larger than all later ones combined. This keeps
        the folder count low and limits write amplification: each rewrite at least doubles the size.
        """
        folders = entry.folders + entry.upserts
        if isinstance(write, Replace) or len(folders) < COMPACTION_FOLDER_THRESHOLD:
            return write, []
        _validate_write_compatibility(entry, write)
        folders = entry.folders if isinstance(write, Append) else folders
        sizes = [self.folder.signature(name)[0] for name in folders]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        superseded = folders[next(start_indices, len(folders)) :]
        if not superseded:
            return write, []
        if isinstance(write, Append):
            df = self._scan(entry, *superseded).unionByName(write.rows)
            df = df if entry.cluster_by else df.hint("rebalance")
        elif superseded[0] in entry.upserts:
            df = self._latest(entry, superseded, write.rows)
        else:
            df = self._merged(entry, write.rows)
            return (
                Replace(write.table, df, write.key, partition_by=entry.partition_by),
                superseded,
            )
        return replace(write, rows=df), superseded

    def _write(self, write: Write) -> tuple[str, dict[str, int]]:
        folder = f"{write.table}/{uuid.uuid4().hex}"
        return folder, self._save(write, folder)

    def _save(self, write: Write, folder: str) -> dict[str, int]:
        df, options = write.rows, {}
        if write.cluster_by:
            df = cluster_rows(df, *write.cluster_by)
            options = get_lookup_write_options(write.key)
        with observing(df, write) as (observed_df, metrics):
            writer = observed_df.write.options(**options).partitionBy(
                _partition_columns(write)
            )
            writer.parquet(self.folder / folder)
        return metrics

    def _adopt(self, entries: dict[str, ManifestEntry]) -> None:
        if self._is_draft:
            self._entries = entries
        else:
            self._publish(entries)

    def _publish(self, entries: dict[str, ManifestEntry]) -> None:
        staging_path = f"{MANIFESTS}/{uuid.uuid4().hex}.draft"
        manifest = {name: asdict(entry) for name, entry in entries.items()}
        self.folder.write_text(staging_path, json.dumps(manifest))
        # Fails if another writer has published since this store was opened.
        self.folder.rename(staging_path, _manifest_name(self._version + 1))
        self._version, self._entries = self._version + 1, entries


Location = Store | str | os.PathLike | None


def open_store(spark: SparkSession, location: Location) -> Store:
    """Open the store at `location`. None opens a temporary store, which makes the job a dry run."""
    if isinstance(location, Store):
        return location
    return Store(spark, scratch_path(spark) if location is None else location)


@contextmanager
def observing(
    rows: DataFrame, write: Write
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield the DataFrame to write and a dict that is filled with the write's metrics on exit.

    Don't shuffle before writing: Spark counts retried tasks exactly once only in the final stage.
    """
    observation, metrics = Observation(), {}
    aggregates = [
        zeroifnull(value).alias(name) for name, value in write.metrics.items()
    ]
    yield rows.observe(observation, *aggregates) if aggregates else rows, metrics
    if aggregates:
        metrics.update(observation.get)


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:012d}.json"


def _to_relative_path(uri: str, folders: Sequence[str]) -> str:
    path = unquote(uri)
    return next(path[path.rindex(folder) :] for folder in folders if folder in path)


def _partition_columns(write: Write) -> list[str]:
    return list(write.partition_by) if isinstance(write, Replace | Patch) else []


def get_lookup_write_options(unsorted_columns: Iterable[str]) -> dict[str, object]:
    """Return options for sorted files: small pages, row-group Bloom filters on unsorted columns."""
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in unsorted_columns
    }
    return bloom_options | {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.candidates.number": 10,
        "parquet.page.row.count.limit": CLUSTERED_PAGE_ROWS,
    }


def _validate_write_compatibility(entry: ManifestEntry, write: Write) -> None:
    table_schema = entry.columns.simpleString()
    write_schema = write.rows.schema.simpleString()
    if table_schema != write_schema:
        raise ValueError(f"{write.table} holds {table_schema}, not {write_schema}")
    if isinstance(write, Upsert) and entry.key != list(write.key):
        raise ValueError(
            f"{write.table} is keyed by {entry.key}, not {list(write.key)}"
        )


def _apply_write_to_entry(
    entry: ManifestEntry | None, write: Write, folder: str, superseded: list[str]
) -> ManifestEntry:
    def replace_superseded(folders: list[str]) -> list[str]:
        return [*(name for name in folders if name not in superseded), folder]

    if entry is None or isinstance(write, Replace):
        return ManifestEntry(
            write.rows.schema.toNullable().jsonValue(),
            list(write.key),
            [folder],
            is_checked=write.is_checked,
            partition_by=_partition_columns(write),
            cluster_by=list(write.cluster_by),
        )
    _validate_write_compatibility(entry, write)
    entry = replace(entry, is_checked=entry.is_checked and write.is_checked)
    if isinstance(write, Upsert):
        return replace(entry, upserts=replace_superseded(entry.upserts))
    retired = [*entry.retired, *(write.files if isinstance(write, Patch) else ())]
    retired = [file for file in retired if not file.startswith(tuple(superseded))]
    return replace(entry, folders=replace_superseded(entry.folders), retired=retired)
