"""A store whose tables are registered in the Spark catalog so they can be queried with SQL.

The catalog also gives Spark the bucketing metadata. Vehicles, visits and warranties are bucketed
and sorted by license plate, so the library's only large shuffle happens once, at write time.
"""

import os
import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import count

from servicebay.operators.buckets import (
    Layout,
    repartition_by_bucket,
    find_hot_bucket_keys,
)
from servicebay.operators.joins import is_small, shuffle_partitions
from servicebay.sources.catalog import (
    LAYOUT_FILE,
    TableBinding,
    identifier,
    read_bucket_layout,
    literal,
    table_name,
)
from servicebay.sources.files import Folder
from servicebay.sources.schema import PLATE
from servicebay.sources.store import (
    ManifestEntry,
    Replace,
    Store,
    Write,
    get_lookup_write_options,
    observing,
)

BUCKET_KEYS = {"vehicles": PLATE, "service_history": PLATE, "warranty_history": PLATE}

# A view definition lists every excluded file. Above this limit, the table is compacted instead.
MAX_RETIRED_FILES = 10_000


class Database(Store):
    """Exposes the store at `root` as the Spark database `name`, creating the database if needed.

    Slashes become underscores, so `quarantine/sites` is registered as `quarantine_sites`. Tables
    are external: dropping one deletes no files, and opening the database in a new session registers
    them all again. Other tables in the database are not modified.

    On a large table, an append writes only the new rows and a patch rewrites only the affected
    files. Both preserve bucketing, and the table is exposed as a view (see `catalog`) until it is
    compacted. Small tables and tables with upserts are rewritten instead. `buckets` sets the bucket
    count for full-table writes. By default, existing tables keep their bucket count and new tables
    use the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        name: str,
        buckets: int | None = None,
    ):
        super().__init__(spark, root)
        self.name, self.buckets = name, buckets
        self._named: dict[str, list[str]] = {}
        location = literal(self.folder.qualified())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {location}"
        )
        self._update_names()
        self._compact_scattered()

    def commit(
        self, *writes: Write, drop: Iterable[str] = (), stamp: str | None = None
    ) -> None:
        for table in {write.table for write in writes} - self._named.keys():
            self._name_of(table).kind()
        super().commit(*writes, drop=drop, stamp=stamp)
        self._compact_scattered()

    def _name_of(self, table: str) -> TableBinding:
        return TableBinding(self.spark, self.folder, self.name, table)

    def _outdated(self) -> list[str]:
        return [
            table
            for table in self.names()
            if self._named.get(table) != self.folders(table)
        ]

    def _compact_scattered(self) -> None:
        for table in filter(self._awaits_compaction, self._outdated()):
            self.compact(table)

    def _awaits_compaction(self, table: str) -> bool:
        entry = self._entries[table]
        return not entry.is_one_folder and (
            bool(entry.upserts)
            or len(entry.retired) > MAX_RETIRED_FILES
            or len(self._bucket_counts(table)) > 1
            or is_small(self.read(table))
        )

    def _bucket_counts(self, table: str) -> set[int]:
        """Return the bucket counts of the table's folders (0 if written by a plain `Store`)."""
        layouts = (
            read_bucket_layout(Folder(self.spark, path)) for path in self.paths(table)
        )
        return {layout.buckets if layout else 0 for layout in layouts}

    def _buckets_for(self, write: Write) -> int:
        current_buckets = (
            max(self._bucket_counts(write.table)) if write.table in self else 0
        )
        n_buckets = (
            self.buckets or current_buckets
            if isinstance(write, Replace)
            else current_buckets or self.buckets
        )
        return n_buckets or shuffle_partitions(write.rows)

    def _save(self, write: Write, folder: str) -> dict[str, int]:
        if (key := BUCKET_KEYS.get(write.table)) is None:
            return super()._save(write, folder)
        n_buckets = self._buckets_for(write)
        hot_keys = find_hot_bucket_keys(write.rows, key, n_buckets)
        write_with_count = replace(
            write, metrics={**write.metrics, "_rows": count("*")}
        )
        # Bucketing replaces clustering, so lookups on the clustering key use Bloom filters instead.
        options = get_lookup_write_options({*write.key, *write.cluster_by[:1]} - {key})
        # Bucketed writes require a catalog table, so use a uniquely named staging table.
        staging_table = table_name(self.name, f"draft_{uuid.uuid4().hex}")
        with observing(
            repartition_by_bucket(write.rows, key, n_buckets), write_with_count
        ) as (df, metrics):
            writer = df.write.options(**options).bucketBy(n_buckets, key).sortBy(key)
            writer.saveAsTable(
                staging_table, "parquet", path=self.folder.qualified(folder)
            )
        self.spark.sql(f"DROP TABLE {staging_table}")
        layout = Layout(key, n_buckets, metrics.pop("_rows"), hot_keys)
        self.folder.write_text(f"{folder}/{LAYOUT_FILE}", layout.to_json())
        return metrics

    def _publish(self, entries: dict[str, ManifestEntry]) -> None:
        super()._publish(entries)
        self._update_names()

    def _update_names(self) -> None:
        """Sync the catalog with the manifest. Tables awaiting compaction keep their old version."""
        for table in self._named.keys() - self._entries.keys():
            self._name_of(table).drop()
            del self._named[table]
        for table in self._outdated():
            if not self._awaits_compaction(table):
                self._name_of(table).point_at(self._entries[table])
                self._named[table] = self.folders(table)
