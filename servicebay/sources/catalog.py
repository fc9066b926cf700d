"""Register a store's tables in the Spark catalog.

A table stored in a single folder is registered as an external table. A table spanning several
folders is registered as a view: each folder is a partition of a backing table, and the view selects
the active ones. Spark preserves bucketing on partitioned tables, so joins through the view also
avoid a shuffle. Partitions are append-only, so a DataFrame keeps reading the version it was
created from.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from servicebay.operators.buckets import Bucketed, Layout, merge_hot_keys, read_buckets
from servicebay.sources.files import Folder
from servicebay.sources.store import ManifestEntry

# Table properties for metadata that Spark doesn't track: row uniqueness and the data behind a view.
# The values avoid full paths because Spark redacts those that look sensitive.
_IS_CHECKED = "servicebay.is_checked"
_BACKING = "servicebay.backing"
_FOLDERS = "servicebay.folders"
_RETIRED = "servicebay.retired"

# Sidecar file in every bucketed folder, used to restore the bucket spec in a new session.
LAYOUT_FILE = "_buckets.json"

_BACKING_DIGEST_LENGTH = 12
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableBinding:
    """Manages the catalog entry for one table of the store at `root`."""

    def __init__(self, spark: SparkSession, root: Folder, database: str, table: str):
        self._spark = spark
        self._root = root
        self._database = database
        self._table = table
        self._name = table_name(database, table)

    def kind(self) -> str | None:
        """Return 'TABLE', 'VIEW', or None if unregistered. Raise if it is unsafe to replace."""
        if not self._spark.catalog.tableExists(self._name):
            return None
        table_type = self._spark.catalog.getTable(self._name).tableType
        if table_type == "EXTERNAL":
            return "TABLE"
        if table_type == "VIEW" and _BACKING in _get_table_properties(
            self._spark, self._name
        ):
            return table_type
        raise ValueError(
            f"{self._name} is not an external table; replacing it would destroy it"
        )

    def point_at(self, entry: ManifestEntry) -> None:
        """Register a table version. Requires no upserts and the same bucketing in all folders."""
        target_kind = "TABLE" if entry.is_one_folder else "VIEW"
        if (kind := self.kind()) and (kind, target_kind) != ("VIEW", "VIEW"):
            self._spark.sql(f"DROP {kind} {self._name}")
        if entry.is_one_folder:
            self._create_table(entry)
        else:
            self._replace_view(entry)

    def drop(self) -> None:
        """Drop the table or view and its backing tables without deleting any files."""
        if kind := self.kind():
            self._spark.sql(f"DROP {kind} {self._name}")
        pattern = f"(?i){re.escape(_get_backing_table_name(self._table, ''))}[0-9a-f]{{{_BACKING_DIGEST_LENGTH}}}"
        for row in self._spark.sql(
            f"SHOW TABLES IN {identifier(self._database)}"
        ).collect():
            if re.fullmatch(pattern, row.tableName):
                TableBinding(
                    self._spark, self._root, self._database, row.tableName
                ).drop()

    def _create_table(self, entry: ManifestEntry) -> None:
        definition = self._definition(entry, entry.folders[0], entry.partition_by)
        properties = _format_table_properties(
            {_IS_CHECKED: str(entry.is_checked).lower()}
        )
        self._spark.sql(
            f"CREATE TABLE {self._name} ({entry.columns.toDDL()}) {definition} {properties}"
        )
        if entry.partition_by:
            self._spark.catalog.recoverPartitions(self._name)

    def _replace_view(self, entry: ManifestEntry) -> None:
        columns = f"{entry.columns.toDDL()}, _folder STRING"
        definition = self._definition(
            entry, self._table, ["_folder", *entry.partition_by]
        )
        digest = hashlib.sha256(f"{columns} {definition}".encode()).hexdigest()[
            :_BACKING_DIGEST_LENGTH
        ]
        backing_table = table_name(
            self._database, _get_backing_table_name(self._table, digest)
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({columns}) {definition}"
        )
        if partitions := [
            clause for name in entry.folders for clause in self._partitions(entry, name)
        ]:
            self._spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

        folders = [name.removeprefix(f"{self._table}/") for name in entry.folders]
        retired_files = [
            file.removeprefix(f"{self._table}/").partition("/")[2]
            for file in entry.retired
        ]
        properties = {
            _IS_CHECKED: str(entry.is_checked).lower(),
            _BACKING: digest,
            _FOLDERS: " ".join(folders),
            _RETIRED: "" if entry.partition_by else " ".join(retired_files),
        }
        self._spark.sql(
            f"""CREATE OR REPLACE VIEW {self._name} {_format_table_properties(properties)}
            AS SELECT * EXCEPT (_folder) FROM {backing_table}
            WHERE _folder IN ({_format_literals(folders)}) AND {_build_active_file_predicate(retired_files)}"""
        )

    def _definition(
        self, entry: ManifestEntry, folder: str, partition_by: Sequence[str]
    ) -> str:
        clauses = ["USING parquet"]
        if layout := read_bucket_layout(
            Folder(self._spark, self._root / entry.folders[0])
        ):
            key = identifier(layout.key)
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout.buckets} BUCKETS"
            )
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            )
        return " ".join([*clauses, f"LOCATION {literal(self._root.qualified(folder))}"])

    def _partitions(self, entry: ManifestEntry, folder: str) -> list[str]:
        """Build the clauses that add a folder, or each of its partitions, to the backing table."""
        specs = {folder: f"_folder = {literal(folder.removeprefix(f'{self._table}/'))}"}
        for column in entry.partition_by:
            specs = {
                f"{path}/{name}": f"{spec}, {identifier(column)} = {_partition_value(name)}"
                for path, spec in specs.items()
                for name in self._root.names(path)
                if "=" in name
            }
        return [
            f"PARTITION ({spec}) LOCATION {literal(self._root.qualified(path))}"
            for path, spec in specs.items()
        ]


class NamedTable:
    """A catalog table, with additional metadata if it was registered by a `Database`."""

    def __init__(self, spark: SparkSession, database: str, table: str):
        name = table_name(database, table)
        properties = _get_table_properties(spark, name)
        self.rows = spark.table(name)
        self.bucketed = None
        self.version = uuid.uuid4().hex
        self.is_checked = properties.get(_IS_CHECKED) == "true"
        if _IS_CHECKED not in properties:
            return
        if _BACKING in properties:
            base_path = _get_table_location(
                spark,
                table_name(
                    database, _get_backing_table_name(table, properties[_BACKING])
                ),
            )
            locations = [
                f"{base_path}/{folder}" for folder in properties[_FOLDERS].split()
            ]
        else:
            locations = [_get_table_location(spark, name)]
        self.version = " ".join(locations)
        if all(
            layouts := [
                read_bucket_layout(Folder(spark, location)) for location in locations
            ]
        ):
            hot_keys = merge_hot_keys(layouts)
            hot_buckets_df = None
            if hot_keys:
                is_active_file = _build_active_file_predicate(
                    properties.get(_RETIRED, "").split()
                )
                hot_buckets_df = read_buckets(
                    self.rows, locations, hot_keys.values()
                ).where(is_active_file)
            self.bucketed = Bucketed(
                self.rows, layouts[0].key, list(hot_keys), hot_buckets_df
            )
            self.rows = self.bucketed.rows


def table_name(database: str, table: str) -> str:
    """Return the quoted, qualified SQL name of a `Database` table."""
    return f"{identifier(database)}.{identifier(table.replace('/', '_'))}"


def read_bucket_layout(folder: Folder) -> Layout | None:
    """Return the folder's bucket layout, or None if it is not bucketed."""
    return (
        Layout.from_json(folder.read_text(LAYOUT_FILE))
        if folder.has(LAYOUT_FILE)
        else None
    )


def identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def literal(text: str) -> str:
    """Quote a SQL string literal, escaping `$` to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _format_literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def _get_backing_table_name(table: str, digest: str) -> str:
    return f"{table.replace('/', '_')}__{digest}"


def _build_active_file_predicate(retired_files: Sequence[str]) -> str:
    """Build a SQL predicate that excludes `retired_files`, given relative to their folder.

    Spark evaluates path-only predicates during file listing, so excluded files are never opened.
    """
    if not retired_files:
        return "true"
    path_suffix = f"substring_index(_metadata.file_path, '/', {-len(retired_files[0].split('/'))})"
    return f"url_decode(replace({path_suffix}, '+', '%2B')) NOT IN ({_format_literals(retired_files)})"


def _partition_value(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return "NULL" if value == _NULL_PARTITION else literal(unquote(value))


def _format_table_properties(properties: Mapping[str, str]) -> str:
    pairs = (f"{literal(key)} = {literal(value)}" for key, value in properties.items())
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _get_table_location(spark: SparkSession, name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in details}["Location"]
